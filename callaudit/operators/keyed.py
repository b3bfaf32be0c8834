"""Join, deduplicate and flag rows by key.

All grouping here uses partial aggregation before the shuffle, so even a heavily skewed key
shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.schemas import CALL_COLUMNS, SCRIPT_COLUMNS
from callaudit.session import broadcast_if_small, materialize_parquet

# Flag column that is false only when the row's key is guaranteed to be unique.
MAYBE_DUPLICATE = "_may_repeat"


def skew_join(
    rows: DataFrame, others: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows`, which may be skewed on `key`, with `others`, which has few rows per key.

    AQE splits a skewed partition only if the join has its own shuffles, which is not the case next
    to an aggregation on the same key. Adding a hash to the join key keeps their shuffles separate.
    """
    rows, others = (
        df.withColumn("_key_hash", key_hash(key[:1])) for df in (rows, others)
    )
    return rows.join(others, ["_key_hash", *key], how).drop("_key_hash")


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns as strings, so equal int and bigint values get the same hash."""
    return F.expr(f"xxhash64({', '.join(f'CAST(`{name}` AS STRING)' for name in key)})")


def distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(*key).distinct()


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order`, breaking ties on the other columns. Nulls sort lowest."""
    return (
        rows.groupBy(*key)
        .agg(F.max(_ranking_struct(rows, key, order)).alias("_row"))
        .select(*key, "_row.*")
    )


def least_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by `order`, breaking ties on the other columns. Nulls sort lowest."""
    return (
        rows.groupBy(*key)
        .agg(F.min(_ranking_struct(rows, key, order)).alias("_row"))
        .select(*key, "_row.*")
    )


def _ranking_struct(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> Column:
    return F.struct(
        *order, *[name for name in rows.columns if name not in (*key, *order)]
    )


def flag_repeats(
    rows: DataFrame, key: Sequence[str], counted: DataFrame | None = None
) -> DataFrame:
    """Add the `MAYBE_DUPLICATE` flag to stored rows. Reads the keys eagerly and shuffles only their hashes.

    If `counted` is given, duplicate keys are detected there instead of in `rows`.
    """
    counts = (
        (rows if counted is None else counted)
        .groupBy(key_hash(key).alias("_hash"))
        .count()
    )
    flagged = _flag_hashes(
        rows, counts.filter("count > 1").select("_hash"), key, MAYBE_DUPLICATE
    )
    return flagged.withColumn(
        MAYBE_DUPLICATE, F.greatest(MAYBE_DUPLICATE, *[F.isnull(name) for name in key])
    )


def split_by_keys(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by key hash into possible matches with `others` and definite non-matches.

    Reads the keys of `others` eagerly. A subsequent join only needs to shuffle the possible matches.
    """
    flagged = _flag_hashes(
        rows, others.select(key_hash(key).alias("_hash")).distinct(), key, "_may_match"
    )
    return flagged.filter("_may_match").drop("_may_match"), flagged.filter(
        "NOT _may_match"
    ).drop("_may_match")


def _flag_hashes(
    rows: DataFrame, hashes: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    joined = rows.join(
        broadcast_if_small(hashes), key_hash(key) == F.col("_hash"), "left"
    )
    return joined.withColumn(flag_col, F.col("_hash").isNotNull()).drop("_hash")


def deduplicate_flagged(
    rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `deduplicate` to get one row per key. Rows where `MAYBE_DUPLICATE` is false bypass the shuffle."""
    if MAYBE_DUPLICATE not in rows.columns:
        return deduplicate(rows)
    deduplicated = deduplicate(rows.filter(MAYBE_DUPLICATE).drop(MAYBE_DUPLICATE))
    return (
        rows.filter(~F.col(MAYBE_DUPLICATE))
        .select(*deduplicated.columns)
        .union(deduplicated)
    )


def deduplicate_and_materialize(
    rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like `deduplicate_flagged`, but write the resolved duplicates to scratch storage to avoid recomputing them."""
    deduplicated = deduplicate_flagged(
        rows, lambda df: materialize_parquet(deduplicate(df), compact=True)
    )
    return deduplicated.withColumn(MAYBE_DUPLICATE, F.lit(False))


def current_scripts(scripts: DataFrame, *columns: str) -> DataFrame:
    """Return `script_id` and `columns` (default: all) from each script's most recently created row."""
    return _get_latest_rows(scripts, "created_at", SCRIPT_COLUMNS, columns)


def current_calls(redacted_calls: DataFrame, *columns: str) -> DataFrame:
    """Return `script_id` and `columns` (default: all) from each call's most recently redacted row."""
    return _get_latest_rows(redacted_calls, "redacted_at", CALL_COLUMNS, columns)


def _get_latest_rows(
    rows: DataFrame, time_col: str, table_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per `script_id`.

    Ties go to the greatest row in `table_cols` order, so columns after the last requested one are not read.
    """
    columns = columns or table_cols[1:]
    tiebreak_cols = table_cols[: max(table_cols.index(name) for name in columns) + 1]
    required_cols = dict.fromkeys([*tiebreak_cols, time_col])
    latest = deduplicate_flagged(
        rows,
        lambda df: greatest_per_key(
            df.select(*required_cols), ["script_id"], [time_col]
        ),
    )
    return latest.select("script_id", *columns)


def filter_current_rows(
    rows: DataFrame, get_latest: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter the result of `get_latest` by `condition`. Only ids with at least one matching row are ranked."""

    def deduplicate_matching(versions: DataFrame) -> DataFrame:
        return get_latest(
            semi_join_keys(versions, versions.filter(condition), ["script_id"])
        )

    return deduplicate_flagged(rows, deduplicate_matching).filter(condition)


def anti_join_keys(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `others`."""
    return skew_join(rows, distinct_keys(others, key), key, "left_anti")


def semi_join_keys(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `others`."""
    return skew_join(rows, distinct_keys(others, key), key, "left_semi")


def flag_matching_keys(
    rows: DataFrame, others: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, indicating whether the row's key exists in `others`."""
    other_keys = distinct_keys(others, key).withColumn(flag_col, F.lit(True))
    return skew_join(rows, other_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
