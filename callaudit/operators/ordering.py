"""Skew-resistant row numbering and previous-value lookups.

A window function sends each group to a single task. These operators instead split the sorted rows
into evenly sized range partitions, regardless of group, and pass one summary row per range across
the boundaries. The ranges are checkpointed first, so executor loss cannot change the boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callaudit.operators.keyed import skew_join
from callaudit.session import checkpoint

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def with_serial(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Number all rows in `order` without gaps, starting at `after + 1`."""
    position_cols = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id().bitwiseAND(_ROW_MASK),
    }
    partitioned = checkpoint(rows.orderBy(*order).withColumns(position_cols))
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=after + 1,
        )
    )
    partition_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_range"
    )
    return partitioned.withColumn(
        output_col, F.col(output_col) + partition_offset
    ).drop("_range")


def number_rows_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    output_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Number the rows of each non-null key from 1 in `order`, and add the per-key `aggregates`."""
    numbered = with_serial(rows, [F.hash(*key), *key, *order], output_col)
    groups = numbered.groupBy(*key).agg(F.min(output_col).alias("_first"), *aggregates)
    return (
        skew_join(numbered, groups, key)
        .withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        .drop("_first")
    )


def with_previous_value(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows with the same key, sorted by `order`."""
    group_key = F.struct(F.hash(*key).alias("_key_hash"), *key)
    partitioned = checkpoint(
        rows.repartitionByRange(F.hash(*key), *key, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumns({"_group": group_key, "_value": value})

    def previous_non_null(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last("_value", ignorenulls=True).over(window)

    # Only a range's first group can start in an earlier range, and only its last can extend into a later one.
    boundaries = partitioned.groupBy("_range").agg(
        F.min("_group").alias("head"),
        F.max(
            F.when(F.col("_value").isNotNull(), F.struct("_group", *order, "_value"))
        ).alias("tail"),
    )
    carried_values = (
        boundaries.selectExpr(
            "_range",
            "stack(2, 0, head, NULL, 1, tail._group, tail._value) AS (edge, _group, _value)",
        )
        .withColumn("_carried", previous_non_null(["_group"], ["_range", "edge"]))
        .filter("edge = 0")
        .select("_range", "_group", "_carried")
    )
    return (
        partitioned.drop("_group")
        .repartitionById(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_range"
        )
        .withColumn(output_col, previous_non_null([*key, "_range"], order))
        .withColumn("_group", group_key)
        .join(F.broadcast(carried_values), ["_range", "_group"], "left")
        .select(*rows.columns, F.coalesce(output_col, "_carried").alias(output_col))
    )


def top_k_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key with their rank.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task keeps only its local
    top `k` rows per key before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def collect_in_rank_order(value: Column, rank_col: str) -> Column:
    """Aggregate `value` from the output of `top_k_per_key` into an array sorted by `rank_col`."""
    return F.sort_array(F.collect_list(F.struct(rank_col, value.alias("value"))))[
        "value"
    ]
