"""Select the landed files to archive. Every match is an equi-join on a key extracted from the path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.text import file_name, file_stem, first_segment
from callaudit.operators.audit_log import outcome_status
from callaudit.operators.keyed import (
    current_scripts,
    distinct_keys,
    flag_matching_keys,
    skew_join,
)
from callaudit.schemas import FILE_KEY
from callaudit.session import materialize_parquet

# `account` is the lowercased account name.
RECORDING_KEY_COLS = ("account", "audio_id")
BATCH_KEY_COLS = ("account", "batch_id")

_OVERLAPPING_UUID_PATTERN = (
    r"(?=([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}))"
)


def with_account_key(df: DataFrame) -> DataFrame:
    """Add `account`, the lowercased account name used as a join key."""
    return df.withColumn("account", F.lower("account_name"))


def _needs_audio_archive() -> Column:
    return ~F.col("is_error") & ~F.col("is_audio_archived")


def _needs_transcript_archive() -> Column:
    return ~F.col("is_transcript_archived") & F.col("batch_id").isNotNull()


def get_ids_to_archive(scripts: DataFrame, also: Column | bool = False) -> DataFrame:
    """Return the ids of scripts that need either archive, share a recording pending archival, or match `also`."""
    keyed = with_account_key(scripts).withColumn(
        "is_wanted", _needs_transcript_archive() | also
    )
    flagged = flag_matching_keys(
        keyed,
        keyed.filter(_needs_audio_archive()),
        RECORDING_KEY_COLS,
        "has_due_recording",
    )
    return flagged.filter("is_wanted OR has_due_recording").select("script_id")


def get_archive_states(scripts: DataFrame) -> DataFrame:
    """Return the archive state of each current script, without the text columns."""
    return with_account_key(
        current_scripts(
            scripts,
            "account_name",
            "batch_id",
            "audio_id",
            "is_error",
            "is_audio_archived",
            "is_transcript_archived",
            "created_at",
            "period",
        )
    )


def get_archivable_audio_ids(states: DataFrame) -> DataFrame:
    """Return the keys of unarchived recordings whose calls were ingested without errors."""
    return distinct_keys(states.filter(_needs_audio_archive()), RECORDING_KEY_COLS)


def get_archivable_batches(states: DataFrame) -> DataFrame:
    """Return the keys of batches with an unarchived transcript, including scripts with errors."""
    return distinct_keys(states.filter(_needs_transcript_archive()), BATCH_KEY_COLS)


def plan_audio_archive(files: DataFrame, due: DataFrame) -> DataFrame:
    """Select recordings whose file stem is an audio id in `due`. Their paths are preserved in the archive."""
    keyed = with_account_key(files.select(*FILE_KEY)).withColumn(
        "audio_id", file_stem("path")
    )
    return (
        skew_join(keyed, due, RECORDING_KEY_COLS, "left_semi")
        .distinct()
        .withColumn("destination", F.col("path"))
    )


def plan_audio_archive_by_substring(files: DataFrame, due: DataFrame) -> DataFrame:
    """Select recordings whose path contains an audio id in `due`, assigning each the smallest matching id.

    Ids have few distinct lengths, so each path is exploded into substrings of those lengths, which
    are used as join keys. This avoids a cross join between files and ids.
    """
    due = materialize_parquet(due.filter(F.col("audio_id") != ""))
    id_lengths = due.agg(F.collect_set(F.length("audio_id"))).first()[0]
    substrings = (
        with_account_key(files.select(*FILE_KEY))
        .select("*", F.explode(F.lit(id_lengths).cast("array<int>")).alias("length"))
        .filter(F.col("length") <= F.length("path"))
        .select(
            "*",
            F.explode(
                F.sequence(F.lit(1), F.length("path") - F.col("length") + 1)
            ).alias("start"),
        )
        .select(
            *FILE_KEY,
            "account",
            F.substring("path", F.col("start"), F.col("length")).alias("audio_id"),
        )
    )
    matches = (
        skew_join(substrings, due, RECORDING_KEY_COLS, "left_semi")
        .groupBy(*FILE_KEY, "account")
        .agg(F.collect_set("audio_id").alias("ids"))
    )
    return matches.withColumns(
        {
            "audio_id": F.array_min("ids"),
            "n_matches": F.array_size("ids").cast("bigint"),
            "has_stem_match": F.array_contains("ids", file_stem("path")),
            "destination": F.col("path"),
        }
    ).drop("ids")


def plan_transcript_archive(files: DataFrame, due: DataFrame, day: str) -> DataFrame:
    """Map files whose path contains the UUID of a batch in `due` to `<day>/<first folder>/<file name>`."""
    uuids = with_account_key(files).select(
        *FILE_KEY,
        "account",
        F.explode(
            F.regexp_extract_all("path", F.lit(_OVERLAPPING_UUID_PATTERN), 1)
        ).alias("uuid"),
    )
    matches = skew_join(
        uuids.withColumn("digits", F.replace("uuid", F.lit("-"))),
        due.withColumn("digits", F.lower("batch_id")),
        ["account", "digits"],
    )
    return (
        matches.groupBy(*FILE_KEY, "account")
        .agg(F.min("batch_id").alias("batch_id"))
        .withColumn(
            "destination",
            F.concat_ws("/", F.lit(day), first_segment("path"), file_name("path")),
        )
    )


def aggregate_batch_statuses(move_results: DataFrame) -> DataFrame:
    """Return one `batch_status` per non-empty batch. A batch succeeds only if all its files do."""
    return move_results.groupBy(*BATCH_KEY_COLS).agg(
        outcome_status(F.count("problem") > 0).alias("batch_status")
    )
