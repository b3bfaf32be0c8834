"""Inventory landed files and reconcile them with the stored scripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callaudit.functions.text import file_extension, file_stem
from callaudit.functions.times import utc_date
from callaudit.operators.keyed import skew_join
from callaudit.operators.ordering import number_rows_per_key
from callaudit.operators.transcripts import (
    classify_transcripts,
    derive_script_id,
    is_transcript,
    split_channels,
)
from callaudit.schemas import FILE_KEY

_RECORDING_KEY = ("account_name", "audio_id")


def file_size() -> Column:
    """Return the file size in bytes, whether the row holds text (`body`) or audio (`content`)."""
    return F.zeroifnull(F.octet_length("body")).cast("bigint") + F.zeroifnull(
        F.octet_length("content")
    )


def count_files(files: DataFrame) -> DataFrame:
    """Summarize the count, size and age of pending files per container, account and extension."""
    file_metadata = files.select(
        *FILE_KEY, "modified_at", file_size().alias("size")
    ).distinct()
    return file_metadata.groupBy(
        "container", "account_name", file_extension("path").alias("extension")
    ).agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("path").contains(".json")).alias("n_json"),
        F.sum("size").alias("n_bytes"),
        F.min("modified_at").alias("oldest_at"),
        F.max("modified_at").alias("newest_at"),
    )


def transcript_error_rates(files: DataFrame) -> DataFrame:
    """Compute the share of landed transcripts with each error reason (or 'ok') per account and day."""
    daily_key = ["account_name", "landed_date"]
    transcripts = classify_transcripts(split_channels(derive_script_id(files)))
    reasons = transcripts.select(
        *FILE_KEY,
        utc_date("modified_at").alias("landed_date"),
        F.coalesce("fault", F.lit("ok")).alias("reason"),
    ).distinct()
    counts = (
        reasons.withColumn("account_name", F.lower("account_name"))
        .groupBy(*daily_key, "reason")
        .agg(F.count("*").alias("n_files"))
    )
    return counts.withColumn(
        "share",
        F.col("n_files") / F.sum("n_files").over(Window.partitionBy(*daily_key)),
    )


def reconcile_recordings(files: DataFrame, scripts: DataFrame) -> DataFrame:
    """Count the recordings, transcripts and scripts for each audio id and derive its ingestion state."""
    landed_files = (
        files.filter((F.col("container") == "audio") | is_transcript())
        .select(*FILE_KEY)
        .distinct()
    )
    stored_scripts = scripts.select(
        F.lower("account_name").alias("account_name"), "audio_id", "script_id"
    ).distinct()
    artifacts = stored_scripts.select(
        *_RECORDING_KEY, F.lit("scripts").alias("kind")
    ).union(
        landed_files.select(F.lower("account_name"), file_stem("path"), "container")
    )
    state = (
        F.when(F.col("n_scripts") > 0, "ingested")
        .when(F.col("n_transcripts") > 0, "awaiting_ingestion")
        .otherwise("awaiting_transcription")
    )
    return (
        artifacts.groupBy(*_RECORDING_KEY)
        .agg(
            F.count_if(F.col("kind") == "audio").alias("n_recordings"),
            F.count_if(F.col("kind") == "transcripts").alias("n_transcripts"),
            F.count_if(F.col("kind") == "scripts").alias("n_scripts"),
        )
        .withColumn("state", state)
    )


def redelivered_recordings(scripts: DataFrame) -> DataFrame:
    """Find recordings that were ingested more than once and number their scripts, oldest first."""
    order = ["first_created_at", "script_id"]
    deliveries = scripts.groupBy(
        F.lower("account_name").alias("account_name"), "audio_id", "script_id"
    ).agg(F.min("created_at").alias("first_created_at"))
    recordings = deliveries.groupBy(*_RECORDING_KEY).agg(
        F.min(F.struct(*order))["script_id"].alias("original_script_id"),
        F.count("*").alias("n_deliveries"),
    )
    redelivered = skew_join(
        deliveries, recordings.filter("n_deliveries > 1"), _RECORDING_KEY
    )
    return number_rows_per_key(
        redelivered, _RECORDING_KEY, order, "delivery_no"
    ).select(
        *_RECORDING_KEY,
        "script_id",
        "first_created_at",
        F.col("delivery_no").cast("int"),
        "original_script_id",
        "n_deliveries",
    )
