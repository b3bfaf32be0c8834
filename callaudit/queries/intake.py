"""Queries for ingesting and archiving landed recordings and transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callaudit.analytics.word_errors import compute_transcript_word_errors
from callaudit.models.speech import Transcriber
from callaudit.models.stand_ins import header_recognizer
from callaudit.operators import inventory
from callaudit.operators.archive import (
    get_archivable_audio_ids,
    get_archive_states,
    plan_audio_archive_by_substring,
)
from callaudit.plans import archive, ingest
from callaudit.queries.snapshot import new_run, tables

INGESTED_COLUMNS = (
    "script_id",
    "account_id",
    "account_name",
    "batch_id",
    "audio_id",
    "agent_text",
    "customer_text",
    "is_error",
    "details",
    "is_unauthenticated",
)


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing files in each account's containers."""
    return inventory.count_files(*tables(spark, data_dir, "landing_files"))


def transcribe_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcribe the recordings and return a transcript or error document for each."""
    return ingest.transcribe_recordings(
        new_run(spark, data_dir), Transcriber(header_recognizer)
    ).drop("transcribed_at")


def prefilter_known_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transcripts as possibly known or definitely new, using a Bloom filter of the stored script ids."""
    run = new_run(spark, data_dir)
    ingest.build_script_bloom_filter(run)
    return ingest.prefilter_transcripts(run)


def ingest_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending transcripts and return the inserted scripts."""
    return ingest.ingest_transcripts(new_run(spark, data_dir)).select(*INGESTED_COLUMNS)


def transcript_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unusable transcripts and their failure reasons per account and day."""
    return inventory.transcript_error_rates(*tables(spark, data_dir, "landing_files"))


def measure_word_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word errors per side for each new transcript of a stored call."""
    return compute_transcript_word_errors(
        *tables(spark, data_dir, "landing_files", "scripts")
    )


def reconcile_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each recording was transcribed and ingested."""
    return inventory.reconcile_recordings(
        *tables(spark, data_dir, "landing_files", "scripts")
    )


def redelivered_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings delivered in multiple batches, which would be audited more than once."""
    return inventory.redelivered_recordings(*tables(spark, data_dir, "scripts"))


def archive_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the recordings of successfully ingested calls, and return the moved files."""
    return archive.archive_audio(new_run(spark, data_dir))


def match_audio_by_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the audio archive would take if a path only had to contain the id. Nothing moves."""
    files, scripts = tables(spark, data_dir, "landing_files", "scripts")
    archivable_ids = get_archivable_audio_ids(get_archive_states(scripts))
    plan = plan_audio_archive_by_substring(
        files.filter("container = 'audio'"), archivable_ids
    )
    return plan.select(
        "account_name", "path", "audio_id", "n_matches", "has_stem_match"
    )


def archive_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the files of ingested batches, and return the outcome for each file."""
    return archive.archive_transcripts(new_run(spark, data_dir)).files


def archive_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive eligible batches and return each batch's status, which is blank if none of its files were found."""
    batches = archive.archive_transcripts(new_run(spark, data_dir)).batches
    return batches.withColumnRenamed("account", "account_name")
