"""Queries that run each streaming job until all available files of its source table are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callaudit.models.stand_ins import keyword_evaluator
from callaudit.operators.redaction import Redactor
from callaudit.operators.responses import VERDICT_KEY
from callaudit.queries.evaluation import AUDITED_COLUMNS
from callaudit.queries.intake import INGESTED_COLUMNS
from callaudit.queries.snapshot import new_warehouse, tables
from callaudit.session import scratch_folder
from callaudit.sources.tables import table_path
from callaudit.streaming import calls, health, results
from callaudit.streaming.core import Source


def _make_source_and_folder(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Source, str]:
    """Return a job's source and scratch directory. The braces make the path a glob, which can match a single file."""
    return Source(spark, table, table_path(data_dir, f"{{{table}}}")), scratch_folder(
        spark, "stream"
    )


def stream_ingest_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new scripts as their transcript files land."""
    job = calls.IngestStream(
        *_make_source_and_folder(spark, data_dir, "landing_files"),
        new_warehouse(spark, data_dir),
    )
    return job.catch_up().select(*INGESTED_COLUMNS)


def stream_redact_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact calls as their scripts arrive."""
    job = calls.RedactionStream(
        *_make_source_and_folder(spark, data_dir, "scripts"),
        Redactor(*tables(spark, data_dir, "pii_terms")),
    )
    return job.catch_up().drop("is_evaluated", "redacted_at", "period")


def stream_audit_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit calls as their scripts arrive and return the verdicts."""
    job = calls.AuditStream(
        *_make_source_and_folder(spark, data_dir, "scripts"),
        new_warehouse(spark, data_dir),
        keyword_evaluator,
    )
    return job.catch_up().select(*AUDITED_COLUMNS)


def stream_store_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split incoming model responses into verdicts."""
    job = calls.ResponseStream(
        *_make_source_and_folder(spark, data_dir, "model_responses"),
        new_warehouse(spark, data_dir),
    )
    return job.catch_up().select(
        *VERDICT_KEY, "status", "summary", "response_id", "updated_at"
    )


def stream_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running pass rates by account and question."""
    return results.PassRateStream(
        *_make_source_and_folder(spark, data_dir, "verdicts")
    ).catch_up()


def stream_call_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit completion time for each call."""
    return results.CompletionStream(
        *_make_source_and_folder(spark, data_dir, "verdicts")
    ).catch_up()


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per stage over a one-hour sliding window and flag outages."""
    return health.FailureWindowStream(
        *_make_source_and_folder(spark, data_dir, "step_outcomes")
    ).catch_up()


def stream_stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each stage's outcomes into runs separated by inactivity gaps."""
    return health.StageRunStream(
        *_make_source_and_folder(spark, data_dir, "step_outcomes")
    ).catch_up()


def stream_open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed items that still need a retry."""
    return health.OpenFailureStream(
        *_make_source_and_folder(spark, data_dir, "step_outcomes")
    ).catch_up()


def stream_transcription_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transcription latency of each recording whose transcript arrived within a day."""
    return health.TranscriptionDelayStream(
        *_make_source_and_folder(spark, data_dir, "landing_files")
    ).catch_up()
