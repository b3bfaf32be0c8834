"""Queries that turn raw model responses into stored verdicts and check their completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callaudit.functions.times import timestamp_literal
from callaudit.operators import responses, verdicts
from callaudit.operators.keyed import current_calls
from callaudit.plans import verdicts as jobs
from callaudit.queries.snapshot import LAST_MONTH_START, new_run, tables


def explode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate responses and explode them into a status and summary per tag."""
    return responses.explode_answers(
        responses.deduplicate_deliveries(*tables(spark, data_dir, "model_responses"))
    )


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses and tags that cannot be converted to verdicts, and return them with the reasons."""
    run = new_run(spark, data_dir)
    jobs.split_responses(run)
    return (
        run.read("quarantine")
        .select("*", F.inline("faults"))
        .select("response_id", "tag", "script_id", "reason")
    )


def upsert_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier deliveries, then those of the last month, and return the stored responses."""
    run = new_run(spark, data_dir)
    is_recent = F.col("received_at") >= timestamp_literal(LAST_MONTH_START)
    for batch_filter in (~is_recent, is_recent):
        jobs.upsert_responses(run, run.read("model_responses").filter(batch_filter))
    return run.read("responses").drop("last_response_id", "period")


def store_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pending responses into verdicts and return the inserted or updated rows."""
    changes = jobs.store_verdicts(new_run(spark, data_dir))
    return changes.select(
        *responses.VERDICT_KEY, "status", "summary", "change", "created_at"
    )


def mark_evaluated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's evaluated flag before and after its responses are split."""
    run = new_run(spark, data_dir)
    previous_flags = current_calls(run.read("redacted_calls"), "is_evaluated").toDF(
        "script_id", "was_evaluated"
    )
    jobs.mark_evaluated_calls(run, jobs.split_responses(run).deliveries)
    return (
        previous_flags.join(
            responses.summarize_split_progress(run.read("responses")),
            "script_id",
            "left",
        )
        .fillna({"n_responses": 0, "n_split": 0})
        .join(current_calls(run.read("redacted_calls"), "is_evaluated"), "script_id")
    )


def complete_call_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts of fully answered calls."""
    complete_verdicts = verdicts.filter_complete_call_verdicts(
        *tables(spark, data_dir, "verdicts")
    )
    return complete_verdicts.select(
        "verdict_id",
        "script_id",
        "account_id",
        "tag",
        "status",
        "is_enabled",
        "n_verdicts",
    )


def missing_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unanswered questions for each evaluated call."""
    return verdicts.missing_verdicts(
        *tables(spark, data_dir, "redacted_calls", "prompts", "verdicts")
    )


def requeue_stale_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls with answers from retired prompts, and whether each was requeued for evaluation."""
    return jobs.requeue_stale_calls(new_run(spark, data_dir))
