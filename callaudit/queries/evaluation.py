"""Queries for call evaluation and the end-to-end audit pipeline."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callaudit.models.evaluators import ChunkedEvaluator, Evaluator, ModelEvaluator
from callaudit.models.hosted import HostedEvaluator
from callaudit.models.stand_ins import keyword_client, keyword_evaluator, keyword_model
from callaudit.operators.accounts import attach_settings
from callaudit.operators.audit_log import Stage
from callaudit.operators.evaluation import estimate_workload, filter_pending_evaluation
from callaudit.operators.keyed import current_calls
from callaudit.plans import evaluate
from callaudit.plans.audit import ANSWER_KEY, audit_calls, stage_report
from callaudit.plans.run import Run
from callaudit.queries.snapshot import (
    RECENT_PERIODS,
    RUN_TIME,
    new_run,
    new_warehouse,
    tables,
)
from callaudit.session import scratch_folder

AUDITED_COLUMNS = (*ANSWER_KEY, "account_id", "status")


def audit_calls_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, archiving, redaction and evaluation, and return the verdicts."""
    return audit_calls(new_run(spark, data_dir), keyword_evaluator).verdicts.select(
        *AUDITED_COLUMNS
    )


def run_enabled_stages(
    spark: SparkSession, data_dir: str, periods: Collection[str] | None = RECENT_PERIODS
) -> DataFrame:
    """Run each account's enabled audit stages for `periods`, and return a per-stage summary."""
    run = Run(
        new_warehouse(spark, data_dir), RUN_TIME, periods=periods, require_settings=True
    )
    return stage_report(run, audit_calls(run, keyword_evaluator))


def attach_stage_settings(
    spark: SparkSession, data_dir: str, stage: str = Stage.EVALUATE
) -> DataFrame:
    """Return each redacted call with its account's settings for `stage`."""
    calls, accounts = tables(spark, data_dir, "redacted_calls", "accounts")
    return attach_settings(current_calls(calls, "account_id"), accounts, stage)


def estimate_model_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the request and word counts for the next evaluation run."""
    calls, prompts = tables(spark, data_dir, "redacted_calls", "prompts")
    return estimate_workload(filter_pending_evaluation(calls), prompts)


def export_evaluation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export requests for an external model as JSON Lines, and return them."""
    requests = evaluate.export_evaluation_requests(
        new_run(spark, data_dir), scratch_folder(spark, "requests")
    )
    return requests.select(
        "script_id",
        "prompt_id",
        "side",
        "account_id",
        "call_text",
        F.col("questions.tag").alias("tags"),
    )


def evaluate_pending_calls(
    spark: SparkSession, data_dir: str, evaluator: Evaluator = keyword_evaluator
) -> DataFrame:
    """Evaluate pending calls and return the answer to each question for each call."""
    answers = evaluate.evaluate_pending_calls(
        new_run(spark, data_dir), evaluator
    ).answers
    return answers.select("*", F.inline("answers")).select(
        "script_id",
        "prompt_id",
        "side",
        "tag",
        "account_id",
        "response_no",
        "status",
        "summary",
    )


def assemble_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a batch model's raw responses for the pending calls, one per call and prompt pair."""
    evaluation = evaluate.evaluate_pending_calls(
        new_run(spark, data_dir), ModelEvaluator(keyword_model)
    )
    return evaluation.responses.select(
        "response_id", "account_id", "script_id", "prompt_ids_json", "payload"
    )


def evaluate_with_language_model(
    spark: SparkSession, data_dir: str, requests_per_minute: float = 1_200_000
) -> DataFrame:
    """Evaluate pending calls through a rate-limited client. The stub client is local, so the default limit is high."""
    connections = spark.sparkContext.defaultParallelism
    return evaluate_pending_calls(
        spark,
        data_dir,
        HostedEvaluator(keyword_client, requests_per_minute, connections=connections),
    )


def evaluate_long_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate pending calls, splitting those over their account's size threshold into overlapping chunks."""
    return evaluate_pending_calls(spark, data_dir, ChunkedEvaluator(keyword_evaluator))
