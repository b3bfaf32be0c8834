"""Monitor pipeline stages using their logged outcomes and the calls' progress flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.functions.times import utc_date
from callaudit.operators.audit_log import (
    SUCCEEDED,
    Stage,
    normalize_details,
    outcome_status,
)
from callaudit.operators.evaluation import is_fully_redacted
from callaudit.operators.keyed import (
    current_calls,
    current_scripts,
    greatest_per_key,
    semi_join_keys,
)
from callaudit.operators.ordering import with_previous_value

ITEM_KEY = ("account_name", "component_name", "item_id", "file_name")


def normalize_attempts(outcomes: DataFrame) -> DataFrame:
    """Lowercase the account and stage names and add `is_failure` (any status other than 'Succeeded')."""
    return outcomes.withColumns(
        {
            "account_name": F.lower("account_name"),
            "component_name": F.lower("component_name"),
            "is_failure": F.col("status") != SUCCEEDED,
        }
    )


def summarize_stage_runs(outcomes: DataFrame) -> DataFrame:
    """Summarize runs per account, stage and day. A run fails if any item's last attempt that day failed."""
    run_key = ["account_name", "component_name", "run_date"]
    attempts = normalize_attempts(outcomes.distinct()).withColumn(
        "run_date", utc_date("logged_at")
    )
    last_success_at = F.max(F.when(~F.col("is_failure"), F.col("logged_at")))
    items = attempts.groupBy(*run_key, "item_id", "file_name").agg(
        F.count("*").alias("n_attempts"),
        (~last_success_at.eqNullSafe(F.max("logged_at"))).alias("ends_failed"),
    )
    return items.groupBy(*run_key).agg(
        F.sum("n_attempts").alias("n_attempts"),
        F.count("*").alias("n_items"),
        F.count_if("ends_failed").alias("n_failed_items"),
        outcome_status(F.bool_or("ends_failed")).alias("run_status"),
    )


def batch_archive_status(scripts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Derive each transcription batch's status from the latest archive outcome of each of its files."""
    batch_key = ["account_name", "batch_id"]
    attempts = (
        normalize_attempts(outcomes)
        .filter(F.col("component_name") == Stage.ARCHIVE.lower())
        .select(
            "account_name",
            F.replace("item_id", F.lit("-")).alias("batch_id"),
            "file_name",
            "logged_at",
            (~F.col("is_failure")).alias("is_success"),
            "details",
        )
    )
    latest_attempts = greatest_per_key(
        attempts, [*batch_key, "file_name"], ["logged_at", "is_success", "details"]
    )
    failure = F.when(
        ~F.col("is_success"), F.struct("logged_at", "file_name", "details")
    )
    per_batch = latest_attempts.groupBy(*batch_key).agg(
        F.count("*").alias("n_files"),
        F.count(failure).alias("n_failed"),
        outcome_status(F.count(failure) > 0).alias("status"),
        F.max(failure)["details"].alias("details"),
    )
    batches = (
        scripts.select(F.lower("account_name").alias("account_name"), "batch_id")
        .dropna()
        .distinct()
    )
    return batches.join(per_batch, batch_key, "left").fillna(
        {"n_files": 0, "n_failed": 0, "status": ""}
    )


def failure_episodes(outcomes: DataFrame) -> DataFrame:
    """Group each item's consecutive failures into episodes that end at its next success."""
    attempts = normalize_attempts(outcomes).select(*ITEM_KEY, "logged_at", "is_failure")
    failures = normalize_attempts(
        outcomes.filter(F.col("status") != SUCCEEDED).distinct()
    ).select(*attempts.columns)
    successes = semi_join_keys(
        attempts.filter(~F.col("is_failure")), attempts.filter("is_failure"), ITEM_KEY
    )
    events = failures.unionByName(successes).withColumn(
        "newest_first", -F.unix_micros("logged_at")
    )
    success_at = F.when(~F.col("is_failure"), F.col("logged_at"))
    episodes = (
        with_previous_value(
            events, ITEM_KEY, ["newest_first", "is_failure"], success_at, "recovered_at"
        )
        .filter("is_failure")
        .groupBy(*ITEM_KEY, "recovered_at")
        .agg(F.min("logged_at").alias("started_at"), F.count("*").alias("n_failures"))
    )
    recovery_us = F.unix_micros("recovered_at") - F.unix_micros("started_at")
    return episodes.select(
        *ITEM_KEY,
        "started_at",
        "n_failures",
        "recovered_at",
        recovery_us.alias("recovery_us"),
    )


def find_frequent_errors(
    outcomes: DataFrame, min_share: float = 0.015, max_tracked: int = 2000
) -> DataFrame:
    """Find messages that account for roughly `min_share` or more of a stage's failures, with numbers masked.

    Counts are estimated with a frequent-items sketch of `max_tracked` messages. The error is less
    than `2 / max_tracked` of the stage's failure count.
    """
    failures = normalize_attempts(
        outcomes.filter(F.col("status") != SUCCEEDED).distinct()
    )
    message = F.coalesce(
        F.regexp_replace(normalize_details("details"), "[0-9]+", "#"), F.lit("")
    )
    top_k = F.call_function(
        "approx_top_k",
        message,
        F.lit(min(max_tracked, int(2 / min_share))),
        F.lit(max_tracked),
    )
    return (
        failures.groupBy("component_name")
        .agg(F.count("*").alias("n_failures"), top_k.alias("top"))
        .select(
            "component_name",
            "n_failures",
            F.inline("top").alias("message", "n_estimate"),
        )
        .filter(F.col("n_estimate") >= min_share * F.col("n_failures"))
        .select("component_name", "message", "n_failures", "n_estimate")
    )


def stage_backlog(
    scripts: DataFrame, redacted_calls: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Count calls per account and pipeline stage, including calls flagged as processed but missing output rows."""
    calls = current_calls(
        redacted_calls, "is_agent_redacted", "is_customer_redacted", "is_evaluated"
    )
    with_verdicts = (
        verdicts.filter("is_enabled")
        .select("script_id", F.lit(True).alias("has_verdicts"))
        .distinct()
    )
    stage = (
        F.when(F.col("is_error"), "error")
        .when(~F.col("is_redacted"), "awaiting_redaction")
        .when(~is_fully_redacted().eqNullSafe(True), "redaction_lost")
        .when(~F.col("is_evaluated"), "awaiting_evaluation")
        .when(F.col("is_evaluated").isNull(), "state_unknown")
        .when(F.col("has_verdicts").isNull(), "verdicts_lost")
        .otherwise("done")
    )
    return (
        current_scripts(scripts, "account_id", "is_error", "is_redacted", "created_at")
        .join(calls, "script_id", "left")
        .join(with_verdicts, "script_id", "left")
        .groupBy("account_id", stage.alias("stage"))
        .agg(F.count("*").alias("n_calls"), F.min("created_at").alias("oldest_at"))
    )
