"""Queries for the audit report and verdict metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from callaudit.analytics import consistency, scores
from callaudit.plans.report import export_report, publish_report
from callaudit.plans.run import Run
from callaudit.queries.snapshot import new_run, tables
from callaudit.session import scratch_folder

COMPLIANCE_TAGS = (
    "call_is_recorded",
    "full_name",
    "date_of_birth",
    "your_consent",
    "ticket_number",
    "cannot_share_details",
)


def build_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, with one numbered row per call, applicable question and outcome."""
    return publish_report(new_run(spark, data_dir))


def refresh_audit_report(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2023, 12, 1, tzinfo=UTC),
    from_period: str = "202311",
) -> DataFrame:
    """Publish the report as of `first_run`, then refresh it with verdicts from `from_period` onward."""
    run = new_run(spark, data_dir)
    publish_report(Run(run.warehouse, first_run), as_of_run_time=True)
    return publish_report(run, from_period=from_period)


def export_ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report of fully answered calls to CSV, ordered by serial number, and return its rows."""
    return export_report(new_run(spark, data_dir), scratch_folder(spark, "report"))


def call_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and critical failures for each call."""
    return scores.call_scorecards(
        *tables(spark, data_dir, "verdicts", "scenarios", "redacted_calls")
    )


def question_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's pass rate by account and month."""
    return scores.question_pass_rates(*tables(spark, data_dir, "verdicts"))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by account, category and month, with subtotals."""
    return scores.category_rollup(*tables(spark, data_dir, "verdicts", "scenarios"))


def weekly_pass_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly pass rates and flag sharp drops."""
    return scores.weekly_pass_trend(*tables(spark, data_dir, "verdicts"))


def rank_accounts_on_standard_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by their results on the standard rubric."""
    return scores.rank_accounts_on_standard_tags(
        *tables(spark, data_dir, "verdicts", "evaluation_tags")
    )


def critical_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 calls per account by number of critical failures."""
    return scores.critical_review_queue(
        *tables(spark, data_dir, "verdicts", "scenarios")
    )


def pivot_verdicts_by_call(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = COMPLIANCE_TAGS
) -> DataFrame:
    """Pivot verdicts to one row per call and one column per question in `tags`."""
    return scores.pivot_verdicts(*tables(spark, data_dir, "verdicts"), tags)


def changed_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every verdict change made by a later evaluation."""
    return consistency.changed_verdicts(*tables(spark, data_dir, "verdicts"))


def compare_prompt_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between prompts that answered the same question."""
    return consistency.compare_prompt_versions(*tables(spark, data_dir, "verdicts"))


def status_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the statuses the model returns for each prompt."""
    return consistency.status_vocabulary(*tables(spark, data_dir, "verdicts"))


def sample_verdicts_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of verdicts for manual review."""
    return consistency.sample_verdicts(*tables(spark, data_dir, "verdicts"))
