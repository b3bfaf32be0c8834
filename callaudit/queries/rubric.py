"""Queries for rubric uploads, prompt registration and rubric coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callaudit.operators import verdicts
from callaudit.operators.prompts import resolve_conflicts_sequentially
from callaudit.plans import rubric
from callaudit.queries.snapshot import new_run, tables

UPLOAD_COLUMNS = (
    "upload_file",
    "row_no",
    "outcome",
    "scenario_id",
    "tag",
    "question",
    "criteria",
    "is_unauth_tag",
    "is_enabled",
    "created_at",
    "tag_id",
    "is_standard",
)


def upload_rubric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every uploaded rubric row, cleaned, with its outcome: added, skipped or rejected."""
    run = new_run(spark, data_dir)
    return rubric.upload_rubric(run, run.read("rubric_uploads")).rows.select(
        *UPLOAD_COLUMNS
    )


def latest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest tags in the registry after the upload."""
    run = new_run(spark, data_dir)
    return rubric.upload_rubric(run, run.read("rubric_uploads")).latest_tags.select(
        "tag_id", "tag", "is_standard"
    )


def register_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register pending prompt files and return each with its new ID and archive path, or its validation error."""
    return rubric.register_prompts(new_run(spark, data_dir))


def admit_prompts_in_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which valid prompt files would be accepted if loaded sequentially."""
    run = new_run(spark, data_dir)
    return resolve_conflicts_sequentially(
        rubric.check_prompt_files(run, rubric.read_pending_prompt_files(run))
    )


def rubric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions covered by zero or multiple prompts, and prompt tags with no matching question."""
    return verdicts.rubric_coverage(
        *tables(spark, data_dir, "scenarios", "prompts", "verdicts")
    )
