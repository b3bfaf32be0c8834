"""Operational queries: audit logs, backlogs, data quality checks and table maintenance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callaudit.analytics import sketches
from callaudit.operators import constraints, monitoring
from callaudit.plans import maintenance
from callaudit.queries.snapshot import new_warehouse, tables
from callaudit.sources.tables import read_table


def write_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reported step outcomes to the audit log, and return the inserted rows."""
    warehouse = new_warehouse(spark, data_dir)
    return maintenance.write_audit_log(warehouse, warehouse.read("step_outcomes")).drop(
        "period"
    )


def summarize_stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run status per stage, account and day."""
    return monitoring.summarize_stage_runs(*tables(spark, data_dir, "step_outcomes"))


def batch_archive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive status of each transcription batch."""
    return monitoring.batch_archive_status(
        *tables(spark, data_dir, "scripts", "step_outcomes")
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure counts and time to recovery for failed items."""
    return monitoring.failure_episodes(*tables(spark, data_dir, "step_outcomes"))


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent error messages for each stage."""
    return monitoring.find_frequent_errors(*tables(spark, data_dir, "step_outcomes"))


def stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls pending at each stage."""
    return monitoring.stage_backlog(
        *tables(spark, data_dir, "scripts", "redacted_calls", "verdicts")
    )


def approx_turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the time to a call's first verdict."""
    return sketches.compute_turnaround_quantiles(
        *tables(spark, data_dir, "scripts", "verdicts")
    )


def approx_call_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate call length quantiles for sizing model requests."""
    return sketches.compute_call_length_quantiles(*tables(spark, data_dir, "scripts"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the tables for duplicate keys, missing values and orphaned rows."""
    return constraints.check_constraints(partial(read_table, spark, data_dir))


def compact_script_month(
    spark: SparkSession, data_dir: str, period: str = "202312"
) -> DataFrame:
    """Deduplicate one monthly partition of the scripts table, and return size statistics for the whole table."""
    warehouse = new_warehouse(spark)
    warehouse["scripts"].append(*tables(spark, data_dir, "scripts"))
    maintenance.compact_scripts(warehouse, period)
    return maintenance.script_statistics(warehouse.read("scripts"))
