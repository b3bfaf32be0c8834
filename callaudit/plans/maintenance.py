"""Table maintenance: compaction, statistics, migration and audit log writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.operators.accounts import resolve_account
from callaudit.operators.audit_log import to_log_rows
from callaudit.operators.keyed import current_scripts
from callaudit.schemas import SCRIPT_COLUMNS, TEXT_COLUMNS
from callaudit.sources.monthly_tables import read_monthly_scripts
from callaudit.sources.tables import Warehouse


def compact_scripts(warehouse: Warehouse, period: str) -> None:
    """Deduplicate one monthly partition to a single row per call. No other partition is read or written."""
    table = warehouse["scripts"]
    table.replace(current_scripts(table.read([period])), [period])


def script_statistics(scripts: DataFrame) -> DataFrame:
    """Count rows, calls, errors and characters per month and account, to measure compaction savings."""
    agent_chars, customer_chars = (
        F.zeroifnull(F.length(name)).cast("bigint") for name in TEXT_COLUMNS
    )
    return scripts.groupBy("period", "account_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("script_id").alias("n_scripts"),
        F.count_if("is_error").alias("n_errors"),
        F.sum(agent_chars + customer_chars).alias("n_chars"),
    )


def migrate_monthly_scripts(warehouse: Warehouse, folder: str) -> DataFrame:
    """Merge the monthly tables in `folder` into the scripts table, one typed row per call.

    Keeps the latest row and the earliest period for each call. Returns the inserted scripts, each
    with its source row count in `n_copies`.
    """
    source = read_monthly_scripts(warehouse.spark, folder)
    value_columns = [
        name
        for name in SCRIPT_COLUMNS
        if name not in ("script_id", "created_at", "period")
    ]
    deduplicated = source.groupBy("script_id").agg(
        F.max(F.struct("created_at", *value_columns)).alias("row"),
        F.min("period").alias("period"),
    )
    inserted = warehouse["scripts"].append_new(
        deduplicated.select("script_id", "row.*", "period"), ["script_id"]
    )
    return inserted.join(
        source.groupBy("script_id").agg(F.count("*").alias("n_copies")), "script_id"
    )


def write_audit_log(warehouse: Warehouse, outcomes: DataFrame) -> DataFrame:
    """Append `step_outcomes` rows that are not yet in the audit log, and return the inserted rows."""
    log_rows = to_log_rows(resolve_account(outcomes, warehouse.read("accounts")))
    return warehouse["audit_log"].append_new(log_rows, ["log_id"])
