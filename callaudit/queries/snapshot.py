"""Helpers for reading a snapshot directory and creating runs seeded from it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from callaudit.plans.run import Run
from callaudit.session import scratch_folder
from callaudit.sources.tables import Warehouse, read_table

# Snapshot runs use fixed timestamps so that results are reproducible.
RUN_TIME = datetime(2024, 2, 1, tzinfo=UTC)
LAST_MONTH_START = datetime(2024, 1, 1, tzinfo=UTC)
RECENT_PERIODS = ("202401", "202402")


def tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the named snapshot tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in table_names]


def new_warehouse(spark: SparkSession, data_dir: str | None = None) -> Warehouse:
    """Create a scratch warehouse, seeded from the snapshot in `data_dir` if given and empty otherwise."""
    return Warehouse(
        spark, scratch_folder(spark, "warehouse"), seed_folder=data_dir
    ).create()


def new_run(spark: SparkSession, data_dir: str) -> Run:
    return Run(new_warehouse(spark, data_dir), RUN_TIME)
