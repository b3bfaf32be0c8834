"""Context shared by all stages of a pipeline run."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import column
from callaudit.functions.times import timestamp_literal
from callaudit.operators.accounts import get_enabled_accounts, resolve_account
from callaudit.operators.audit_log import resolve_component, outcome_status, to_log_rows
from callaudit.operators.keyed import semi_join_keys
from callaudit.sources.landing import FileStore, PackedFiles
from callaudit.sources.tables import Warehouse


class Run:
    """Run context: the warehouse, the file store, the timestamp for all written rows, and the accounts in scope.

    `files` defaults to the warehouse's own landing table. `accounts` is a collection or a
    comma-separated string of case-insensitive names; an unknown name raises `ValueError`.
    `periods` limits the stages to the stored calls of those months, in `yyyyMM` format. With
    `require_settings`, a stage skips accounts that have no enabled settings for it or
    for an earlier stage of the audit. Their work stays pending.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        time: datetime | None = None,
        files: FileStore | None = None,
        accounts: Collection[str] | str | None = None,
        periods: Collection[str] | None = None,
        require_settings: bool = False,
    ):
        if time is not None and time.tzinfo is None:
            raise ValueError("The run time needs a time zone.")
        self.warehouse = warehouse
        self.time = (time or datetime.now(UTC)).astimezone(UTC)
        self.files = files or PackedFiles(warehouse)
        self.periods = periods
        self.require_settings = require_settings
        self._served = None if accounts is None else self._look_up(accounts)

    def _look_up(self, accounts: Collection[str] | str) -> dict[str, str]:
        names = {
            name.strip().lower()
            for name in (accounts.split(",") if isinstance(accounts, str) else accounts)
        }
        known_accounts = self.read("accounts").select(
            "account_id", F.lower("account_name").alias("name")
        )
        names_by_id = dict(
            known_accounts.filter(F.col("name").isin(list(names))).collect()
        )
        if unknown_names := names - set(names_by_id.values()):
            raise ValueError(f"Unknown accounts: {', '.join(sorted(unknown_names))}")
        return names_by_id

    @property
    def now(self) -> Column:
        return timestamp_literal(self.time)

    @property
    def day(self) -> str:
        return f"{self.time:%Y%m%d}"

    @property
    def period(self) -> str:
        return f"{self.time:%Y%m}"

    def read(self, table: str) -> DataFrame:
        return self.warehouse.read(table)

    def serves(self, df: DataFrame) -> Column:
        """Return a predicate matching this run's accounts on `account_id` if present, otherwise on `account_name`."""
        if self._served is None:
            return F.lit(True)
        if "account_id" in df.columns:
            return F.col("account_id").isin(list(self._served))
        return (
            F.lower("account_name").isin(list(self._served.values())).eqNullSafe(True)
        )

    def served(self, df: DataFrame, stage: str | None = None) -> DataFrame:
        """Filter `df` to this run's accounts and, if it has a `period` column, to this run's periods."""
        df = df.filter(self.serves(df))
        if self.periods is not None and "period" in df.columns:
            df = df.filter(F.col("period").isin(list(self.periods)))
        if stage is None or not self.require_settings:
            return df
        accounts = self.read("accounts")
        resolved = df if "account_id" in df.columns else resolve_account(df, accounts)
        return semi_join_keys(
            resolved, get_enabled_accounts(accounts, stage), ["account_id"]
        ).select(*df.columns)

    def together(self, *writes: Callable[[], object]) -> list:
        """Run independent writes concurrently and return their results once all have finished."""
        with ThreadPoolExecutor(len(writes)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.warehouse.spark)(write))
                for write in writes
            ]
        return [future.result() for future in futures]

    def outcomes(
        self,
        stage: str,
        df: DataFrame,
        item_id: Column | str,
        error: Column | str,
        file_name: Column | str | None = None,
    ) -> DataFrame:
        """Build a stage outcome for each row of `df`: failure if `error` is non-null, otherwise success."""
        if "account_id" not in df.columns:
            df = resolve_account(df, self.read("accounts"))
        return df.select(
            "account_id",
            F.lit(stage).alias("component_name"),
            column(item_id).alias("item_id"),
            column(item_id if file_name is None else file_name).alias("file_name"),
            outcome_status(column(error).isNotNull()).alias("status"),
            column(error).alias("details"),
            self.now.alias("logged_at"),
        )

    def log(self, outcomes: DataFrame, stage: str | None = None) -> None:
        """Append outcomes to the audit log. Idempotent across restarts with the same run time.

        Pass `stage` when all outcomes belong to one stage, so the duplicate check skips other stages' rows.
        """
        dedup_filter = self.is_own_log_row()
        if stage is not None:
            dedup_filter &= F.col("component_id") == resolve_component(F.lit(stage))
        self.warehouse["audit_log"].append_new(
            to_log_rows(outcomes), ["log_id"], dedup_filter
        )

    def is_own_log_row(self) -> Column:
        return (F.col("period") == self.period) & (F.col("created_at") == self.now)
