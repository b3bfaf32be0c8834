"""Build the audit report: one numbered row per call, applicable question and outcome."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import stable_id
from callaudit.operators.keyed import current_calls, skew_join, semi_join_keys
from callaudit.operators.ordering import with_serial
from callaudit.session import broadcast_if_small

QUESTION_COLUMNS = (
    "tag",
    "is_unauth_tag",
    "category",
    "source",
    "criticality",
    "question",
    "criteria",
    "verification_type",
)
REPORT_COLUMNS = (
    "script_id",
    "account_name",
    "tag",
    "is_unauthenticated",
    "is_unauth_tag",
    "category",
    "source",
    "criticality",
    "question",
    "criteria",
    "verification_type",
    "status",
    "summary",
)
_WORDING_COLUMNS = ("account_name", *QUESTION_COLUMNS)
_LINE_COLUMNS = ("script_id", "wording", "is_unauthenticated", "status", "summary")


class Report(NamedTuple):
    """A report split into fact rows (`lines`) and a lookup table of question text (`wordings`).

    The lines hold only a hash of the long text columns, which keeps shuffles small.
    """

    lines: DataFrame
    wordings: DataFrame

    def rows(self) -> DataFrame:
        """Join `lines` with `wordings` to produce the full report rows."""
        extra_cols = [
            name
            for name in self.lines.columns
            if name not in (*_LINE_COLUMNS, *_WORDING_COLUMNS)
        ]
        joined = skew_join(
            self.lines.select(*_LINE_COLUMNS, *extra_cols),
            broadcast_if_small(self.wordings.distinct()),
            ["wording"],
        )
        return joined.select(*REPORT_COLUMNS, *extra_cols)


def _wording_digest() -> Column:
    return F.unhex(stable_id(*_WORDING_COLUMNS)).alias("wording")


def join_report(
    verdicts: DataFrame,
    scenarios: DataFrame,
    accounts: DataFrame,
    prompts: DataFrame,
    redacted_calls: DataFrame,
) -> Report:
    """Build distinct report rows from the enabled verdicts with a matching scenario, account, prompt and call."""
    questions = broadcast_if_small(
        scenarios.join(accounts.select("account_id", "account_name"), "account_id")
        .select("account_id", "scenario_id", _wording_digest(), *_WORDING_COLUMNS)
        .distinct()
    )
    scenario_key = ["account_id", "scenario_id"]
    lines = (
        semi_join_keys(verdicts.filter("is_enabled"), prompts, ["prompt_id"])
        .transform(
            skew_join,
            questions.select(*scenario_key, "wording", "is_unauth_tag"),
            scenario_key,
        )
        .select("script_id", "wording", "is_unauth_tag", "status", "summary")
        .distinct()
        .transform(
            skew_join,
            current_calls(redacted_calls, "is_unauthenticated"),
            ["script_id"],
        )
    )
    return Report(lines, questions.select("wording", *_WORDING_COLUMNS))


def is_question_applicable(flag_col: str = "is_unauthenticated") -> Column:
    """Check whether the question matches the call's authentication status. A null status matches all questions."""
    return F.col(flag_col).isNull() | (F.col(flag_col) == F.col("is_unauth_tag"))


def build_initial_report(new_report: Report, run_time: Column) -> Report:
    """Build the report from a run's applicable rows when there is no history."""
    return Report(
        new_report.lines.filter(is_question_applicable()).select(
            *_LINE_COLUMNS, run_time.alias("executed_at")
        ),
        new_report.wordings,
    )


def merge_report_history(
    history: DataFrame, new_report: Report, run_time: Column
) -> Report:
    """Merge a run into the stored report.

    Duplicate rows keep the latest `executed_at`, and a changed verdict adds a row without replacing
    the old one. For a previously reported call, the authentication flag of its oldest row determines
    which questions apply.
    """
    oldest = history.groupBy("script_id").agg(
        F.min(F.struct("executed_at", "is_unauthenticated")).alias("oldest")
    )
    is_unauthenticated = F.when(
        F.col("oldest").isNull(), F.col("is_unauthenticated")
    ).otherwise(F.col("oldest.is_unauthenticated"))
    applicable_lines = (
        skew_join(new_report.lines, oldest, ["script_id"], "left")
        .withColumn("call_flag", is_unauthenticated)
        .filter(is_question_applicable("call_flag"))
    )
    history = history.withColumn("wording", _wording_digest())
    lines = (
        history.select(*_LINE_COLUMNS, "executed_at")
        .union(applicable_lines.select(*_LINE_COLUMNS, run_time))
        .groupBy(*_LINE_COLUMNS)
        .agg(F.max("executed_at").alias("executed_at"))
    )
    return Report(
        lines, new_report.wordings.union(history.select(*new_report.wordings.columns))
    )


def number_report_rows(report: Report) -> DataFrame:
    """Number the rows from 1, keeping each call's rows contiguous. Question text is joined only after the sort."""
    rows = Report(
        with_serial(report.lines, _LINE_COLUMNS, "serial_no"), report.wordings
    ).rows()
    return rows.select("serial_no", *rows.drop("serial_no").columns)


def number_alphabetically(rows: DataFrame) -> DataFrame:
    """Sort full report rows by `REPORT_COLUMNS` for readability and number them from 1."""
    return with_serial(rows, REPORT_COLUMNS, "serial_no").select(
        "serial_no", *rows.columns
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the stored report by `serial_no`."""
    return report.orderBy("serial_no")
