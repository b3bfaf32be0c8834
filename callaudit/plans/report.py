"""Publish and export the audit report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.operators import report
from callaudit.operators.verdicts import (
    COMPLETE_AUDIT_MIN_RESULTS,
    filter_complete_call_verdicts,
)
from callaudit.plans.run import Run
from callaudit.sources.sheets import read_csv, write_csv


def publish_report(
    run: Run,
    from_period: str | None = None,
    min_results: int | None = None,
    as_of_run_time: bool = False,
) -> DataFrame:
    """Merge the current verdicts into the stored report, overwrite the table, and return the result.

    `from_period` reads only the verdicts of that month and later. `min_results` keeps only calls
    with at least that many verdicts. `as_of_run_time` ignores rows written at or after the run time,
    to backfill a past run. Report rows for accounts outside the run's scope are preserved.
    """
    table = run.warehouse["report"]
    verdicts = run.read("verdicts")
    calls = run.read("redacted_calls")
    if from_period is not None:
        verdicts = verdicts.filter(F.col("period") >= from_period)
    if as_of_run_time:
        verdicts = verdicts.filter(F.col("created_at") < run.now)
        calls = calls.filter(F.col("redacted_at") < run.now)

    fresh_report = _build_fresh_report(run, verdicts, calls, min_results)
    if table.has_files():
        rows = report.merge_report_history(table.read(), fresh_report, run.now)
    else:
        rows = report.build_initial_report(fresh_report, run.now)
    return table.replace(report.number_report_rows(rows))


def export_report(
    run: Run, folder: str, min_results: int | None = COMPLETE_AUDIT_MIN_RESULTS
) -> DataFrame:
    """Write the report of fully evaluated calls as CSV to a new folder, and read it back.

    Reading the files in name order yields the rows sorted by serial number.
    """
    fresh_report = _build_fresh_report(
        run, run.read("verdicts"), run.read("redacted_calls"), min_results
    )
    ordered = report.number_alphabetically(
        report.build_initial_report(fresh_report, run.now).rows().drop("executed_at")
    )
    write_csv(ordered, folder)
    return read_csv(run.warehouse.spark, folder, ordered.schema)


def _build_fresh_report(
    run: Run, verdicts: DataFrame, calls: DataFrame, min_results: int | None
) -> report.Report:
    if min_results is not None:
        verdicts = filter_complete_call_verdicts(verdicts, min_results)
    return report.join_report(
        run.served(verdicts),
        run.read("scenarios"),
        run.read("accounts"),
        run.read("prompts"),
        calls,
    )
