"""Publish streaming results to the warehouse for use by batch jobs and the report.

Warehouse tables allow one writer at a time, so streams write to their own tables and these functions
run between batch jobs. Each publishes only new or changed rows, so reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.operators.evaluation import is_fully_redacted
from callaudit.operators.keyed import flag_matching_keys, semi_join_keys, anti_join_keys
from callaudit.operators.responses import VERDICT_KEY
from callaudit.plans.audit import ANSWER_KEY
from callaudit.plans.run import Run
from callaudit.plans.verdicts import upsert_verdicts, with_call_period
from callaudit.schemas import CALL_COLUMNS, SCRIPT_VERSION_KEY
from callaudit.session import materialize_parquet
from callaudit.streaming.calls import (
    AuditStream,
    IngestStream,
    RedactionStream,
    ResponseStream,
)

_CALL_VERSION_KEY = ("script_id", "batch_no")


def publish_scripts(run: Run, stream: IngestStream) -> None:
    """Append scripts not yet in the warehouse, including those from files the stream skipped."""
    stream.sweep()
    run.warehouse["scripts"].append_new(stream.result(), ["script_id"])


def publish_redacted_calls(run: Run, stream: RedactionStream) -> None:
    """Upsert the stream's calls as pending evaluation, and mark their scripts as redacted."""
    calls = stream.calls.read()
    _store_calls(run, calls, _filter_unpublished(run, calls))


def publish_audited_calls(run: Run, stream: AuditStream) -> None:
    """Upsert the stream's verdicts and calls. Calls with evaluator errors are left for the batch job to retry."""
    calls = stream.calls.read().filter(f"batch_no <= {stream.verdicts.last_batch_no()}")
    unpublished = _filter_unpublished(run, calls)
    upsert_verdicts(
        run,
        materialize_parquet(
            semi_join_keys(stream.verdicts.read(), unpublished, _CALL_VERSION_KEY),
            compact=True,
        ),
        unpublished,
        ANSWER_KEY,
    )

    answers = semi_join_keys(stream.answers.read(), unpublished, _CALL_VERSION_KEY)
    fully_evaluated = anti_join_keys(
        answers, answers.filter("error IS NOT NULL"), ["script_id"]
    )
    _store_calls(
        run,
        calls,
        flag_matching_keys(
            unpublished.drop("is_evaluated"),
            fully_evaluated,
            ["script_id"],
            "is_evaluated",
        ),
    )


def publish_verdicts(run: Run, stream: ResponseStream) -> None:
    """Upsert verdicts that are new or whose status or summary has changed."""
    existing = run.read("verdicts").filter("is_enabled")
    changed = materialize_parquet(
        anti_join_keys(stream.result(), existing, [*VERDICT_KEY, "status", "summary"])
    )
    upsert_verdicts(
        run,
        materialize_parquet(with_call_period(run, changed, changed), compact=True),
        changed,
        VERDICT_KEY,
    )


def _filter_unpublished(run: Run, calls: DataFrame) -> DataFrame:
    """Return calls that are missing from the warehouse or were redacted more recently than the stored version."""
    existing = (
        run.read("redacted_calls")
        .groupBy("script_id")
        .agg(F.max("redacted_at").alias("stored_at"))
    )
    is_newer = ~(F.col("redacted_at") <= F.col("stored_at")).eqNullSafe(True)
    return materialize_parquet(
        calls.join(existing, "script_id", "left").filter(is_newer)
    )


def _store_calls(run: Run, calls: DataFrame, unpublished: DataFrame) -> None:
    run.warehouse["redacted_calls"].upsert(
        unpublished.select(*CALL_COLUMNS), ["script_id"]
    )
    pending_keys = (
        run.read("scripts").filter("NOT is_redacted").select(*SCRIPT_VERSION_KEY)
    )
    redacted_keys = materialize_parquet(
        semi_join_keys(
            pending_keys, calls.filter(is_fully_redacted()), SCRIPT_VERSION_KEY
        )
    )
    run.warehouse["scripts"].update(redacted_keys, {"is_redacted": True})
