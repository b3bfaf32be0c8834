"""Write redacted calls and their PII audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.operators.audit_log import Stage
from callaudit.operators.evaluation import is_fully_redacted
from callaudit.operators.keyed import current_calls
from callaudit.operators.redaction import (
    Redactor,
    find_leaks,
    filter_pending_redaction,
    redact_calls,
    side_name,
)
from callaudit.plans.open_scripts import OpenScripts, open_scripts
from callaudit.plans.run import Run
from callaudit.schemas import CALL_COLUMNS, SIDES, TEXT_COLUMNS
from callaudit.session import materialize_parquet


def redact_pending_scripts(
    run: Run, redactor: Redactor | None = None, keep_values: bool = False
) -> DataFrame:
    """Redact pending scripts, upsert them into `redacted_calls`, and return the calls written.

    Replaced calls are requeued for evaluation. The PII trail includes the raw values only with
    `keep_values`. A script with a missing side stays pending.
    """
    with open_scripts(run) as scripts:
        return store_redacted_calls(
            run, scripts, draft_redacted_calls(run, scripts, redactor, keep_values)
        )


def draft_redacted_calls(
    run: Run,
    scripts: OpenScripts,
    redactor: Redactor | None = None,
    keep_values: bool = False,
) -> DataFrame:
    """Redact pending scripts and materialize the result in the scratch folder, without modifying any table."""
    pending = run.served(
        filter_pending_redaction(scripts.rows.dropna(subset="script_id")), Stage.REDACT
    )
    redactor = redactor or Redactor(run.read("pii_terms"))
    calls = redact_calls(
        pending, redactor, run.now, with_trail=True, keep_values=keep_values
    )
    return materialize_parquet(
        calls.select(
            *CALL_COLUMNS, "findings", is_fully_redacted().alias("is_complete")
        ),
        compact=True,
    )


def store_redacted_calls(run: Run, scripts: OpenScripts, calls: DataFrame) -> DataFrame:
    """Write the redacted calls, PII trail and outcomes. Scripts are flagged only after all writes succeed."""
    trail_table = run.warehouse["pii_trail"]
    calls_table = run.warehouse["redacted_calls"]
    error = F.coalesce(
        *[
            F.when(~F.col(f"is_{side}_redacted"), f"The {side} side has no text")
            for side in SIDES
        ]
    )
    run.together(
        lambda: trail_table.upsert(calls.select(*trail_table.columns), ["script_id"]),
        lambda: calls_table.upsert(calls.select(*CALL_COLUMNS), ["script_id"]),
        lambda: run.log(
            run.outcomes(Stage.REDACT, calls, "script_id", error), Stage.REDACT
        ),
    )
    scripts.mark("is_redacted", calls.filter("is_complete"))
    return calls.select(*CALL_COLUMNS)


def repair_redacted_calls(run: Run, redactor: Redactor | None = None) -> DataFrame:
    """Redact residual PII in stored calls, and return one row per repaired side.

    Repaired calls are requeued for evaluation. The leaked PII remains readable in the table's
    `unused_folders` until you delete them.
    """
    redactor = redactor or Redactor(run.read("pii_terms"))
    leaking_calls = materialize_parquet(
        find_leaks(
            run.served(current_calls(run.read("redacted_calls"))),
            TEXT_COLUMNS,
            redactor,
        )
    )
    texts = {
        name: F.coalesce(F.col("leaks")[index]["repaired_text"], name)
        for index, name in enumerate(TEXT_COLUMNS)
    }
    repaired = leaking_calls.withColumns(
        {**texts, "is_evaluated": F.lit(False), "redacted_at": run.now}
    )
    run.warehouse["redacted_calls"].upsert(repaired.drop("leaks"), ["script_id"])

    sides = leaking_calls.select(
        "script_id", "account_id", F.posexplode("leaks").alias("side_no", "leak")
    )
    return sides.filter(F.col("leak").isNotNull()).select(
        "script_id", side_name("side_no").alias("side"), "account_id", "leak.*"
    )
