"""Process model response deliveries into the responses and verdicts tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.operators import responses
from callaudit.operators.audit_log import Stage
from callaudit.operators.keyed import (
    flag_repeats,
    skew_join,
    semi_join_keys,
    anti_join_keys,
)
from callaudit.operators.responses import RESPONSE_KEY, VERDICT_KEY
from callaudit.operators.verdicts import (
    classify_changes,
    merge_verdicts,
    find_stale_calls,
)
from callaudit.plans.run import Run
from callaudit.session import broadcast_if_small, checkpoint, materialize_parquet

# Evaluation and response splitting log under the same stage. This `file_name` identifies the split step.
SPLIT_STEP = "verdicts"


class Split(NamedTuple):
    """One row per delivery with its first `problem`, and one per answer with its links to the rubric."""

    deliveries: DataFrame
    linked: DataFrame


def store_verdicts(run: Run, retry_quarantined: bool = False) -> DataFrame:
    """Split new deliveries into verdicts, upsert them, and return the verdicts written with their `change`.

    Invalid responses and tags are quarantined while valid tags are kept. After fixing the
    rubric, use `retry_quarantined` to reprocess the quarantined responses.
    """
    deliveries, linked = split_responses(run, retry_quarantined)
    verdicts = materialize_parquet(
        responses.select_latest_verdicts(linked, "period"), compact=True
    )
    changes, _ = run.together(
        lambda: upsert_verdicts(run, verdicts, deliveries, VERDICT_KEY),
        lambda: store_responses(run, deliveries),
    )
    finish_split(run, deliveries)
    return changes


def split_responses(run: Run, retry_quarantined: bool = False) -> Split:
    """Parse all deliveries for calls with a new delivery, link them to the rubric, and quarantine invalid records.

    A call's earlier deliveries are reprocessed so that a late-arriving delivery cannot overwrite a newer one.
    """
    delivered = run.read("model_responses")
    if run.warehouse["deliveries"].has_files():
        pending_ids = anti_join_keys(
            delivered, run.read("deliveries").filter("is_processed"), ["response_id"]
        ).select("script_id")
        if retry_quarantined:
            pending_ids = pending_ids.union(run.read("quarantine").select("script_id"))
        delivered = run.warehouse["model_responses"].matching(
            materialize_parquet(pending_ids)
        )
    deduplicated = responses.deduplicate_deliveries(
        flag_repeats(delivered, ["response_id"])
    )
    enriched = with_call_period(
        run,
        run.served(responses.with_account(deduplicated, run.read("accounts"))),
        delivered,
    )
    parsed = materialize_parquet(
        responses.with_answers(responses.validate_responses(enriched)), compact=True
    )

    links = responses.build_rubric_links(run.read("scenarios"), run.read("prompts"))
    linked = materialize_parquet(
        responses.link_responses(parsed, run.read("evaluation_tags"), links, "period"),
        compact=True,
    )
    return Split(
        quarantine(
            run, responses.filter_rejected(linked), parsed.drop("answers", "period")
        ),
        linked,
    )


def quarantine(run: Run, rejected: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Quarantine rejected records, and return the deliveries with their first `problem` and an `is_split` flag."""
    table = run.warehouse["quarantine"]
    table.upsert(
        responses.build_quarantine_rows(rejected, deliveries),
        ["response_id"],
        replacing=deliveries,
    )
    errors = broadcast_if_small(
        table.read().select("response_id", F.get("faults.reason", 0).alias("problem"))
    )
    return deliveries.join(errors, "response_id", "left").withColumn(
        "is_split", F.col("problem").isNull()
    )


def finish_split(run: Run, deliveries: DataFrame) -> None:
    """Log outcomes, flag evaluated calls and acknowledge deliveries. Call after writing verdicts and responses."""
    calls = deliveries.groupBy("account_id", "script_id").agg(
        F.max(F.struct("received_at", "problem"))["problem"].alias("problem")
    )
    outcomes = run.outcomes(
        Stage.EVALUATE, calls, "script_id", "problem", F.lit(SPLIT_STEP)
    )
    run.together(
        lambda: run.log(outcomes, Stage.EVALUATE),
        lambda: _mark_split_calls(run, deliveries),
    )
    acknowledge_deliveries(run, deliveries)


def with_call_period(run: Run, df: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the verdict partition column `period`, looked up for `calls` and defaulting to the run's period."""
    stored_calls = semi_join_keys(run.read("redacted_calls"), calls, ["script_id"])
    periods = stored_calls.groupBy("script_id").agg(F.min("period").alias("period"))
    return skew_join(df, periods.hint("shuffle_hash"), ["script_id"], "left").fillna(
        {"period": run.period}
    )


def upsert_verdicts(
    run: Run, verdicts: DataFrame, calls: DataFrame, merge_key: Sequence[str]
) -> DataFrame:
    """Upsert the `verdicts` of `calls`, and return them with their `change`.

    Existing verdicts are found in one scan of the stored script ids and materialized, so their
    folders are reread only for a rewrite. `verdicts` is read more than once, so materialize it first
    if it requires a shuffle.
    """
    table = run.warehouse["verdicts"]
    existing = materialize_parquet(
        table.matching(calls.select("script_id"), located=True), compact=True
    )
    changes = classify_changes(verdicts, existing, merge_key, run.now)
    updated_ids = changes.filter("change = 'updated'").select("script_id")
    table.rewrite(
        updated_ids,
        lambda target: merge_verdicts(target, changes, merge_key, run.now),
        among=existing,
    )
    return changes


def upsert_responses(run: Run, new_deliveries: DataFrame) -> None:
    """Upsert one response per account, call and prompt pair, deferring the split into verdicts."""
    deliveries = responses.with_account(
        responses.deduplicate_deliveries(new_deliveries), run.read("accounts")
    )
    validated = materialize_parquet(
        responses.validate_responses(run.served(deliveries)).drop("entries")
    )
    store_responses(run, validated.withColumn("is_split", F.lit(False)))
    acknowledge_deliveries(run, validated, is_processed=False)


def store_responses(run: Run, deliveries: DataFrame) -> None:
    """Merge deliveries that passed validation (null `fault`) into the responses table."""
    table = run.warehouse["responses"]
    valid = deliveries.filter(F.col("fault").isNull())
    keys = valid.select(*RESPONSE_KEY)
    acknowledged = run.warehouse["deliveries"].matching(keys).filter("fault IS NULL")
    table.upsert(
        responses.merge_responses(table.matching(keys), valid, acknowledged),
        RESPONSE_KEY,
        replacing=keys,
    )


def mark_evaluated_calls(run: Run, deliveries: DataFrame) -> None:
    """Write the `is_split` flags, then mark calls as evaluated if all their stored responses split without errors."""
    store_responses(run, deliveries)
    _mark_split_calls(run, deliveries)


def _mark_split_calls(run: Run, deliveries: DataFrame) -> None:
    progress = responses.summarize_split_progress(
        semi_join_keys(run.read("responses"), deliveries, ["script_id"])
    )
    completed_ids = materialize_parquet(
        progress.filter("n_split = n_responses").select("script_id")
    )
    run.warehouse["redacted_calls"].update(completed_ids, {"is_evaluated": True})


def acknowledge_deliveries(
    run: Run, deliveries: DataFrame, is_processed: bool = True
) -> None:
    """Record deliveries to avoid double counting. With `is_processed`, they are also no longer pending a split."""
    table = run.warehouse["deliveries"]
    rows = deliveries.withColumn("is_processed", F.lit(is_processed)).select(
        *table.columns
    )
    table.append_new(rows, ["response_id", "is_processed"])


def requeue_stale_calls(run: Run) -> DataFrame:
    """Requeue evaluated calls whose current verdicts came from retired prompts."""
    stale = checkpoint(
        find_stale_calls(
            run.served(run.read("verdicts")),
            run.read("prompts"),
            run.read("redacted_calls"),
        )
    )
    requeued = stale.filter("is_requeued").select("script_id", "redacted_at", "period")
    run.warehouse["redacted_calls"].update(requeued, {"is_evaluated": False})
    return stale.select(
        "account_id",
        "script_id",
        "n_verdicts",
        "n_stale",
        "last_stale_at",
        "is_requeued",
    )
