"""Select current verdicts, upsert new ones, and find missing or stale verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import stable_id
from callaudit.functions.text import normalize_label
from callaudit.operators.evaluation import is_fully_redacted
from callaudit.operators.keyed import (
    current_calls,
    flag_matching_keys,
    greatest_per_key,
    skew_join,
    split_by_keys,
)
from callaudit.operators.prompts import QUESTION_KEY, explode_prompt_questions
from callaudit.operators.rubric import normalize_question_keys
from callaudit.schemas import SIDES
from callaudit.session import materialize_parquet

# Minimum number of verdicts for a call to count as fully audited.
COMPLETE_AUDIT_MIN_RESULTS = 45


def get_current_verdicts(
    verdicts: DataFrame, *columns: Column | str, per: Sequence[str] = ()
) -> DataFrame:
    """Return `columns` of the latest enabled verdict for each account, call, normalized tag and any `per` keys."""
    key_cols = ["account_id", "script_id", "tag", *per]
    enabled = verdicts.filter("is_enabled").withColumn("tag", normalize_label("tag"))
    return greatest_per_key(
        enabled.select(*key_cols, "updated_at", "verdict_id", *columns),
        key_cols,
        ["updated_at", "verdict_id"],
    )


def is_passed() -> Column:
    """Return true for the status 'yes', false for 'no', and null (undecided) for anything else."""
    status = normalize_label("status")
    return F.when(status == "yes", True).when(status == "no", False).alias("is_passed")


def classify_changes(
    incoming: DataFrame, existing: DataFrame, key_cols: Sequence[str], run_time: Column
) -> DataFrame:
    """Add `change` (inserted or updated) and the key's original `created_at` to each incoming verdict.

    Rows for calls in `existing` are joined eagerly and materialized to the scratch directory. The rest
    can only be inserts, so they are read from `incoming` without being copied.
    """
    existing_keys = (
        normalize_question_keys(existing)
        .groupBy(*key_cols)
        .agg(F.min("created_at").alias("created_at"))
    )
    matched, unmatched = split_by_keys(incoming, existing, ["script_id"])
    joined = materialize_parquet(
        matched.join(existing_keys.hint("merge"), list(key_cols), "left"), compact=True
    )
    return joined.unionByName(unmatched, allowMissingColumns=True).withColumns(
        {
            "change": F.when(F.col("created_at").isNull(), "inserted").otherwise(
                "updated"
            ),
            "created_at": F.coalesce("created_at", run_time),
        }
    )


def merge_verdicts(
    existing: DataFrame, changes: DataFrame, key_cols: Sequence[str], run_time: Column
) -> DataFrame:
    """Upsert `changes` into `existing`. An update sets only the status, summary, enabled flag and update time."""
    incoming = changes.withColumns({"is_enabled": F.lit(True), "updated_at": run_time})
    update_cols = ("status", "summary", "is_enabled", "updated_at")
    updates = incoming.filter("change = 'updated'").select(
        F.struct(*key_cols, *update_cols).alias("new")
    )
    normalized_keys = {
        name: normalize_label(name) for name in ("verification_type", "tag")
    }
    join_conditions = [
        normalized_keys.get(name, F.col(name)) == F.col(f"new.{name}")
        for name in key_cols
    ]
    # Force a sort-merge join: staged changes are far larger than their file size suggests and must not be broadcast.
    joined = existing.join(updates.hint("merge"), join_conditions, "left")
    updated = joined.withColumns(
        {name: F.coalesce(f"new.{name}", name) for name in update_cols}
    )
    inserts = incoming.filter("change = 'inserted'").withColumn(
        "verdict_id", stable_id(*key_cols)
    )
    insert_cols = [name for name in existing.columns if name in inserts.columns]
    return updated.drop("new").unionByName(
        inserts.select(*insert_cols), allowMissingColumns=True
    )


def count_verdicts(
    verdicts: DataFrame, min_results: int = COMPLETE_AUDIT_MIN_RESULTS
) -> DataFrame:
    """Count all verdicts per call, keeping the calls with at least `min_results`."""
    return (
        verdicts.groupBy("script_id")
        .agg(F.count("*").alias("n_verdicts"))
        .filter(F.col("n_verdicts") >= min_results)
    )


def filter_complete_call_verdicts(
    verdicts: DataFrame, min_results: int = COMPLETE_AUDIT_MIN_RESULTS
) -> DataFrame:
    """Return all verdicts of the calls that have at least `min_results` verdicts."""
    return skew_join(verdicts, count_verdicts(verdicts, min_results), ["script_id"])


def rubric_coverage(
    scenarios: DataFrame, prompts: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Count the enabled scenarios, prompts and answered calls for each question, and add its coverage `state`."""
    question_refs = (
        normalize_question_keys(scenarios.filter("is_enabled"))
        .select(*QUESTION_KEY)
        .unionByName(
            explode_prompt_questions(prompts).select(*QUESTION_KEY, "prompt_id"),
            allowMissingColumns=True,
        )
    )
    questions = (
        question_refs.dropna(subset=list(QUESTION_KEY))
        .groupBy(*QUESTION_KEY)
        .agg(
            F.count_if(F.col("prompt_id").isNull()).alias("n_scenarios"),
            F.count_distinct("prompt_id").alias("n_prompts"),
        )
    )
    call_counts = (
        normalize_question_keys(verdicts.filter("is_enabled"))
        .groupBy(*QUESTION_KEY)
        .agg(F.count_distinct("script_id").alias("n_calls"))
    )
    state = (
        F.when(F.col("n_scenarios") == 0, "no_scenario")
        .when(F.col("n_prompts") == 0, "unprompted")
        .when(F.col("n_prompts") > 1, "conflict")
        .otherwise("covered")
    )
    return (
        questions.join(call_counts, list(QUESTION_KEY), "left")
        .fillna({"n_calls": 0})
        .withColumn("state", state)
    )


def missing_verdicts(
    redacted_calls: DataFrame, prompts: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return the tags in each evaluated call's prompts that have no enabled verdict."""
    questions = explode_prompt_questions(prompts).filter(
        F.col("verification_type").isin(*SIDES)
    )
    expected = questions.groupBy("account_id", "tag").agg(
        F.min("prompt_id").alias("prompt_id")
    )
    calls = current_calls(redacted_calls, "account_id", "is_evaluated").filter(
        "is_evaluated"
    )
    answered = verdicts.groupBy("script_id", normalize_label("tag").alias("tag")).agg(
        F.bool_or("is_enabled").alias("is_answered")
    )
    return (
        skew_join(calls, expected, ["account_id"])
        .join(answered, ["script_id", "tag"], "left")
        .filter(~F.col("is_answered").eqNullSafe(True))
        .select(
            "script_id",
            "tag",
            "account_id",
            "prompt_id",
            F.col("is_answered").isNotNull().alias("has_disabled"),
        )
    )


def find_stale_calls(
    verdicts: DataFrame, prompts: DataFrame, redacted_calls: DataFrame
) -> DataFrame:
    """Return calls with a current verdict from a prompt that is no longer enabled, flagging those to requeue."""
    current = flag_matching_keys(
        get_current_verdicts(verdicts, "prompt_id"),
        prompts.filter("is_enabled"),
        ["account_id", "prompt_id"],
        "is_fresh",
    )
    stale_at = F.when(~F.col("is_fresh"), F.col("updated_at"))
    call_stats = current.groupBy("account_id", "script_id").agg(
        F.count("*").alias("n_verdicts"),
        F.count(stale_at).alias("n_stale"),
        F.max(stale_at).alias("last_stale_at"),
    )
    calls = current_calls(
        redacted_calls,
        "is_agent_redacted",
        "is_customer_redacted",
        "is_evaluated",
        "redacted_at",
        "period",
    )
    evaluated = calls.filter(is_fully_redacted() & F.col("is_evaluated")).select(
        "script_id", "redacted_at", "period"
    )
    stale = call_stats.filter("n_stale > 0").join(evaluated, "script_id", "left")
    return stale.withColumn("is_requeued", F.col("redacted_at").isNotNull())
