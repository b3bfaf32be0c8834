"""Consistency metrics and review sampling for the language model's verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.functions.text import normalize_label
from callaudit.operators.keyed import skew_join
from callaudit.operators.ordering import top_k_per_key, with_previous_value
from callaudit.operators.verdicts import get_current_verdicts, is_passed

_QUESTION_KEY_COLS = ("account_id", "script_id", "tag")


def _filter_reevaluation_candidates(verdicts: DataFrame) -> DataFrame:
    """Return enabled verdicts with normalized tags, dropping most whose question was evaluated only once.

    Counting key hashes is far cheaper than sorting rows, and a hash collision only retains extra rows.
    """
    enabled = verdicts.filter("is_enabled").withColumn("tag", normalize_label("tag"))
    enabled = enabled.withColumn("digest", F.xxhash64(*_QUESTION_KEY_COLS))
    duplicate_hashes = (
        enabled.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1")
    )
    return skew_join(enabled, duplicate_hashes, ["digest"], "left_semi")


def changed_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return verdicts whose status differs from the previous verdict for the same call and question."""
    order_cols = ["updated_at", "verdict_id"]
    candidates = _filter_reevaluation_candidates(verdicts).select(
        *_QUESTION_KEY_COLS,
        *order_cols,
        "prompt_id",
        normalize_label("status").alias("status"),
    )
    history = with_previous_value(
        candidates,
        _QUESTION_KEY_COLS,
        order_cols,
        F.struct("status", "prompt_id"),
        "old",
    )
    return history.filter(F.col("old.status") != F.col("status")).select(
        "verdict_id",
        *_QUESTION_KEY_COLS,
        F.col("old.status").alias("old_status"),
        "status",
        F.col("old.prompt_id").alias("old_prompt_id"),
        "prompt_id",
        F.col("updated_at").alias("changed_at"),
    )


def compare_prompt_versions(verdicts: DataFrame) -> DataFrame:
    """Compute the agreement rate of each prompt pair on the calls and questions that both decided.

    Each call's verdicts are reduced to patterns of prompts and outcomes, and calls with identical
    patterns are pooled. Prompts are then compared once per pool rather than once per verdict.
    """
    decided = get_current_verdicts(
        _filter_reevaluation_candidates(verdicts), is_passed(), per=["prompt_id"]
    ).dropna(subset=["is_passed"])
    pools = (
        decided.groupBy(*_QUESTION_KEY_COLS)
        .agg(
            F.sort_array(F.collect_list(F.struct("prompt_id", "is_passed"))).alias(
                "pattern"
            )
        )
        .filter(F.array_size("pattern") > 1)
        .groupBy("account_id", "script_id", "pattern")
        .agg(F.count("*").alias("n_tags"))
        .groupBy("account_id", "script_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("pattern", "n_tags"))).alias(
                "patterns"
            )
        )
        .groupBy("account_id", "patterns")
        .agg(F.count("*").alias("n_calls"), F.min("script_id").alias("pool"))
    )
    prompt_pairs = (
        pools.select("account_id", "pool", "n_calls", F.inline("patterns"))
        .select("*", F.posexplode("pattern").alias("position", "new"))
        .select("*", F.explode(F.slice("pattern", 1, "position")).alias("old"))
        .withColumns(
            {
                "old_prompt_id": F.col("old.prompt_id"),
                "new_prompt_id": F.col("new.prompt_id"),
            }
        )
    )
    pair_key_cols = ["account_id", "old_prompt_id", "new_prompt_id"]
    weight = F.col("n_calls") * F.col("n_tags")
    old_passed = F.col("old.is_passed")
    new_passed = F.col("new.is_passed")
    pool_counts = prompt_pairs.groupBy(*pair_key_cols, "pool", "n_calls").agg(
        F.sum(weight).alias("n_pairs"),
        F.sum(F.when(old_passed & ~new_passed, weight).otherwise(0)).alias(
            "n_yes_to_no"
        ),
        F.sum(F.when(~old_passed & new_passed, weight).otherwise(0)).alias(
            "n_no_to_yes"
        ),
    )
    totals = pool_counts.groupBy(*pair_key_cols).agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_pairs", "n_calls", "n_yes_to_no", "n_no_to_yes")
        ]
    )
    n_agreements = F.col("n_pairs") - F.col("n_yes_to_no") - F.col("n_no_to_yes")
    return totals.withColumn("agreement", n_agreements / F.col("n_pairs"))


def status_vocabulary(verdicts: DataFrame) -> DataFrame:
    """Summarize each prompt's normalized statuses by count, share and raw spelling variants."""
    prompt_key_cols = ["account_id", "prompt_id"]
    spelling_counts = (
        verdicts.filter("is_enabled")
        .groupBy(*prompt_key_cols, F.col("status").alias("spelling"))
        .count()
    )
    status_counts = spelling_counts.groupBy(
        *prompt_key_cols, normalize_label("spelling").alias("status")
    ).agg(
        F.sum("count").alias("n_verdicts"),
        F.count("*").alias("n_spellings"),
        F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias("top_spelling"),
    )
    share = F.col("n_verdicts") / F.col("n_all")
    return skew_join(
        status_counts,
        spelling_counts.groupBy(*prompt_key_cols).agg(F.sum("count").alias("n_all")),
        prompt_key_cols,
    ).select(
        *prompt_key_cols,
        "status",
        "n_verdicts",
        share.alias("share"),
        "n_spellings",
        "top_spelling",
    )


def sample_verdicts(
    verdicts: DataFrame, size: int = 5, seed: str = "review:"
) -> DataFrame:
    """Return a deterministic stratified sample of current verdicts, with sampling weights.

    Up to `size` verdicts are sampled per account, month and outcome.
    """
    strata_cols = ["account_id", "period", "outcome"]
    outcome = (
        F.when(F.col("is_passed"), "passed")
        .when(~F.col("is_passed"), "failed")
        .otherwise("undecided")
    )
    current_verdicts = get_current_verdicts(verdicts, "period", is_passed()).withColumn(
        "outcome", outcome
    )
    sample_hash = F.sha2(F.concat(F.lit(seed), "verdict_id"), 256)
    sampled = top_k_per_key(
        current_verdicts.withColumn("draw", sample_hash),
        strata_cols,
        ["draw"],
        size,
        "draw_no",
    )
    weights = current_verdicts.groupBy(*strata_cols).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    return sampled.join(weights, strata_cols).select(
        "verdict_id", *strata_cols, "script_id", "tag", "weight"
    )
