"""Pass rates and scores from the current verdicts. 'Yes' passes, 'no' fails, anything else is undecided."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callaudit.functions.text import normalize_label
from callaudit.functions.times import utc_week_start
from callaudit.operators.keyed import (
    current_calls,
    flag_matching_keys,
    skew_join,
    semi_join_keys,
)
from callaudit.operators.ordering import top_k_per_key
from callaudit.operators.verdicts import get_current_verdicts, is_passed

CALL_KEY_COLS = ("account_id", "script_id")
_SCENARIO_KEY_COLS = ("account_id", "scenario_id")


def outcome_counts() -> list[Column]:
    """Return the `n_passed` and `n_failed` aggregate expressions over `is_passed`."""
    return [
        F.count_if("is_passed").alias("n_passed"),
        F.count_if(~F.col("is_passed")).alias("n_failed"),
    ]


def pass_rate() -> Column:
    """Return the fraction of decided verdicts that passed, or null if none were decided."""
    return F.try_divide("n_passed", F.col("n_passed") + F.col("n_failed"))


def _is_critical() -> Column:
    return normalize_label("criticality") == "critical"


def call_scorecards(
    verdicts: DataFrame, scenarios: DataFrame, redacted_calls: DataFrame
) -> DataFrame:
    """Score each call on the questions that apply to it, and count its critical failures."""
    scenario_flags = scenarios.groupBy(*_SCENARIO_KEY_COLS).agg(
        F.collect_set(
            F.struct("is_unauth_tag", _is_critical().alias("is_critical"))
        ).alias("kinds")
    )
    is_unauthenticated = F.col("is_unauthenticated")
    applicable_flags = F.filter(
        "kinds",
        lambda flags: is_unauthenticated.isNull()
        | (is_unauthenticated == flags["is_unauth_tag"]),
    )
    is_critical_failure = ~F.col("is_passed") & F.array_contains(
        "kinds.is_critical", True
    )
    return (
        get_current_verdicts(verdicts, "scenario_id", is_passed())
        .transform(
            skew_join,
            current_calls(redacted_calls, "is_unauthenticated"),
            ["script_id"],
        )
        .transform(skew_join, scenario_flags, _SCENARIO_KEY_COLS)
        .withColumn("kinds", applicable_flags)
        .filter(F.array_size("kinds") > 0)
        .groupBy(*CALL_KEY_COLS)
        .agg(
            F.count("*").alias("n_questions"),
            *outcome_counts(),
            F.count_if(is_critical_failure).alias("n_critical_failed"),
        )
        .withColumn("score", pass_rate())
    )


def question_pass_rates(verdicts: DataFrame) -> DataFrame:
    """Compute each question's pass rate per account and month."""
    return (
        get_current_verdicts(verdicts, "period", is_passed())
        .groupBy("account_id", "period", "tag")
        .agg(F.count("*").alias("n_calls"), *outcome_counts())
        .withColumn("pass_rate", pass_rate())
    )


def category_rollup(verdicts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Roll up totals by account, rubric category and month. `level` is the number of grouping columns."""
    group_cols = ["account_id", "category", "period"]
    categories = scenarios.groupBy(*_SCENARIO_KEY_COLS).agg(
        F.min("category").alias("category")
    )
    per_call = (
        get_current_verdicts(verdicts, "scenario_id", "period", is_passed())
        .transform(skew_join, categories, _SCENARIO_KEY_COLS, "left")
        .fillna({"category": "unknown"})
        .groupBy(*group_cols, "script_id")
        .agg(F.count("*").alias("n_verdicts"), *outcome_counts())
    )
    count_cols = ["n_verdicts", "n_passed", "n_failed"]
    totals = per_call.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
        F.count_distinct("script_id").alias("n_calls"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    return totals.select(
        "level", *group_cols, "n_calls", *count_cols, pass_rate().alias("pass_rate")
    )


def _aggregate_pass_rates(current_verdicts: DataFrame, *group_cols: str) -> DataFrame:
    counts = current_verdicts.groupBy(*group_cols).agg(
        F.count("is_passed").alias("n_decided"),
        F.count_if("is_passed").alias("n_passed"),
    )
    return counts.filter("n_decided > 0").withColumn(
        "pass_rate", F.col("n_passed") / F.col("n_decided")
    )


def weekly_pass_trend(
    verdicts: DataFrame,
    lookback_weeks: int = 4,
    min_decided: int = 3,
    drop_threshold: Fraction = Fraction(3, 4),
) -> DataFrame:
    """Compare each question's weekly pass rate with the preceding calendar weeks, and flag sharp drops."""
    current_verdicts = get_current_verdicts(
        verdicts, utc_week_start("created_at").alias("week_start"), is_passed()
    )
    lookback_window = (
        Window.partitionBy("account_id", "tag")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    trend = _aggregate_pass_rates(
        current_verdicts, "account_id", "tag", "week_start"
    ).withColumns(
        {
            "n_prior": F.zeroifnull(F.sum("n_decided").over(lookback_window)),
            "prior_passed": F.zeroifnull(F.sum("n_passed").over(lookback_window)),
        }
    )
    # Cross-multiply to compare the two rates without rounding error.
    scaled_current_rate = (
        F.col("n_passed").cast("decimal(38, 0)")
        * F.col("n_prior")
        * drop_threshold.denominator
    )
    scaled_threshold = (
        F.col("prior_passed").cast("decimal(38, 0)")
        * F.col("n_decided")
        * drop_threshold.numerator
    )
    return trend.select(
        "account_id",
        "tag",
        "week_start",
        "n_decided",
        "pass_rate",
        "n_prior",
        F.try_divide("prior_passed", "n_prior").alias("prior_rate"),
        (
            (F.least("n_decided", "n_prior") >= min_decided)
            & (scaled_current_rate < scaled_threshold)
        ).alias("is_drop"),
    )


def rank_accounts_on_standard_tags(verdicts: DataFrame, tags: DataFrame) -> DataFrame:
    """Rank accounts by pass rate on each standard question, and include the pooled rate of all other accounts."""
    standard_tags = tags.filter("is_standard").select(
        normalize_label("tag").alias("tag")
    )
    standard_verdicts = semi_join_keys(
        verdicts.withColumn("tag", normalize_label("tag")), standard_tags, ["tag"]
    )
    tag_window = Window.partitionBy("tag")

    def sum_over_peers(col_name: str) -> Column:
        return F.sum(col_name).over(tag_window) - F.col(col_name)

    exact_rate = F.col("n_passed").cast("decimal(38, 26)") / F.col("n_decided").cast(
        "decimal(12, 0)"
    )
    return _aggregate_pass_rates(
        get_current_verdicts(standard_verdicts, is_passed()), "tag", "account_id"
    ).select(
        "tag",
        "account_id",
        "n_decided",
        "pass_rate",
        F.try_divide(sum_over_peers("n_passed"), sum_over_peers("n_decided")).alias(
            "peer_rate"
        ),
        F.rank().over(tag_window.orderBy(exact_rate.desc())).alias("rank_no"),
    )


def critical_review_queue(
    verdicts: DataFrame, scenarios: DataFrame, size: int = 20
) -> DataFrame:
    """Return each account's calls with the most critical failures, prioritized for manual review."""
    failed_verdicts = get_current_verdicts(verdicts, "scenario_id", is_passed()).filter(
        ~F.col("is_passed")
    )
    calls = (
        flag_matching_keys(
            failed_verdicts,
            scenarios.filter(_is_critical()),
            _SCENARIO_KEY_COLS,
            "is_critical",
        )
        .groupBy(*CALL_KEY_COLS)
        .agg(
            F.count_if("is_critical").alias("n_critical_failed"),
            F.count("*").alias("n_failed"),
            F.sort_array(
                F.collect_list(F.when(F.col("is_critical"), F.col("tag")))
            ).alias("critical_tags"),
        )
    )
    priority_order = [F.desc("n_critical_failed"), F.desc("n_failed"), "script_id"]
    queue = top_k_per_key(
        calls.filter("n_critical_failed > 0"),
        ["account_id"],
        priority_order,
        size,
        "rank_no",
    )
    return queue.select(
        "account_id",
        "rank_no",
        "script_id",
        "n_critical_failed",
        "n_failed",
        "critical_tags",
    )


def pivot_verdicts(verdicts: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Pivot to one row per call, with a status column for each of `tags` and a count of its other verdicts."""
    status_cols = [
        F.first(F.when(F.col("tag") == tag, F.col("status")), ignorenulls=True).alias(
            tag
        )
        for tag in tags
    ]
    n_other = F.count_if(~F.col("tag").isin(list(tags))).alias("n_other")
    return (
        get_current_verdicts(verdicts, "status")
        .groupBy(*CALL_KEY_COLS)
        .agg(*status_cols, n_other)
    )
