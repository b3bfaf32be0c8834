"""Approximate aggregations using mergeable sketches, whose size does not grow with the number of calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from callaudit.functions.pii import extract_phone_numbers
from callaudit.functions.text import word_count
from callaudit.functions.times import SECOND_US
from callaudit.operators.keyed import current_scripts
from callaudit.schemas import SIDES, TEXT_COLUMNS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_callers(
    scripts: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the distinct phone numbers given by callers per account and month, with subtotals and a grand total.

    One HyperLogLog sketch is built per account and month, and those sketches are merged for the totals.
    """
    mentions = scripts.select(
        "account_id",
        "period",
        F.explode(extract_phone_numbers("customer_text")).alias("caller"),
    )
    sketches = mentions.groupBy("account_id", "period").agg(
        F.count("*").alias("n_mentions"),
        F.hll_sketch_agg("caller", precision_bits).alias("callers"),
    )
    return sketches.cube("account_id", "period").agg(
        F.sum("n_mentions").alias("n_mentions"),
        F.hll_sketch_estimate(F.hll_union_agg("callers")).alias("n_callers"),
    )


def compute_call_length_quantiles(scripts: DataFrame) -> DataFrame:
    """Compute approximate word count quantiles and the maximum per account and side."""
    calls = current_scripts(scripts, "account_id", *TEXT_COLUMNS, "is_error").filter(
        ~F.col("is_error")
    )
    side_lengths = F.array(
        *[
            F.struct(
                F.lit(side).alias("side"), word_count(f"{side}_text").alias("words")
            )
            for side in SIDES
        ]
    )
    word_counts = calls.select("account_id", F.inline(side_lengths)).filter(
        F.col("words").isNotNull()
    )
    return _aggregate_quantiles(word_counts.groupBy("account_id", "side"), "words")


def compute_turnaround_quantiles(scripts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute approximate quantiles of seconds from call ingestion to first verdict, per account and overall."""
    ingestion_times = scripts.groupBy("script_id").agg(
        F.min("created_at").alias("ingested_at")
    )
    first_verdict_times = verdicts.groupBy("account_id", "script_id").agg(
        F.min("created_at").alias("answered_at")
    )
    latency_us = F.unix_micros("answered_at") - F.unix_micros("ingested_at")
    calls = first_verdict_times.join(ingestion_times, "script_id").filter(
        latency_us >= 0
    )
    calls = calls.withColumn(
        "seconds", F.call_function("div", latency_us, F.lit(SECOND_US))
    )
    return _aggregate_quantiles(calls.rollup("account_id"), "seconds")


def _aggregate_quantiles(grouped: GroupedData, metric_col: str) -> DataFrame:
    summary = grouped.agg(
        F.count("*").alias("n_calls"),
        F.max(metric_col).alias(f"max_{metric_col}"),
        F.percentile_approx(metric_col, list(QUANTILES.values())).alias("quantiles"),
    )
    return summary.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")
