"""Frequent itemset mining over the questions that calls fail together."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from callaudit.analytics.scores import CALL_KEY_COLS
from callaudit.operators.keyed import skew_join
from callaudit.operators.verdicts import get_current_verdicts, is_passed
from callaudit.session import checkpoint


def build_failure_profiles(verdicts: DataFrame) -> DataFrame:
    """Return one row per call that has a current verdict, with its sorted failed tags in `failed`."""
    failed_tags = F.sort_array(
        F.collect_list(F.when(~F.col("is_passed"), F.col("tag")))
    )
    return (
        get_current_verdicts(verdicts, is_passed())
        .groupBy(*CALL_KEY_COLS)
        .agg(failed_tags.alias("failed"))
    )


def find_frequent_failure_sets(
    verdicts: DataFrame,
    max_tags: int = 4,
    min_calls: int = 3,
    min_support: float = 0.02,
    rows_per_task: int = 200_000,
) -> DataFrame:
    """Find all frequent itemsets of up to `max_tags` failed tags, with their support and lift.

    Itemsets grow one tag at a time, as in the Apriori algorithm. Each task gets about `rows_per_task`
    calls and as many candidate itemsets, and counts support using bitmaps, so a call is never
    exploded into its subsets. MLlib's FP-growth has no itemset size limit and would enumerate every
    subset of a long, common profile.
    """
    profiles = checkpoint(
        build_failure_profiles(verdicts).select(
            F.hash(*CALL_KEY_COLS).alias("call"), "failed"
        )
    )
    n_profiles = profiles.count()
    is_frequent = F.col("n_calls") >= max(
        min_calls, 1, math.ceil(Fraction(str(min_support)) * n_profiles)
    )

    tag_counts = (
        profiles.select(F.explode("failed").alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("n_calls"))
    )
    tag_counts = checkpoint(tag_counts.filter(is_frequent))
    levels = [tag_counts.select(F.array("tag").alias("tags"), "n_calls")]
    for size in range(1, max_tags):
        candidates = checkpoint(_generate_candidates(levels[-1], size))
        if not (n_candidates := candidates.count()):
            break
        counts = _count_support(
            profiles,
            math.ceil(n_profiles / rows_per_task),
            candidates,
            math.ceil(n_candidates / rows_per_task),
        )
        levels.append(checkpoint(counts.filter(is_frequent)))

    support = F.col("n_calls") / max(n_profiles, 1)
    itemset_tags = reduce(DataFrame.union, levels).select(
        "*", F.explode("tags").alias("tag")
    )
    itemsets = (
        itemset_tags.join(tag_counts.select("tag", support.alias("alone")), "tag")
        .groupBy("tags", "n_calls")
        .agg(F.product("alone").alias("by_chance"))
    )
    return itemsets.select(
        "tags",
        F.array_size("tags").alias("n_tags"),
        "n_calls",
        support.alias("support"),
        (support / F.col("by_chance")).alias("lift"),
    )


def _generate_candidates(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidates of `size + 1` tags by self-joining frequent itemsets that differ only in their last tag."""
    by_prefix = frequent_itemsets.select(
        F.slice("tags", 1, size - 1).alias("stem"),
        F.col("tags")[size - 1].alias("ending"),
    )
    pairs = skew_join(by_prefix, by_prefix.toDF("stem", "addition"), ["stem"]).filter(
        "ending < addition"
    )
    return pairs.select(F.concat("stem", F.array("ending", "addition")).alias("tags"))


def _count_support(
    profiles: DataFrame,
    n_profile_buckets: int,
    candidates: DataFrame,
    n_candidate_buckets: int,
) -> DataFrame:
    """Count each candidate's support by cogrouping every candidate bucket with every profile bucket."""

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        bucket_id = F.pmod(F.hash(*df.columns), F.lit(n_buckets)).alias(bucket_col)
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(
            replica_col
        )
        return df.select("*", bucket_id, replica_id).groupBy("block", "part")

    grouped_profiles = bucket_and_replicate(
        profiles, "block", n_profile_buckets, "part", n_candidate_buckets
    )
    cogrouped = grouped_profiles.cogroup(
        bucket_and_replicate(
            candidates, "part", n_candidate_buckets, "block", n_profile_buckets
        )
    )
    partial_counts = cogrouped.applyInArrow(
        _count_support_with_bitmaps, "tags array<string>, n bigint"
    )
    return partial_counts.groupBy("tags").agg(F.sum("n").alias("n_calls"))


def _count_support_with_bitmaps(profiles: pa.Table, candidates: pa.Table) -> pa.Table:
    """Count each candidate's support by intersecting the bitmaps of its tags.

    A tag's bitmap is a row of 64-bit words, with a bit set for each call that failed it.
    """
    itemsets = candidates["tags"].combine_chunks()
    failed_tags = profiles["failed"].combine_chunks()
    encoded_tags = itemsets.flatten().dictionary_encode()
    tag_indices = (
        pc.index_in(failed_tags.flatten(), encoded_tags.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    call_indices = np.repeat(
        np.arange(len(failed_tags), dtype=np.uint64), failed_tags.value_lengths()
    )[tag_indices >= 0]
    bitmaps = np.zeros(
        (len(encoded_tags.dictionary), len(failed_tags) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitmaps,
        (tag_indices[tag_indices >= 0], call_indices // 64),
        np.uint64(1) << call_indices % 64,
    )

    chunks = np.array_split(
        encoded_tags.indices.to_numpy().reshape(len(itemsets), -1),
        len(itemsets) // 256 + 1,
    )
    counts = [
        np.bitwise_count(np.bitwise_and.reduce(bitmaps[chunk], axis=1)).sum(
            axis=1, dtype=np.int64
        )
        for chunk in chunks
    ]
    return pa.table(
        {"tags": itemsets.cast(pa.list_(pa.string())), "n": np.concatenate(counts)}
    )
