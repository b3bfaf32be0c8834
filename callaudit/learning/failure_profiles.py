"""Cluster calls to identify common failure patterns."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.analytics.failure_sets import build_failure_profiles
from callaudit.analytics.scores import CALL_KEY_COLS
from callaudit.learning.kmeans import assign_clusters
from callaudit.operators.keyed import skew_join
from callaudit.session import checkpoint, materialize_parquet


def cluster_failure_profiles(
    verdicts: DataFrame, output_dir: str, k: int = 8
) -> DataFrame:
    """Cluster calls by failed questions and compute each call's squared distance to its centroid.

    Clustering uses hashed tags; centroids and distances use the original tags. Cluster sizes and
    centroids are written to `sizes` and `means` under `output_dir`.
    """
    calls = checkpoint(build_failure_profiles(verdicts)).withColumn(
        "weight", F.lit(1.0)
    )
    vectors = HashingTF(
        inputCol="failed", outputCol="features", numFeatures=1 << 14
    ).transform(calls)
    clustered = assign_clusters(vectors, k, "cluster_no").withColumn(
        "n_failed", F.array_size("failed").cast("bigint")
    )
    group_cols = [*CALL_KEY_COLS, "n_failed", "cluster_no"]
    failures = clustered.select(*group_cols, F.explode_outer("failed").alias("tag"))

    sizes = materialize_parquet(
        clustered.groupBy("cluster_no").agg(F.count("*").alias("n_calls")),
        f"{output_dir}/sizes",
    )
    tag_counts = (
        failures.dropna(subset=["tag"])
        .groupBy("cluster_no", "tag")
        .count()
        .join(sizes, "cluster_no")
    )
    failure_rate = (F.col("count") / F.col("n_calls")).alias("mean")
    centroids = materialize_parquet(
        tag_counts.select("cluster_no", "tag", failure_rate), f"{output_dir}/means"
    )

    squared_norms = centroids.groupBy("cluster_no").agg(
        F.sum(F.col("mean") ** 2).alias("norm")
    )
    squared_distance = (
        F.col("n_failed") - 2 * F.zeroifnull("shared") + F.zeroifnull("norm")
    )
    return (
        skew_join(failures, centroids, ["cluster_no", "tag"], "left")
        .groupBy(*group_cols)
        .agg(F.sum("mean").alias("shared"))
        .join(squared_norms, "cluster_no", "left")
        .select(*group_cols, F.greatest(squared_distance, F.lit(0.0)).alias("distance"))
    )
