"""Estimate call quality adjusted for question difficulty.

The model is `passed = mean + call effect + tag effect`, fitted by least squares with a unit ridge
penalty on all effects. Given the tag effects, each call's effect has a closed form. Substituting
it leaves one linear equation per tag, regardless of the number of calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.analytics.scores import CALL_KEY_COLS
from callaudit.operators.keyed import skew_join
from callaudit.operators.verdicts import get_current_verdicts, is_passed
from callaudit.session import checkpoint, materialize_parquet


def compute_adjusted_call_scores(
    verdicts: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each call's raw pass rate and `quality_index` (2 plus the call effect).

    Uses the conjugate gradient method, keeping the tag effects in a distributed DataFrame, and
    iterates until the residual norm falls to `tolerance` times its initial value.
    """
    decided = get_current_verdicts(verdicts, is_passed()).dropna(subset=["is_passed"])
    calls = checkpoint(
        decided.groupBy(*CALL_KEY_COLS).agg(
            F.collect_list(F.struct("tag", "is_passed")).alias("answers"),
            F.count("*").alias("n_decided"),
            F.count_if("is_passed").alias("n_passed"),
        )
    )
    global_mean = (
        calls.agg(F.try_divide(F.sum("n_passed"), F.sum("n_decided"))).first()[0] or 0.0
    )
    excess_passes = F.col("n_passed") - global_mean * F.col("n_decided")

    equations = (
        calls.select("*", F.inline("answers"))
        .groupBy("tag")
        .agg(
            (F.count("*") + 1.0).alias("diagonal"),
            F.sum(
                F.col("is_passed").cast("double")
                - global_mean
                - _apply_shrinkage(excess_passes)
            ).alias("target"),
        )
    )
    group_cols = [*CALL_KEY_COLS, "n_decided", "n_passed"]
    call_tags = calls.select(*group_cols, F.explode("answers.tag").alias("tag"))
    tag_effects = _solve_tag_effects(calls, equations, tolerance)
    totals = (
        skew_join(call_tags, tag_effects, ["tag"])
        .groupBy(*group_cols)
        .agg(F.sum("effect").alias("total"))
    )
    return totals.select(
        *CALL_KEY_COLS,
        "n_decided",
        (F.col("n_passed") / F.col("n_decided")).alias("raw_score"),
        (2 + _apply_shrinkage(excess_passes - F.col("total"))).alias("quality_index"),
    )


def _apply_shrinkage(value: Column) -> Column:
    return value / (F.col("n_decided") + 1)


def _solve_tag_effects(
    calls: DataFrame, equations: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for each tag's `effect`. Calls are grouped by tag set so each iteration reads a set only once."""
    tag_sets = calls.groupBy(F.sort_array("answers.tag").alias("tags")).agg(
        F.sum(_apply_shrinkage(F.lit(1.0))).alias("weight")
    )
    tag_sets = tag_sets.withColumn("pool", F.monotonically_increasing_id())
    memberships = materialize_parquet(
        tag_sets.select("pool", "weight", F.explode("tags").alias("tag"))
    )

    residual, direction, matvec, diagonal = map(
        F.col, ("residual", "direction", "image", "diagonal")
    )
    state = materialize_parquet(
        equations.selectExpr(
            "tag",
            "diagonal",
            "0D AS effect",
            "target AS residual",
            "target / diagonal AS direction",
        )
    )
    error = initial_error = state.agg(F.sum(residual * direction)).first()[0] or 0.0
    while error > tolerance**2 * initial_error:
        tag_set_sums = (
            skew_join(memberships, state.select("tag", "direction"), ["tag"])
            .groupBy("pool")
            .agg(
                F.sum(F.col("weight") * direction).alias("spread"),
                F.collect_list("tag").alias("tags"),
            )
        )
        terms = state.withColumn("image", diagonal * direction).unionByName(
            tag_set_sums.selectExpr("explode(tags) AS tag", "-spread AS image"),
            allowMissingColumns=True,
        )
        state = materialize_parquet(
            terms.groupBy("tag").agg(
                *[F.sum(name).alias(name) for name in terms.columns[1:]]
            )
        )
        error, curvature, cross_term, quadratic_term = state.agg(
            *map(
                F.sum,
                (
                    residual * residual / diagonal,
                    direction * matvec,
                    residual * matvec / diagonal,
                    matvec * matvec / diagonal,
                ),
            )
        ).first()
        if not curvature:
            break
        step = error / curvature
        previous_error = error
        error = error - 2 * step * cross_term + step * step * quadratic_term
        state = state.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        state = state.withColumn(
            "direction", residual / diagonal + error / previous_error * direction
        )
    return state.select("tag", "effect")
