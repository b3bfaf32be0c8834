"""A lightweight classifier trained on historical LLM verdicts.

For each tag, feature selection keeps the phrases (cues) that discriminate between 'yes' and 'no',
and a logistic regression learns their weights. The saved model is the cue table plus the regression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.learning import logistic
from callaudit.learning.features import hashed_phrases
from callaudit.operators.evaluation import is_fully_redacted
from callaudit.operators.keyed import current_calls, skew_join
from callaudit.operators.verdicts import get_current_verdicts, is_passed
from callaudit.schemas import SIDES
from callaudit.session import checkpoint


def build_labelled_questions(
    verdicts: DataFrame, redacted_calls: DataFrame
) -> DataFrame:
    """Return one row per current, decided verdict of a redacted call, with the call's `phrases` and `created_at`."""
    decided = get_current_verdicts(verdicts, is_passed().alias("is_yes")).dropna(
        subset=["is_yes"]
    )
    labels = decided.groupBy("account_id", "script_id").agg(
        F.collect_list(F.struct("tag", "is_yes")).alias("labels")
    )
    phrases = F.concat(*[hashed_phrases(f"{side}_text", salt=side) for side in SIDES])
    calls = (
        current_calls(redacted_calls)
        .filter(is_fully_redacted())
        .select("script_id", "created_at", phrases.alias("phrases"))
    )
    return (
        checkpoint(labels.join(calls, "script_id"))
        .select("*", F.inline("labels"))
        .drop("labels")
    )


def train(
    questions: DataFrame,
    model_dir: str,
    min_chi_squared: float = 15.0,
    min_correlation: float = 0.1,
) -> None:
    """Train on `tag`, `phrases` and `is_yes`, and save the model to a new directory.

    A cue must pass a chi-squared test (default significance level about 0.0001). On very large
    datasets almost any phrase passes, so its absolute correlation with the label must also be at
    least `min_correlation`.
    """

    def build_count_aggs(suffix: str) -> list[Column]:
        return [
            F.count("*").alias(f"n_{suffix}"),
            F.count_if("is_yes").alias(f"yes_{suffix}"),
        ]

    questions = questions.withColumn("tag_hash", F.xxhash64("tag"))
    occurrences = questions.select(
        "tag_hash", "is_yes", F.explode("phrases").alias("phrase")
    )
    counts = skew_join(
        occurrences.groupBy("tag_hash", "phrase").agg(*build_count_aggs("with")),
        questions.groupBy("tag_hash", "tag").agg(*build_count_aggs("all")),
        ["tag_hash"],
    )
    p_phrase, p_yes, p_joint = (
        F.col(name) / F.col("n_all") for name in ("n_with", "yes_all", "yes_with")
    )
    phi_squared = F.try_divide(
        (p_joint - p_phrase * p_yes) ** 2,
        p_phrase * (1 - p_phrase) * p_yes * (1 - p_yes),
    )
    cues = counts.filter(
        (phi_squared * F.col("n_all") >= min_chi_squared)
        & (phi_squared >= min_correlation**2)
    )
    cues.groupBy("tag").agg(
        F.sort_array(F.collect_list("phrase")).alias("cues")
    ).write.parquet(f"{model_dir}/cues")

    grouped = _with_matched_cues(questions, model_dir).groupBy(
        "tag", "heard", F.col("is_yes").alias("label")
    )
    examples = grouped.agg(F.count("*").alias("weight")).withColumn(
        "terms", _feature_terms()
    )
    logistic.fit(examples, f"{model_dir}/regression", penalty=3.0)


def predict(questions: DataFrame, model_dir: str) -> DataFrame:
    """Add a `p_yes` column using the saved model. Unseen tags fall back to the overall rate."""
    features = (
        _with_matched_cues(questions, model_dir)
        .withColumn("terms", _feature_terms())
        .drop("heard")
    )
    return logistic.score(features, f"{model_dir}/regression", "p_yes")


def _with_matched_cues(questions: DataFrame, model_dir: str) -> DataFrame:
    cues = questions.sparkSession.read.schema("tag string, cues array<int>").parquet(
        f"{model_dir}/cues"
    )
    with_cues = skew_join(questions, cues, ["tag"], "left")
    return with_cues.withColumn(
        "heard", F.sort_array(F.array_intersect("phrases", "cues"))
    ).drop("cues")


def _feature_terms() -> Column:
    """Build one hashed feature for the tag and one for each of its cues found in the call."""
    terms = F.array_append(
        F.transform("heard", lambda cue: F.hash("tag", cue)), F.hash("tag")
    )
    return F.coalesce(terms, F.array())
