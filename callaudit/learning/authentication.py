"""Detect unauthenticated calls from the agent transcript when the customer side is inconclusive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.learning import logistic
from callaudit.learning.features import lower_words


def train(calls: DataFrame, model_dir: str) -> None:
    """Train and save a model on calls with `agent_text` and a known `is_unauthenticated` label."""
    labelled = _with_terms(calls).withColumns(
        {"label": F.col("is_unauthenticated"), "weight": F.lit(1)}
    )
    logistic.fit(labelled, model_dir, penalty=10.0)


def predict(calls: DataFrame, model_dir: str) -> DataFrame:
    """Add a `p_unauthenticated` column using the saved model."""
    return logistic.score(_with_terms(calls), model_dir, "p_unauthenticated")


def _with_terms(calls: DataFrame) -> DataFrame:
    return calls.withColumn("terms", F.array_distinct(lower_words("agent_text")))
