"""Logistic regression on binary hashed `terms` features, saved in the native MLlib model format."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.session import checkpoint


def fit(
    examples: DataFrame,
    model_dir: str,
    n_features: int = 1 << 16,
    penalty: float = 1.0,
    max_iter: int = 30,
) -> None:
    """Fit on `terms`, a boolean `label` and a `weight`, and save the model to a new directory.

    Adds one example with no terms per class, so an empty training set yields a probability of 0.5.
    """
    df = checkpoint(
        examples.select(
            "terms", F.col("label").cast("double"), F.col("weight").cast("double")
        )
    )
    empty_terms = F.array().cast(df.schema["terms"].dataType.simpleString())
    df = df.union(
        df.sparkSession.range(0, 2, 1, 1).select(
            empty_terms, F.col("id").cast("double"), F.lit(1.0)
        )
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=penalty / df.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=max_iter,
        tol=1e-4,
    )
    estimator.fit(_vectorize_terms(df, n_features)).save(model_dir)


def score(df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Add the saved model's predicted probability as `output_col` and drop `terms`."""
    model = LogisticRegressionModel.load(model_dir)
    scored = model.transform(_vectorize_terms(df, model.numFeatures))
    return scored.select(
        *df.drop("terms").columns, vector_to_array("probability")[1].alias(output_col)
    )


def _vectorize_terms(df: DataFrame, n_features: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    ).transform(df)
