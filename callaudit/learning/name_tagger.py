"""Classify capitalised words as names based on their context, to suggest new dictionary terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.learning import logistic
from callaudit.operators.keyed import current_scripts, flag_matching_keys
from callaudit.operators.redaction import FILLER_WORDS
from callaudit.schemas import TEXT_COLUMNS
from callaudit.session import checkpoint

# The supplementary character forces Java lookbehind to use whole code points.
_CAPITALISED_WORD = "\\p{Lu}(?<![\\p{L}\U00010400].)\\p{L}+"
_CONTEXT_WIDTHS = (2, 4, 7, 12)


def extract_word_contexts(scripts: DataFrame, terms: DataFrame) -> DataFrame:
    """Count each capitalised `word` by its `before` and `after` context, and flag dictionary matches.

    A context ends at the next capitalised word, so it never contains another name.
    """
    width = F.lit(max(_CONTEXT_WIDTHS))
    texts = current_scripts(scripts, *TEXT_COLUMNS).select(
        F.explode(F.array(*TEXT_COLUMNS)).alias("text")
    )
    tokenized = texts.select(
        F.regexp_extract_all("text", F.lit(_CAPITALISED_WORD), 0).alias("word"),
        F.split(F.regexp_replace("text", r"\d+", "0"), _CAPITALISED_WORD).alias(
            "before"
        ),
    ).withColumn("after", F.slice("before", 2, F.array_size("before")))
    mentions = tokenized.select(
        F.inline(F.arrays_zip("word", "before", "after"))
    ).filter(F.col("word").isNotNull())
    grouped = mentions.groupBy(
        "word",
        F.right("before", width).alias("before"),
        F.left("after", width).alias("after"),
    )
    known_words = terms.filter(~F.col("term").isin(*FILLER_WORDS)).select(
        F.col("term").alias("word")
    )
    return checkpoint(
        flag_matching_keys(
            grouped.agg(F.count("*").alias("n")), known_words, ["word"], "is_listed"
        )
    )


def train(contexts: DataFrame, model_dir: str) -> None:
    """Train and save a model on the output of `extract_word_contexts`, using `is_listed` as the label."""
    examples = contexts.groupBy(
        "before", "after", F.col("is_listed").alias("label")
    ).agg(F.count("*").alias("weight"))
    logistic.fit(examples.withColumn("terms", _feature_terms()), model_dir)


def predict(contexts: DataFrame, model_dir: str) -> DataFrame:
    """Return one row per word with `p_name`, the saved model's mean probability over its mentions."""
    scored = logistic.score(
        contexts.withColumn("terms", _feature_terms()), model_dir, "p"
    )
    return scored.groupBy("word").agg(
        F.sum("n").alias("n_mentions"),
        F.bool_or("is_listed").alias("is_listed"),
        (F.sum(F.col("p") * F.col("n")) / F.sum("n")).alias("p_name"),
    )


def _feature_terms() -> Column:
    left_context = [
        F.concat(F.lit(f"{width}<"), F.right("before", F.lit(width)))
        for width in _CONTEXT_WIDTHS
    ]
    right_context = [
        F.concat(F.lit(f"{width}>"), F.left("after", F.lit(width)))
        for width in _CONTEXT_WIDTHS
    ]
    return F.array(*left_context, *right_context)
