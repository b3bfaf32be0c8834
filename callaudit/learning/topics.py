"""Cluster calls by topic using the customer transcript."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.analytics.scores import CALL_KEY_COLS, outcome_counts, pass_rate
from callaudit.functions.expressions import let
from callaudit.functions.pii import PLACEHOLDER
from callaudit.learning.features import lower_words
from callaudit.learning.kmeans import MAX_CLUSTERS, cluster_texts
from callaudit.operators.keyed import current_calls
from callaudit.operators.verdicts import get_current_verdicts, is_passed
from callaudit.session import checkpoint


def assign_call_topics(
    redacted_calls: DataFrame,
    max_topics: int = MAX_CLUSTERS,
    min_recurrence: float = 0.1,
    max_doc_freq: float = 0.25,
) -> DataFrame:
    """Assign each call a `topic_no` and the topic's `keywords`, based on the redacted customer text.

    Topic words tend to repeat within a call, while pleasantries occur once. The vocabulary is therefore
    limited to words that repeat in at least `min_recurrence` of the calls containing them and appear
    in at most `max_doc_freq` of all calls.
    """
    words = lower_words(F.regexp_replace("customer_text", PLACEHOLDER, " "))
    calls = current_calls(
        redacted_calls, "account_id", "customer_text", "is_customer_redacted"
    )
    calls = checkpoint(
        calls.filter("is_customer_redacted").select(
            *CALL_KEY_COLS, words.alias("words")
        )
    )

    call_words = calls.select(
        F.inline(let(F.sort_array("words"), _flag_recurring_words))
    )
    word_stats = call_words.groupBy("word").agg(
        F.count("*").alias("n"), F.count_if("recurs").alias("n_recurring")
    )
    vocabulary = word_stats.filter(
        (F.col("n_recurring") >= min_recurrence * F.col("n"))
        & (F.col("n") <= max_doc_freq * calls.count())
        & (F.length("word") > 2)
        & ~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english"))
    )
    return cluster_texts(
        calls.withColumn("weight", F.lit(1.0)), vocabulary, "topic_no", max_topics
    )


def _flag_recurring_words(sorted_words: Column) -> Column:
    """Return each distinct `word` with a `recurs` flag that is true if it occurs more than once."""

    def flag_first_occurrence(word: Column, index: Column) -> Column:
        recurs = F.get(sorted_words, index + 1) == word
        is_first = ~F.get(sorted_words, index - 1).eqNullSafe(word)
        return F.when(is_first, F.struct(word.alias("word"), recurs.alias("recurs")))

    return F.array_compact(F.transform(sorted_words, flag_first_occurrence))


def summarize_results_by_topic(topics: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate call counts and audit outcomes by account and topic."""
    scores = (
        get_current_verdicts(verdicts, is_passed())
        .groupBy(*CALL_KEY_COLS)
        .agg(*outcome_counts())
    )
    totals = (
        topics.join(scores, list(CALL_KEY_COLS), "left")
        .groupBy("account_id", "topic_no", "keywords")
        .agg(
            F.count("*").alias("n_calls"),
            F.count("n_passed").alias("n_audited_calls"),
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_passed", "n_failed")
            ],
        )
    )
    return totals.withColumn("pass_rate", pass_rate())
