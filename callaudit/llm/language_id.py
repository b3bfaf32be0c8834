"""Identify a text's language by choosing the compression model that encodes it in the fewest bits."""

from __future__ import annotations

import pickle
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.llm.arrays import MEGABYTE, to_binary_array, to_byte_buffer, slice_texts
from callaudit.llm.context_tree import (
    MAX_ORDER,
    TreeLevel,
    compute_code_lengths,
    extract_ngrams,
    build_context_tree,
)
from callaudit.llm.corpus import text_column
from callaudit.session import broadcast_if_small, materialize_parquet

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * MEGABYTE

_HAS_LETTER = r"\p{L}"


class LanguageModel:
    """A language classifier with one read-only context tree per language."""

    def __init__(self, trees: DataFrame):
        """Broadcast the (`lang`, `tree`) rows built by `train_language_model`.

        Raises `ValueError` if the trees exceed `MAX_MODEL_BYTES`.
        """
        if (trees.agg(F.sum(F.octet_length("tree"))).first()[0] or 0) > MAX_MODEL_BYTES:
            raise ValueError(
                "The context trees are too large to broadcast; lower the order or the sample size."
            )
        trees_by_language = {
            language: pickle.loads(tree)
            for language, tree in trees.select("lang", "tree").collect()
        }
        self.languages = sorted(trees_by_language)
        self._trees = trees.sparkSession.sparkContext.broadcast(
            [trees_by_language[language] for language in self.languages]
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score` and `bits_per_byte`, computed on the untruncated text.

        `score` is the predicted language's posterior probability under a uniform prior over all
        languages and a baseline model of eight bits per byte, so it is near 0 for an unknown
        script. Ties are broken by language name. Null texts and texts without letters get `und`,
        a score of 0 and a null `bits_per_byte`, as does every text if the model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        broadcast_trees = self._trees

        @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
        def identify(texts: pa.Array) -> pa.Array:
            trees = [
                [TreeLevel(*arrays) for arrays in tree]
                for tree in broadcast_trees.value
            ]
            return pa.concat_arrays(
                [
                    _predict_languages(chunk, labels, trees)
                    for chunk in slice_texts(texts, MEGABYTE)
                ]
            )

        return identify(text)


def train_language_model(
    docs: DataFrame, order: int = 4, sample_bytes: int = 2 * MEGABYTE
) -> LanguageModel:
    """Train one context tree per `lang` on the `text` column, with contexts of up to `order` bytes.

    Each language is trained on at most `sample_bytes` of its distinct texts, sampled in hash order,
    so the model size is bounded and the result does not depend on row order. Rows with a null
    `lang` or without letters are ignored, and duplicate texts count once.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    labeled_docs = docs.select(F.col("lang").cast("string"), text_column()).filter(
        "lang IS NOT NULL"
    )
    labeled_docs = labeled_docs.filter(F.col("text").rlike(_HAS_LETTER)).withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    )
    text_sizes = labeled_docs.select(
        "lang", "draw", F.octet_length("text").alias("n_bytes")
    ).distinct()
    cutoffs = text_sizes.groupBy("lang").agg(
        F.greatest(F.min("draw"), 2 * sample_bytes / F.sum("n_bytes")).alias("cutoff")
    )
    sample = (
        labeled_docs.join(broadcast_if_small(cutoffs), "lang")
        .filter("draw <= cutoff")
        .distinct()
    )

    def train_tree(group: pa.Table) -> pa.Table:
        data, offsets = to_byte_buffer(group.sort_by("draw")["text"].combine_chunks())
        levels = build_context_tree(
            to_binary_array(data, np.minimum(offsets, sample_bytes)), order
        )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "tree": [pickle.dumps([tuple(level) for level in levels])],
            }
        )

    return LanguageModel(
        materialize_parquet(
            sample.groupBy("lang").applyInArrow(train_tree, "lang string, tree binary")
        )
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose predicted language scores at least `min_score`, preserving all columns.

    Rows are scored independently, so duplicates are either all kept or all dropped. Null texts and
    texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(text_column().rlike(_HAS_LETTER))
    return docs.filter(
        model.predict(text_column())["score"] >= max(min_score, sys.float_info.min)
    )


def _predict_languages(
    texts: pa.Array, labels: pa.Array, trees: list[list[TreeLevel]]
) -> pa.StructArray:
    has_letter = (
        pc.match_substring_regex(texts, _HAS_LETTER)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_scorable = has_letter & bool(trees)
    label_indices = np.full(len(texts), len(trees))
    scores = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    if is_scorable.any():
        ngrams, offsets = extract_ngrams(texts.filter(is_scorable), len(trees[0]) - 1)
        encoded_ngrams = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded_ngrams.dictionary.to_numpy()
        ngram_indices = encoded_ngrams.indices.to_numpy().astype(np.intp)
        bits = np.array(
            [
                np.add.reduceat(
                    compute_code_lengths(tree, unique_ngrams)[ngram_indices],
                    offsets[:-1],
                )
                for tree in trees
            ]
        )
        min_bits = bits.min(axis=0)
        log_normalizer = np.logaddexp2.reduce(
            min_bits - np.vstack([bits, 8 * np.diff(offsets)]), axis=0
        )
        label_indices[is_scorable], scores[is_scorable], bits_per_byte[is_scorable] = (
            bits.argmin(axis=0),
            np.exp2(-log_normalizer),
            min_bits / np.diff(offsets),
        )
    columns = {
        "lang_pred": labels.take(label_indices),
        "score": scores,
        "bits_per_byte": pa.array(bits_per_byte, mask=~is_scorable),
    }
    return pa.record_batch(columns).to_struct_array()
