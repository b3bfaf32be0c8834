"""Evaluate a speech recognizer by the word error rate (WER) of its transcripts against reference texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.text import words
from callaudit.operators.keyed import current_scripts, skew_join, semi_join_keys
from callaudit.operators.transcripts import derive_script_id, extract_side_texts
from callaudit.schemas import FILE_KEY, SIDES, TEXT_COLUMNS

_INITIAL_BAND_MARGIN = 32


def compute_transcript_word_errors(files: DataFrame, scripts: DataFrame) -> DataFrame:
    """Compute word errors per transcript file and side for stored calls, using the current script as the reference.

    Files are deduplicated, but each distinct file of a call is scored. A side that is missing from
    the file or the script produces no row.
    """
    keyed_files = derive_script_id(files)
    hypotheses = extract_side_texts(
        semi_join_keys(keyed_files, scripts, ["script_id"]).dropDuplicates(
            list(FILE_KEY)
        )
    )
    references = current_scripts(
        semi_join_keys(scripts, keyed_files, ["script_id"]), "account_id", *TEXT_COLUMNS
    )
    references = references.select(
        "script_id", "account_id", F.struct(*TEXT_COLUMNS).alias("stored")
    )

    def build_text_pair(side: str) -> Column:
        reference = F.col(f"stored.{side}_text")
        hypothesis = F.col(f"{side}_text")
        return F.struct(
            F.lit(side).alias("side"),
            reference.alias("true_text"),
            hypothesis.alias("fresh_text"),
        )

    text_pairs = skew_join(hypotheses, references, ["script_id"]).select(
        "account_name",
        "path",
        F.inline(F.array(*map(build_text_pair, SIDES))),
        "script_id",
        "account_id",
    )
    text_cols = ["true_text", "fresh_text"]
    return with_word_errors(text_pairs.dropna(subset=text_cols), *text_cols).drop(
        *text_cols
    )


def with_word_errors(
    df: DataFrame, reference_col: str, hypothesis_col: str
) -> DataFrame:
    """Add the word-level edit distance from reference to hypothesis, counts by edit type, and the word error rate.

    Case and punctuation are ignored, and null text is treated as empty. Ties are broken by fewest
    substitutions. The rate may exceed 1, and is null if the reference has no words.
    """

    @F.arrow_udf(
        "n_words bigint, n_errors bigint, n_substituted bigint, n_deleted bigint, n_inserted bigint"
    )
    def count_edits(reference_words: pa.Array, hypothesis_words: pa.Array) -> pa.Array:
        return _count_edits(reference_words, hypothesis_words)

    with_edits = df.withColumn(
        "_edits",
        count_edits(
            _normalize_and_tokenize(reference_col),
            _normalize_and_tokenize(hypothesis_col),
        ),
    )
    return with_edits.select(*df.columns, "_edits.*").withColumn(
        "word_error_rate", F.try_divide("n_errors", "n_words")
    )


def _normalize_and_tokenize(text_col: str) -> Column:
    return words(
        F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), r"\p{P}+", "")
    )


def _count_edits(
    reference_words: pa.ListArray, hypothesis_words: pa.ListArray
) -> pa.StructArray:
    n_rows = len(reference_words)
    all_words = pa.concat_arrays([reference_words, hypothesis_words])
    lengths = all_words.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.split(
        all_words.flatten().dictionary_encode().indices.to_numpy(), np.cumsum(lengths)
    )
    edits = [
        compute_edit_distance(token_ids[i], token_ids[n_rows + i])
        for i in range(n_rows)
    ]
    n_errors, n_substituted = np.array(edits, np.int64).reshape(-1, 2).T
    n_deleted = (n_errors - n_substituted + lengths[:n_rows] - lengths[n_rows:]) // 2
    return pa.record_batch(
        {
            "n_words": lengths[:n_rows],
            "n_errors": n_errors,
            "n_substituted": n_substituted,
            "n_deleted": n_deleted,
            "n_inserted": n_errors - n_substituted - n_deleted,
        }
    ).to_struct_array()


def compute_edit_distance(first: np.ndarray, second: np.ndarray) -> tuple[int, int]:
    """Return the edit distance between two sequences and the fewest substitutions in any optimal alignment.

    An alignment far from the diagonal needs many edits, so only a band is searched. The band widens
    until no alignment outside it can be optimal (Ukkonen, 1985). Memory usage is linear.
    """
    shorter, longer = sorted((first, second), key=len)
    margin = _INITIAL_BAND_MARGIN
    while True:
        n_errors, n_substituted = _banded_edit_distance(shorter, longer, margin)
        if n_errors < len(longer) - len(shorter) + 2 * (margin + 1):
            return n_errors, n_substituted
        margin *= 8


def _banded_edit_distance(
    shorter: np.ndarray, longer: np.ndarray, margin: int
) -> tuple[int, int]:
    """Return the edit distance and substitution count within a diagonal band.

    An insertion or deletion costs `edit_cost`, and a substitution costs one more. `savings` holds
    the cost saved by aligning words instead of deleting and inserting all of them.
    """
    edit_cost = len(shorter) + 1
    upper_offset = len(longer) - len(shorter) + margin + 1
    savings = np.zeros(len(longer) + 1, np.int64)
    for i, word in enumerate(shorter):
        low = max(0, i - margin)
        high = min(len(longer), i + upper_offset)
        diagonal_savings = savings[low:high] + np.where(
            longer[low:high] == word, 2 * edit_cost, edit_cost - 1
        )
        savings[low + 1 : high + 1] = np.maximum.accumulate(
            np.maximum(diagonal_savings, savings[low + 1 : high + 1])
        )
    return divmod(
        edit_cost * (len(shorter) + len(longer)) - int(savings[-1]), edit_cost
    )
