"""Remove word sequences that also occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into it by the
same offset of less than one period. Anchors are hashed only at those positions, yet two
occurrences of a window are guaranteed to have an anchor at the same offset from their start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callaudit.llm.arrays import MEGABYTE, to_byte_buffer, concat_ranges, slice_batches
from callaudit.llm.corpus import Corpus
from callaudit.llm.hashing import (
    WordSpans,
    find_words,
    hash_word_ngrams,
    hash_words,
    mix64,
)
from callaudit.llm.repeats import (
    SPANS_SCHEMA,
    Fragments,
    Pieces,
    remove_byte_ranges,
    flatten_spans,
    find_repeated_spans,
    get_spans_to_remove,
)

# Perfect difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

_FINGERPRINT_BYTES = 16


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and windows are matched against
    the original input. Each anchor shared with another document is expanded to all windows containing
    it. Those are compared by 128-bit fingerprint, which avoids generating document pairs.

    Returns `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` in words (end exclusive)
    and the remaining `text`. Whitespace after a removed word is dropped; other whitespace is preserved.

    Duplicate rows count as one document and produce one row. Documents with the same id are not
    deduplicated against each other, and null ids sort last. Null texts and texts with fewer than
    `window` words are unchanged. Each task needs memory for a few megabytes of text, or its longest text.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    docs_with_spans = find_repeated_spans(
        Corpus(docs),
        window=window,
        content_bytes=1 + _FINGERPRINT_BYTES,
        anchors_of=partial(_extract_anchors, window),
        pieces_of=partial(_fingerprint_candidate_windows, window),
        first_ranks=lambda contents, routes, ranks: ranks[:, None],
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 * MEGABYTE):
            data, offsets = to_byte_buffer(batch["text"])
            words = find_words(data, offsets)
            spans = get_spans_to_remove(batch, np.diff(words.offsets), window)
            row_indices, starts, ends = flatten_spans(spans, words.offsets)
            byte_ends = np.minimum(
                np.append(words.starts, len(data))[ends], offsets[row_indices + 1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "n_removed": np.bincount(
                        row_indices, ends - starts, len(batch)
                    ).astype(np.int64),
                    "spans": spans,
                    "text": remove_byte_ranges(
                        data, offsets, words.starts[starts], byte_ends
                    ).view(pa.string()),
                }
            )

    return docs_with_spans.mapInArrow(
        remove_spans,
        f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_SCHEMA}, text string",
    )


def _choose_period(window: int) -> int:
    """Return the longest period for which an anchor spans at least half of the window."""
    return max(period for period in DIFFERENCE_COVERS if 2 * period <= window + 1)


def _anchor_positions(window: int, words: WordSpans) -> np.ndarray:
    period = _choose_period(window)
    word_counts = np.diff(words.offsets)
    candidate_counts = np.where(word_counts >= window, word_counts - window + period, 0)
    in_cover = np.isin(
        np.arange(candidate_counts.max(initial=0)) % period, DIFFERENCE_COVERS[period]
    )
    return concat_ranges(words.offsets[:-1], candidate_counts)[
        in_cover[concat_ranges(0, candidate_counts)]
    ]


def _extract_anchors(window: int, texts: pa.Array) -> Fragments:
    data, offsets = to_byte_buffer(texts)
    words = find_words(data, offsets)
    positions = _anchor_positions(window, words)
    hashes = hash_word_ngrams(
        hash_words(data, words), positions, window - _choose_period(window) + 1
    )
    return Fragments(
        hashes, np.searchsorted(positions, words.offsets), np.diff(words.offsets)
    )


def _fingerprint_candidate_windows(
    window: int, texts: pa.Array, levels: np.ndarray
) -> Pieces:
    """Fingerprint every window that contains a shared anchor."""
    data, offsets = to_byte_buffer(texts)
    words = find_words(data, offsets)
    anchors = _anchor_positions(window, words)[levels > 0]
    row_indices = np.searchsorted(words.offsets, anchors, "right") - 1
    min_starts = words.offsets[row_indices]
    max_starts = words.offsets[row_indices + 1] - window
    is_start = np.zeros(len(words.starts), bool)
    for shift in range(_choose_period(window)):
        is_start[np.clip(anchors - shift, min_starts, max_starts)] = True
    starts = np.flatnonzero(is_start)

    word_hashes = hash_words(data, words)
    fingerprint_halves = hash_word_ngrams(
        word_hashes, starts, window
    ), hash_word_ngrams(mix64(word_hashes), starts, window, variant=1)
    contents = np.column_stack(
        [
            np.ones(len(starts), np.uint8),
            np.column_stack(fingerprint_halves).view(np.uint8),
        ]
    )
    return Pieces(contents, fingerprint_halves[0], starts, words.offsets)
