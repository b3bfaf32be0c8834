"""Remove byte strings that also occur in an earlier document, using one suffix array per shard.

Each window's anchor is selected from the window's own bytes alone (a mod-minimizer, Groot Koerkamp
and Pibiri, 2024), so identical windows have identical anchors. A window whose anchor occurs in no
other document cannot be a duplicate. The remaining windows are partitioned by anchor, so all
occurrences of a window land in the same shard and the suffix arrays never have to be merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from callaudit.llm.arrays import (
    MEGABYTE,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    slice_batches,
)
from callaudit.llm.corpus import Corpus
from callaudit.llm.hashing import MULTIPLIERS, sliding_uint64, hash_byte_windows
from callaudit.llm.repeats import (
    SPANS_SCHEMA,
    Fragments,
    Pieces,
    remove_byte_ranges,
    flatten_spans,
    find_repeated_spans,
    get_spans_to_remove,
)
from callaudit.llm.suffix_array import compute_permuted_lcp, build_suffix_array

_CHUNK_SIZE = 65_000
_ARRAY_BYTES = MEGABYTE
_SEPARATOR = 1


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, hot_level: int = 12
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a smaller id.

    Texts are UTF-8. Matches are found in the original input and never cross document boundaries.
    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (end exclusive) and the `kept` bytes,
    which are binary because a span boundary may split a multi-byte character.

    Duplicate rows count as one document and produce one row. Documents with the same id are not
    deduplicated against each other, and null ids sort last. Null texts and texts shorter than
    `length` are unchanged. Each task needs memory for a few megabytes of text, or its longest text.

    If an anchor occurs about `2 ** hot_level` times or more, its windows are partitioned individually
    by their own hash. This reduces skew from very common lines without changing the result.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    docs_with_spans = find_repeated_spans(
        Corpus(docs),
        window=length,
        content_bytes=length + _count_anchor_positions(length),
        anchors_of=partial(_extract_anchors, length),
        pieces_of=partial(_build_pieces, length, hot_level),
        first_ranks=partial(_compute_first_ranks, length),
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 * MEGABYTE):
            data, offsets = to_byte_buffer(batch["text"])
            spans = get_spans_to_remove(batch, np.diff(offsets), length)
            remaining_bytes = remove_byte_ranges(
                data, offsets, *flatten_spans(spans, offsets)[1:]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "spans": spans,
                    "kept": remaining_bytes,
                }
            )

    return docs_with_spans.mapInArrow(
        remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {SPANS_SCHEMA}, kept binary",
    )


def _count_anchor_positions(length: int) -> int:
    """Return the number of possible anchor offsets in a window, which is also the maximum windows per anchor."""
    return min((length - 6) // 2, 32)


def _find_anchor_runs(
    length: int, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor position of each run of windows that share an anchor."""
    n_positions = _count_anchor_positions(length)
    lanes = sliding_uint64(np.concatenate([data, np.zeros(length, np.uint8)]))
    anchor_offsets = np.empty(len(data), np.uint8)
    for start in range(0, len(data), _CHUNK_SIZE):
        count = min(_CHUNK_SIZE, len(data) - start)
        # Pack a 16-bit hash of each 7-byte substring with its position, so the minimum also gives the argmin.
        hashes = (
            lanes[start : start + count + 2 * n_positions - 1] * (MULTIPLIERS[0] << 8)
            >> 48
        ).astype(np.uint32)
        positions = np.arange(len(hashes), dtype=np.uint32)
        minima, width = hashes << 16 | positions, 1
        while step := min(width, 2 * n_positions - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        distance = (minima - positions[:count]).astype(np.uint8)
        anchor_offsets[start : start + count] = np.where(
            distance < n_positions, distance, distance - n_positions
        )

    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(boundaries, offsets[:-1])
    valid_runs = concat_ranges(
        first_runs, np.searchsorted(boundaries, start_limits) - first_runs
    )
    starts = boundaries[valid_runs]
    return starts, boundaries[valid_runs + 1] - starts, starts + anchor_offsets[starts]


def _extract_anchors(length: int, texts: pa.Array) -> Fragments:
    data, offsets = to_byte_buffer(texts)
    starts, _, anchors = _find_anchor_runs(length, data, offsets)
    hashes = hash_byte_windows(
        data, anchors, length - _count_anchor_positions(length) + 1
    )
    return Fragments(hashes, np.searchsorted(starts, offsets), np.diff(offsets))


def _build_pieces(
    length: int, hot_level: int, texts: pa.Array, levels: np.ndarray
) -> Pieces:
    data, offsets = to_byte_buffer(texts)
    n_positions = _count_anchor_positions(length)
    shared_runs = np.flatnonzero(levels)
    starts, counts, anchors = (
        values[shared_runs] for values in _find_anchor_runs(length, data, offsets)
    )
    routes = hash_byte_windows(data, anchors, length - n_positions + 1)

    is_hot = levels[shared_runs] >= hot_level
    pieces_per_run = np.where(is_hot, counts, 1)
    starts, counts, routes, is_hot = concat_ranges(starts, pieces_per_run), *(
        np.repeat(x, pieces_per_run) for x in (counts, routes, is_hot)
    )
    counts[is_hot], routes[is_hot] = 1, hash_byte_windows(data, starts[is_hot], length)

    contents = sliding_window_view(
        np.pad(data, (1, length + n_positions)), length + n_positions
    )[starts]
    contents[:, 0] = counts
    contents[:, length + 1 :] *= np.arange(1, n_positions) < counts[:, None]
    return Pieces(contents, routes, starts, offsets)


def _compute_first_ranks(
    length: int, contents: np.ndarray, routes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the minimum rank among the occurrences of each window.

    Pieces with the same routing key go into the same suffix array. A piece with a unique key
    cannot match another, so it is skipped and keeps its own rank.
    """
    has_window = np.arange(_count_anchor_positions(length)) < contents[:, :1]
    first_ranks = np.where(has_window, ranks[:, None], np.iinfo(np.int64).max)
    order = np.argsort(routes)
    group_sizes = np.diff(run_offsets(routes[order]))
    order = order[np.repeat(group_sizes > 1, group_sizes)]
    group_offsets = sizes_to_offsets(group_sizes[group_sizes > 1])
    chunk_offsets = group_offsets[
        run_offsets(group_offsets[:-1] * contents.shape[1] // _ARRAY_BYTES)
    ]
    for start, end in pairwise(chunk_offsets):
        chunk = order[start:end]
        piece_indices, window_indices = np.nonzero(has_window[chunk])
        first_ranks[chunk[piece_indices], window_indices] = _search(
            length, contents[chunk], ranks[chunk]
        )
    return first_ranks


def _search(length: int, contents: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the minimum rank of the suffixes starting with each window, which are adjacent in the suffix array."""
    counts = contents[:, 0].astype(np.int64)
    offsets = sizes_to_offsets(counts + length)
    symbols = np.roll(contents, -1, axis=1)[
        np.arange(contents.shape[1]) < np.diff(offsets)[:, None]
    ]
    text = np.append(symbols.astype(np.int32) + _SEPARATOR + 1, np.int32(0))
    text[offsets[1:] - 1] = _SEPARATOR

    suffixes = build_suffix_array(text)
    is_interval_start = compute_permuted_lcp(text, suffixes)[suffixes] < length
    interval_ids = np.empty(len(text), np.int32)
    interval_ids[suffixes] = np.cumsum(is_interval_start) - 1

    window_intervals = interval_ids[concat_ranges(offsets[:-1], counts)]
    min_ranks = np.full(np.count_nonzero(is_interval_start), np.iinfo(np.int64).max)
    np.minimum.at(
        min_ranks,
        window_intervals,
        ranks[offsets_to_row_indices(sizes_to_offsets(counts))],
    )
    return min_ranks[window_intervals]
