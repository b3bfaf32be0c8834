"""Per-shard suffix array (SA-IS; Nong, Zhang and Chan, 2009) and longest common prefix (LCP) construction."""

from __future__ import annotations

import numpy as np

from callaudit.llm.arrays import sizes_to_offsets, concat_ranges

_PENDING = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. `text` must be positive symbols followed by a 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    approx_suffixes = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions])]
    )
    sorted_lms = approx_suffixes[is_lms[approx_suffixes]]
    lms_ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if lms_ranks.max() + 1 < len(lms_ranks):
        sorted_lms = lms_positions[build_suffix_array(lms_ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def compute_permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its lexicographic predecessor, in text order.

    Symbols are compared only for the irreducible values (Kärkkäinen, Manzini and Puglisi, 2009);
    every other value is one less than the value before it.
    """
    phi = np.empty(len(text), np.int64)
    phi[suffixes] = np.roll(suffixes, 1)
    match_ends = np.arange(len(text))
    positions = np.flatnonzero(np.roll(text, 1)[:-1] != text[phi[:-1] - 1])
    predecessors, match_length = phi[positions], 0
    while len(positions):
        matches = np.flatnonzero(
            text[match_length:][positions] == text[match_length:][predecessors]
        )
        positions = positions[matches]
        predecessors = predecessors[matches]
        match_length = match_length + 1
        match_ends[positions] = positions + match_length
    return np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last position's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS (leftmost S-type) substring, in text order."""
    by_position = np.ones(len(text), np.int32)
    by_position[lms_positions[:-1]] = np.diff(lms_positions) + 1
    lengths = by_position[sorted_lms]
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    sizes = lengths[same_length]
    mismatches = (
        text[concat_ranges(sorted_lms[same_length], sizes)]
        != text[concat_ranges(sorted_lms[same_length + 1], sizes)]
    )
    differs[same_length] = np.logical_or.reduceat(
        mismatches, sizes_to_offsets(sizes)[:-1]
    )
    by_position[sorted_lms] = sizes_to_offsets(differs)
    return by_position[lms_positions]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the L-type suffixes and from those the S-type."""
    bucket_sizes = np.bincount(text)
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    l_counts, lms_counts = (
        np.bincount(symbols, minlength=len(bucket_sizes))
        for symbols in (text[~is_s_type], text[lms_suffixes])
    )
    is_s_slot = np.repeat(
        np.arange(2 * len(bucket_sizes)) % 2 == 1,
        np.column_stack([l_counts, bucket_sizes - l_counts]).ravel(),
    )

    # An unused slot holds position 0, which has no predecessor to induce.
    suffixes = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    suffixes[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = lms_suffixes
    _scan(suffixes, np.where(is_s_type, -1, text), bucket_offsets[:-1].copy())

    # Reverse the array and the alphabet to reuse the same scan for the right-to-left pass.
    reversed_suffixes = np.where(is_s_slot, _PENDING, suffixes)[::-1].copy()
    _scan(
        reversed_suffixes,
        np.where(is_s_type, len(bucket_sizes) - 1 - text, -1),
        len(text) - bucket_offsets[:0:-1],
    )
    return reversed_suffixes[::-1]


def _scan(suffixes: np.ndarray, buckets: np.ndarray, bucket_heads: np.ndarray) -> None:
    """Scan left to right, inserting each suffix's predecessor at its bucket head unless its bucket is -1.

    All slots before the first pending one are final, so they are processed as one block, preserving order.
    """
    predecessor_buckets = np.concatenate([np.full(1, -1, buckets.dtype), buckets[:-1]])
    cursor, look_ahead = 0, 256
    while cursor < len(suffixes):
        block = suffixes[cursor : cursor + look_ahead]
        min_index = int(block.argmin())
        if block[min_index] == _PENDING:
            block = block[:min_index]
            if not min_index:
                # Only the sentinel has no successor to induce it.
                suffixes[cursor] = len(suffixes) - 1
                continue
        cursor = cursor + len(block)
        look_ahead = 2 * len(block) + 256

        target_buckets = predecessor_buckets.take(block)
        (source_indices,) = (target_buckets >= 0).nonzero()
        if len(source_indices):
            sort_keys = (
                target_buckets.take(source_indices).astype(np.int64) << 32
                | source_indices
            )
            sort_keys.sort()
            target_buckets = sort_keys >> 32
            slots = (
                bucket_heads.take(target_buckets)
                + np.arange(len(sort_keys))
                - target_buckets.searchsorted(target_buckets)
            )
            suffixes[slots] = block.take(sort_keys & 0xFFFFFFFF) - 1
            np.add.at(bucket_heads, target_buckets, 1)
