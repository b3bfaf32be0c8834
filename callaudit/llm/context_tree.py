"""Byte-level prediction by partial matching (PPM): escape method C with exclusions (Moffat, 1990).

An *n-gram* packs a byte and its preceding context into one integer, with the predicted byte most significant.
Shifting an n-gram or a context right by eight bits drops its oldest byte and yields its parent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from callaudit.llm.arrays import to_byte_buffer, find_sorted, concat_ranges
from callaudit.llm.hashing import sliding_uint64

MAX_ORDER = 7


class TreeLevel(NamedTuple):
    """The nodes of a context tree at one depth.

    For each of the sorted `contexts`, `totals` and `n_bytes` are the total and distinct counts of the bytes
    that followed it. `in_parent` is the count of those bytes in the parent context, excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_bytes: np.ndarray
    in_parent: np.ndarray


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and the text offsets. Each text is left-padded with line feeds."""
    data, offsets = to_byte_buffer(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), ord("\n"))
    is_valid = np.ones(len(padded), bool)
    is_valid[
        concat_ranges(
            offsets[1:] + order * np.arange(len(texts)), np.full(len(texts), order)
        )
    ] = False
    return sliding_uint64(padded)[is_valid] & _low_bytes_mask(order + 1), offsets


def build_context_tree(texts: pa.Array, order: int) -> list[TreeLevel]:
    """Build the context tree from the root to depth `order`. At least one text must be non-empty."""
    full_ngrams, full_counts = np.unique(
        extract_ngrams(texts, order)[0], return_counts=True
    )
    levels = []
    for depth in range(order + 1):
        ngrams, ngram_idx = np.unique(
            full_ngrams >> 8 * (order - depth), return_inverse=True
        )
        counts = np.bincount(ngram_idx, full_counts)
        contexts, context_idx = np.unique(
            ngrams & _low_bytes_mask(depth), return_inverse=True
        )
        parent_counts = (
            levels[-1].counts[np.searchsorted(levels[-1].grams, ngrams >> 8)]
            if levels
            else counts
        )
        sums = (
            np.bincount(context_idx, weights).astype(np.uint32)
            for weights in (counts, None, parent_counts)
        )
        levels.append(TreeLevel(ngrams, counts.astype(np.uint32), contexts, *sums))
    return levels


def compute_code_lengths(levels: list[TreeLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, without updating the tree."""
    order = len(levels) - 1
    probability = np.ones(len(ngrams))
    excluded_count, excluded_bytes = np.zeros((2, len(ngrams)))
    pending_idx = np.argsort(ngrams)
    for depth, level in reversed(list(enumerate(levels))):
        suffixes = ngrams[pending_idx] >> 8 * (order - depth)
        has_context, nodes = find_sorted(
            level.contexts, suffixes & _low_bytes_mask(depth)
        )
        has_ngram, ngram_idx = find_sorted(level.grams, suffixes)
        active_idx = pending_idx[has_context]
        nodes = nodes[has_context]
        escape_count = level.n_bytes[nodes]
        symbol_count = np.where(
            has_ngram[has_context], level.counts[ngram_idx[has_context]], escape_count
        )
        probability[active_idx] *= symbol_count / (
            level.totals[nodes] - excluded_count[active_idx] + escape_count
        )
        excluded_count[active_idx], excluded_bytes[active_idx] = (
            level.in_parent[nodes],
            escape_count,
        )
        pending_idx = pending_idx[~has_ngram]
    probability[pending_idx] /= 256 - excluded_bytes[pending_idx]
    return -np.log2(probability)


def _low_bytes_mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * n_bytes) - 1)
