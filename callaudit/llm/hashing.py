"""Vectorized 64-bit hashing of words, word shingles and byte windows over batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from callaudit.llm.arrays import sizes_to_offsets, concat_ranges

# Odd multipliers with well-distributed bits: the golden ratio and the two SplitMix64 finalizer constants.
MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Lookup tables marking which byte values are part of a word.
NON_WHITESPACE = np.array([not bytes([value]).isspace() for value in range(256)])
ALPHANUMERIC = np.array(
    [bytes([value]).isalnum() or value > 127 for value in range(256)]
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Start and end byte positions of each word in a batch, with per-text offsets into those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray = NON_WHITESPACE
) -> WordSpans:
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = is_word_byte[data]
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    return WordSpans(
        starts,
        np.flatnonzero(is_boundary & in_word[:-1]),
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * MULTIPLIERS[2]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    chunks = sliding_uint64(data)
    sizes = words.ends - words.starts
    hashes = (
        mix64(chunks[words.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * MULTIPLIERS[0]
    )

    long_words = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_chunks)
    byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[words.starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(tail_chunks + byte_offsets.view(np.uint64) * MULTIPLIERS[0]),
        sizes_to_offsets(n_tail_chunks)[:-1],
    )
    return hashes


def hash_word_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, variant: int = 0
) -> np.ndarray:
    """Hash the n-gram of `width` words at each start index. `variant` selects the hash function."""
    combined = word_hashes[starts]
    for step in range(1, width):
        combined *= MULTIPLIERS[variant]
        combined += word_hashes[step:][starts]
    return mix64(combined)


def hash_byte_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    chunks = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for byte_offset in range(0, length, 8):
        hashes = mix64(
            hashes
            + (
                chunks[starts + byte_offset]
                & _LOW_BYTE_MASKS[min(length - byte_offset, 8)]
            )
        )
    return hashes


def hash_shingles(
    data: np.ndarray, words: WordSpans, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `width`-word shingles in text order, and the per-text offsets.

    A text with at least one but fewer than `width` words is padded to a single shingle.
    """
    word_counts = np.diff(words.offsets)
    pad_counts = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(
        hash_words(data, words), np.repeat(words.offsets[1:], pad_counts), 0
    )
    shingle_counts = np.maximum(word_counts + pad_counts - width + 1, 0)
    return hash_word_ngrams(
        padded,
        concat_ranges(sizes_to_offsets(word_counts + pad_counts)[:-1], shingle_counts),
        width,
    ), sizes_to_offsets(shingle_counts)
