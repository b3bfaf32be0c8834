"""Pack tokenised documents into training sequences of nearly equal length."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    slice_batches,
)
from callaudit.llm.corpus import id_column, text_column
from callaudit.llm.differencing import pack
from callaudit.llm.tokenizing import broadcast_encoder

_PIECE_SCHEMA = "struct<doc_id: bigint, doc_tokens: bigint, start: bigint, length: bigint, offset: bigint>"


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Encode each text with the tokenizer at `tokenizer_path`, append `end_id`, and pack the ids into sequences.

    A document is split only if it exceeds `capacity`, into full sequences and a remainder. Within
    each batch of about 2 MB of text, remainders and short documents are bin-packed using
    Karmarkar-Karp differencing, which leaves a few percent of padding. No shuffle is required.

    Returns one row per sequence: a unique `sequence_id`, `n_tokens`, `input_ids` as little-endian
    unsigned 32-bit integers, and its `pieces`. Each piece maps `length` tokens, beginning at `start`
    in a document of `doc_tokens` tokens, to an `offset` in the sequence. `input_ids` is padded to
    `capacity` with `end_id`, unless `n_tokens` is a power of two, in which case it can be batched
    unpadded with sequences of the same length.

    Every row is packed, including duplicates and rows with a null id. A null or empty text encodes
    to just `end_id`. Ties in length are broken by id and text, so the output is deterministic for a
    given partitioning, even across task retries.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 * MEGABYTE):
            yield _build_sequences(
                batch["doc_id"],
                *get_encoder().encode(batch["text"], end_id),
                capacity,
                end_id,
            )

    return (
        docs.select(id_column(), text_column())
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            encode_and_pack,
            f"n_tokens bigint, input_ids binary, pieces array<{_PIECE_SCHEMA}>",
        )
        .select(F.monotonically_increasing_id().alias("sequence_id"), "*")
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and its slice of `input_ids`."""
    pieces = sequences.select("sequence_id", F.inline("pieces"), "input_ids")
    return pieces.withColumn(
        "input_ids", F.expr("substring(input_ids, 4 * offset + 1, 4 * length)")
    )


def _build_sequences(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    capacity: int,
    pad_id: int,
) -> pa.RecordBatch:
    doc_tokens = np.diff(doc_offsets)
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = offsets_to_row_indices(sizes_to_offsets(n_pieces))
    starts = capacity * concat_ranges(0, n_pieces)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)

    full_indices = np.flatnonzero(lengths == capacity)
    short_indices = np.flatnonzero(lengths < capacity)
    bins = pack(lengths[short_indices].tolist(), capacity)
    order = np.concatenate(
        [full_indices, short_indices[np.fromiter(chain.from_iterable(bins), np.int64)]]
    )
    doc_indices = doc_indices[order]
    starts = starts[order]
    lengths = lengths[order]
    list_offsets = sizes_to_offsets(
        [1] * len(full_indices) + [len(bin_items) for bin_items in bins]
    )

    token_offsets = sizes_to_offsets(lengths)
    seq_indices = offsets_to_row_indices(list_offsets)
    offsets_in_seq = token_offsets[:-1] - token_offsets[list_offsets][seq_indices]
    n_tokens = np.diff(token_offsets[list_offsets])
    padded_offsets = sizes_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    input_ids = np.full(padded_offsets[-1], pad_id, "<u4")
    for source, target, length in zip(
        doc_offsets[doc_indices] + starts,
        padded_offsets[seq_indices] + offsets_in_seq,
        lengths,
    ):
        input_ids[target : target + length] = token_ids[source : source + length]

    pieces = dict(
        doc_id=doc_ids.take(doc_indices),
        doc_tokens=doc_tokens[doc_indices],
        start=starts,
        length=lengths,
        offset=offsets_in_seq,
    )
    return pa.record_batch(
        {
            "n_tokens": n_tokens,
            "input_ids": to_binary_array(input_ids, padded_offsets),
            "pieces": to_list_array(pieces, list_offsets),
        }
    )
