"""Detect text fragments that are duplicated across documents.

A corpus has about as many fragments as words, too many to shuffle as one row each. Instead, each
batch of documents deduplicates its fragments locally and sends one packed row per hash shard.
Shards respond only for duplicated fragments, and the responses are regrouped by batch.
This limits skew: even a fragment in a third of all documents costs its shard one record per batch.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from callaudit.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    slice_batches,
)
from callaudit.llm.corpus import Corpus
from callaudit.operators.keyed import skew_join

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# Target text size per batch, and maximum text size per shard.
_BATCH_BYTES = 4 * MEGABYTE
_SHARD_BYTES = 8 * MEGABYTE

# A packet holds either a batch's records for one shard or, under a negative shard id, its pass-through state.
_PACKET_SCHEMA = pa.schema(
    {"shard": pa.int32(), "batch": pa.int64(), "payload": pa.binary()}
)
_COUNT_RECORD_DTYPE = np.dtype([("tag", "<u4"), ("place", "<u4"), ("count", "u1")])


class Fragments(NamedTuple):
    """A batch's fragment hashes, with offsets and a caller-defined size for each document."""

    hashes: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


class Pieces(NamedTuple):
    """Segments of a batch, each covering up to 32 consecutive sliding windows.

    `contents` has one row of bytes per piece, prefixed with its window count; equal rows imply equal
    windows. Pieces that share a window have the same partitioning hash in `routes`. `places` holds
    the ascending start position of each piece and `offsets` that of each document, both in the same
    unit as the window size.
    """

    contents: np.ndarray
    routes: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


class _ShardQuery(NamedTuple):
    """Callbacks and schemas for a request/response exchange between batches and shards.

    `ask(batch)` returns a partitioning hash and a request record for each fragment, plus the batch's
    state. Request records have the `question` dtype, which must include a `place` field.
    `answer(records)` returns a number of type `answer_type` for each record in a shard.
    `conclude(positions, results, *state)` returns the output `columns` for the batch's rows.
    """

    ask: Callable
    question: np.dtype
    answer: Callable
    answer_type: type
    conclude: Callable
    columns: str


def compute_sharing_levels(
    corpus: Corpus,
    docs: DataFrame,
    extract_fragments: Callable[[pa.RecordBatch], Fragments],
) -> DataFrame:
    """Estimate how often each fragment occurs across `docs` (`key`, `rank`, `text`).

    Returns `key`, `rank`, `size`, `n_shared` and `levels`, which has one byte per fragment. Level 0
    guarantees that no other document contains the fragment; level `n` means about `2 ** n` occurrences.
    Equal fragments get the same level. Hashes are truncated, but collisions can only raise a level.
    """

    def build_requests(batch: pa.RecordBatch):
        hashes, offsets, sizes = extract_fragments(batch)
        positions = np.argsort(hashes)
        group_offsets = run_offsets(hashes[positions])
        starts = group_offsets[:-1]
        counts = np.diff(group_offsets)
        doc_indices = offsets_to_row_indices(offsets)[positions]
        in_one_document = np.minimum.reduceat(
            doc_indices, starts
        ) == np.maximum.reduceat(doc_indices, starts)
        shard_hashes = hashes[positions[starts]]
        capped_counts = np.where(in_one_document, 1, np.minimum(counts, 255))
        records = _build_records(
            _COUNT_RECORD_DTYPE,
            tag=shard_hashes,
            place=positions[starts],
            count=capped_counts,
        )
        canonical_positions = np.repeat(records["place"], counts)
        is_duplicate = canonical_positions != positions
        return (
            shard_hashes,
            records,
            (
                offsets,
                sizes,
                positions[is_duplicate].astype(np.uint32),
                canonical_positions[is_duplicate],
            ),
        )

    def process_shard(records: np.ndarray) -> np.ndarray:
        tag_ids = pa.array(records["tag"]).dictionary_encode().indices.to_numpy()
        return np.log2(np.bincount(tag_ids, records["count"])).astype(np.uint8)[tag_ids]

    def finalize_batch(
        positions: np.ndarray,
        results: np.ndarray,
        offsets,
        sizes,
        duplicate_positions,
        canonical_positions,
    ):
        levels = np.zeros(offsets[-1], np.uint8)
        levels[positions] = results
        levels[duplicate_positions] = levels[canonical_positions]
        n_shared = np.diff(np.searchsorted(np.flatnonzero(levels), offsets))
        return {
            "size": sizes,
            "n_shared": n_shared,
            "levels": to_binary_array(levels, offsets),
        }

    output_schema = "size bigint, n_shared bigint, levels binary"
    return _query_shards(
        corpus,
        docs,
        _ShardQuery(
            build_requests,
            _COUNT_RECORD_DTYPE,
            process_shard,
            np.uint8,
            finalize_batch,
            output_schema,
        ),
    )


def find_repeated_spans(
    corpus: Corpus,
    window: int,
    content_bytes: int,
    anchors_of: Callable[[pa.Array], Fragments],
    pieces_of: Callable[[pa.Array, np.ndarray], Pieces],
    first_ranks: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Find each document's maximal `spans` covered by windows that also occur in a document of lower rank.

    `anchors_of` must return fragments such that documents sharing a window also share a fragment.
    `pieces_of` takes texts and the sharing levels of their anchors, and extracts the windows around
    shared anchors as rows of `content_bytes` bytes. `first_ranks` takes a shard's distinct contents,
    their partitioning hashes and their minimum ranks; it returns a matrix with the minimum rank of
    each of their windows.

    Returns `doc_id`, `text`, `spans` and `is_copy`. An exact duplicate of an earlier text is skipped
    and has no spans, since all of its windows repeat.
    """
    record_dtype = np.dtype(
        [
            ("content", "u1", (content_bytes,)),
            ("rank", "<i8"),
            ("place", "<u4"),
            ("route", "<u4"),
        ]
    )

    def build_requests(batch: pa.RecordBatch):
        contents, shard_hashes, positions, offsets = pieces_of(
            batch["text"], to_byte_buffer(batch["levels"])[0]
        )
        ranks = batch["rank"].to_numpy()[
            np.searchsorted(offsets, positions, "right") - 1
        ]
        content_ids, canonical_rows = _deduplicate_by_rank(contents, ranks)
        records = _build_records(
            record_dtype,
            content=contents[canonical_rows],
            rank=ranks[canonical_rows],
            place=np.arange(len(canonical_rows)),
            route=shard_hashes[canonical_rows],
        )
        n_local_repeats = np.where(
            ranks > ranks[canonical_rows][content_ids], contents[:, 0], 0
        )
        return (
            shard_hashes[canonical_rows],
            records,
            (
                offsets,
                np.diff(positions, prepend=0).astype(np.uint32),
                content_ids,
                n_local_repeats,
            ),
        )

    def process_shard(records: np.ndarray) -> np.ndarray:
        content_ids, canonical_rows = _deduplicate_by_rank(
            records["content"], records["rank"]
        )
        min_ranks = first_ranks(
            *(records[field][canonical_rows] for field in ("content", "route", "rank"))
        )
        repeat_masks = np.zeros(len(records), np.uint32)
        for window_index, window_min_ranks in enumerate(min_ranks.T):
            repeat_masks[window_min_ranks[content_ids] < records["rank"]] |= np.uint32(
                1 << window_index
            )
        return repeat_masks

    def finalize_batch(
        matched_ids: np.ndarray,
        results: np.ndarray,
        offsets,
        position_deltas,
        content_ids,
        n_local_repeats,
    ):
        masks_by_content = np.zeros(len(content_ids), np.uint32)
        masks_by_content[matched_ids] = results
        repeat_masks = (
            masks_by_content[content_ids] | (1 << n_local_repeats.astype(np.int64)) - 1
        ).astype("<u4")
        set_bits = np.flatnonzero(
            np.unpackbits(repeat_masks.view(np.uint8), bitorder="little")
        )
        return {
            "spans": _merge_windows(
                np.cumsum(position_deltas, dtype=np.int64)[set_bits // 32]
                + set_bits % 32,
                window,
                offsets,
            )
        }

    levels = compute_sharing_levels(
        corpus, corpus.originals(), lambda batch: anchors_of(batch["text"])
    )
    candidates = corpus.with_texts(
        levels.where("n_shared > 0").select("key", "rank", "levels")
    )
    spans = _query_shards(
        corpus,
        candidates,
        _ShardQuery(
            build_requests,
            record_dtype,
            process_shard,
            np.uint32,
            finalize_batch,
            f"spans {SPANS_SCHEMA}",
        ),
    )
    documents = corpus.catalog.selectExpr(
        "key",
        "doc_id",
        "first_rank < rank AS is_copy",
        "IF(first_rank < rank, key, first_key) AS searched",
    )
    documents = skew_join(
        documents, spans.selectExpr("key AS searched", "spans"), ["searched"], "left"
    )
    return corpus.with_texts(documents).select(
        "doc_id",
        "text",
        F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans"),
        "is_copy",
    )


def get_spans_to_remove(
    batch: pa.RecordBatch, lengths: np.ndarray, window: int
) -> pa.ListArray:
    """Return the spans to remove for a batch of `find_repeated_spans` output.

    An exact duplicate that is at least one window long gets a single span covering its full text.
    """
    full_spans = to_list_array(
        {"start": np.zeros_like(lengths), "end": lengths}, np.arange(len(lengths) + 1)
    )
    return pc.if_else(
        pc.and_(batch["is_copy"], pa.array(lengths >= window)),
        full_spans,
        batch["spans"].cast(full_spans.type),
    )


def flatten_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index, and its start and end relative to the start of the batch."""
    row_indices = offsets_to_row_indices(
        sizes_to_offsets(spans.value_lengths().to_numpy())
    )
    return row_indices, *(
        offsets[row_indices] + spans.flatten().field(bound).to_numpy()
        for bound in ("start", "end")
    )


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from each text. Ranges must be sorted and disjoint, and must not cross text boundaries."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    remaining_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    return to_binary_array(
        remaining_bytes,
        offsets - sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )


def _merge_windows(starts: np.ndarray, window: int, offsets: np.ndarray) -> pa.Array:
    """Merge overlapping or adjacent windows within each document into spans. `starts` must be sorted."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(starts) > window
    is_boundary[np.searchsorted(starts, offsets)] = True
    first_starts = starts[is_boundary[:-1]]
    last_starts = starts[is_boundary[1:]]
    span_offsets = np.searchsorted(first_starts, offsets)
    doc_starts = offsets[offsets_to_row_indices(span_offsets)]
    return to_list_array(
        {"start": first_starts - doc_starts, "end": last_starts + window - doc_starts},
        span_offsets,
    )


def _deduplicate_by_rank(
    contents: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `contents`, returning each row's id and the index of a minimum-rank row for each id."""
    rows = to_binary_array(
        contents.ravel(), np.arange(len(contents) + 1) * contents.shape[1]
    )
    content_ids = rows.dictionary_encode().indices.to_numpy()
    order = np.lexsort((ranks, content_ids))
    return content_ids, order[run_offsets(content_ids[order])[:-1]]


def _build_records(record_dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields["place"]), record_dtype)
    for name in record_dtype.names:
        records[name] = fields[name]
    return records


def _query_shards(corpus: Corpus, docs: DataFrame, query: _ShardQuery) -> DataFrame:
    """Shuffle each batch's requests to their shards, then shuffle the nonzero results back to the batch.

    Rows are sorted within partitions first, so that a retried task produces the same batches.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = n_partitions * (corpus.n_bytes // (n_partitions * _SHARD_BYTES) + 1)
    response_dtype = np.dtype([("place", "<u4"), ("answer", query.answer_type)])

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            slice_batches(batches, _BATCH_BYTES), TaskContext.get().partitionId() << 32
        ):
            shard_hashes, records, state = query.ask(batch)
            shard_ids, payloads = _pack_records(
                records, ((shard_hashes >> 32) * n_shards >> 32).view(np.int64)
            )
            yield pa.record_batch(
                [shard_ids, np.full(len(shard_ids), batch_id), payloads], _PACKET_SCHEMA
            )
            pickled_state = pickle.dumps(
                (batch["key"].to_pylist(), batch["rank"].to_numpy(), state)
            )
            yield pa.record_batch(
                [[~(batch_id >> 32)], [batch_id], [zlib.compress(pickled_state, 1)]],
                _PACKET_SCHEMA,
            )

    def handle_requests(packets: pa.Table) -> pa.Table:
        if (shard := packets["shard"][0].as_py()) < 0:
            return packets
        records, source_batch_ids = _unpack_records(packets, query.question)
        results = query.answer(records)
        nonzero_indices = np.flatnonzero(results)
        responses = _build_records(
            response_dtype,
            place=records["place"][nonzero_indices],
            answer=results[nonzero_indices],
        )
        batch_ids, payloads = _pack_records(
            responses, source_batch_ids[nonzero_indices]
        )
        return pa.table(
            [np.full(len(batch_ids), shard), batch_ids, payloads], _PACKET_SCHEMA
        )

    def merge_responses(packets: pa.Table) -> pa.Table:
        packets = packets.sort_by("shard")
        keys, ranks, state = pickle.loads(
            zlib.decompress(packets["payload"][0].as_py())
        )
        responses, _ = _unpack_records(packets[1:], response_dtype)
        return pa.table(
            {"key": keys, "rank": ranks}
            | query.conclude(responses["place"], responses["answer"], *state)
        )

    packet_schema = from_arrow_schema(_PACKET_SCHEMA)
    requests = (
        docs.sortWithinPartitions("key")
        .mapInArrow(emit_requests, packet_schema)
        .repartitionById(n_partitions, "shard")
    )
    responses = requests.groupBy("shard").applyInArrow(handle_requests, packet_schema)
    return responses.groupBy("batch").applyInArrow(
        merge_responses, f"key binary, rank bigint, {query.columns}"
    )


def _pack_records(
    records: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Group records by target, returning the distinct targets and one binary payload for each."""
    order = np.argsort(targets, kind="stable")
    group_offsets = run_offsets(targets[order])
    return targets[order[group_offsets[:-1]]], to_binary_array(
        records.take(order), group_offsets
    )


def _unpack_records(
    packets: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the packet payloads, returning the records and each record's batch id."""
    data, offsets = to_byte_buffer(packets["payload"].combine_chunks())
    return data.view(record_dtype), np.repeat(
        packets["batch"].to_numpy(), np.diff(offsets) // record_dtype.itemsize
    )
