"""Detect benchmark contamination in documents with size-partitioned MinHash (based on Zhu et al., 2016).

A 20-word item has near-zero Jaccard similarity with a 20,000-word document that contains it.
Items are therefore partitioned by shingle count, in powers of two, and each partition is searched
with overlapping windows of twice its maximum size. This gives a lower bound on the similarity,
which determines the number of hash functions needed. Every candidate is then verified against
the full document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    to_byte_buffer,
    distinct_per_row,
    find_sorted,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    slice_batches,
)
from callaudit.llm.corpus import document_key, id_column, text_column
from callaudit.llm.hashing import ALPHANUMERIC, find_words, hash_shingles, mix64
from callaudit.operators.keyed import skew_join
from callaudit.session import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    materialize_parquet,
)

_FILTER_MASK = np.uint32((1 << 20) - 1)


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
    block_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Find the documents that contain at least `threshold` of a benchmark item's shingles.

    Returns the document `key`, `item_id` and `containment` of each match. `items` must have an
    integer `item_id` and a `text`. Shingles are distinct lowercased n-grams of `width` words. ASCII
    punctuation also separates words, so quoting or changing case does not prevent a match. A match
    with contiguous shingles is missed with a probability below `false_negative_rate`.

    A text shorter than `width` words is a single shingle, so such an item only matches a text with
    the same words. Null texts and texts without words never match, and long texts are not
    truncated. Duplicate rows count once, items that share an id report their highest containment,
    and null ids are preserved. The index is broadcast in blocks of about `block_bytes`; each block
    requires one scan of the corpus, which is never shuffled.
    """
    if width < 1 or not 0 < threshold <= 1 or not 0 < false_negative_rate < 1:
        raise ValueError(
            "width must be positive, and threshold and miss_rate between 0 and 1"
        )
    min_similarity = threshold / (5 - threshold)
    n_hashes = math.ceil(math.log(false_negative_rate) / math.log(1 - min_similarity))
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )

    item_signatures = materialize_parquet(
        items.select(
            F.col("item_id").cast("bigint"),
            F.make_valid_utf8(text_column()).alias("text"),
        )
        .distinct()
        .mapInArrow(
            partial(_compute_item_signatures, width, multipliers),
            "item_id bigint, shingles binary, signature binary",
        )
    )
    index_bytes = (
        item_signatures.selectExpr(
            "sum(octet_length(shingles) + 3 * octet_length(signature))"
        ).first()[0]
        or 0
    )
    n_blocks = index_bytes // block_bytes + 1
    texts = docs.select(
        document_key().alias("key"), F.make_valid_utf8(text_column()).alias("text")
    )

    def search_block(block_id: int) -> DataFrame:
        block_items = item_signatures.filter(
            F.pmod(F.xxhash64("item_id", "shingles"), F.lit(n_blocks)) == block_id
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(block_items.toArrow())
        )
        search_batches = partial(_search, width, threshold, multipliers, index)
        block_matches = materialize_parquet(
            texts.mapInArrow(
                search_batches, "key binary, item_id bigint, containment double"
            )
        )
        index.unpersist()
        return block_matches

    matches = reduce(lambda acc, df: acc.union(df), map(search_block, range(n_blocks)))
    return matches.groupBy("key", "item_id").agg(
        F.max("containment").alias("containment")
    )


def flag_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched `item_ids` and highest `containment`.

    `options` are passed to `find_contained_items`.
    """
    matches = (
        find_contained_items(docs, items, **options)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id")))["item_id"].alias(
                "item_ids"
            ),
            F.max("containment").alias("best"),
        )
    )
    return skew_join(
        docs.select(id_column(), document_key().alias("key")), matches, ["key"], "left"
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(best, 0) AS containment",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by `find_contained_items`, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        find_contained_items(docs, items, **options).select("key").distinct()
    )
    keyed_rows = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_rows.join(contaminated_keys, "key", "left_anti").select("row.*")


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    return hash_shingles(data, find_words(data, offsets, ALPHANUMERIC), width)


def _compute_item_signatures(
    width: int, multipliers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, MEGABYTE):
        shingles, offsets = distinct_per_row(*_compute_shingles(batch["text"], width))
        item_ids = batch["item_id"].filter(np.diff(offsets) > 0)
        offsets = np.unique(offsets)
        signatures = np.minimum.reduceat(
            shingles.astype(np.uint32)[:, None] * multipliers, offsets[:-1]
        )
        yield pa.record_batch(
            {
                "item_id": item_ids,
                "shingles": to_binary_array(shingles, offsets),
                "signature": to_binary_array(
                    signatures.ravel(), len(multipliers) * np.arange(len(offsets))
                ),
            }
        )


def _build_index(item_signatures: pa.Table) -> tuple:
    """Build the LSH index as a tuple of item ids, shingles, shingle offsets and size partitions.

    Each partition holds its sorted (hash function, MinHash value) buckets and their item indices.
    """
    shingles, offsets = to_byte_buffer(item_signatures["shingles"].combine_chunks())
    minhashes, minhash_offsets = to_byte_buffer(
        item_signatures["signature"].combine_chunks()
    )
    buckets = concat_ranges(0, np.diff(minhash_offsets) // 4) << 32 | minhashes.view(
        np.uint32
    )
    order = np.argsort(buckets)
    buckets, bucket_items = buckets[order], offsets_to_row_indices(
        minhash_offsets // 4
    )[order].astype(np.int32)
    bounds = 1 << np.ceil(np.log2(np.diff(offsets) // 8)).astype(np.int64)[bucket_items]
    partitions = {
        int(bound): (buckets[bounds == bound], bucket_items[bounds == bound])
        for bound in np.unique(bounds)
    }
    return (
        item_signatures["item_id"].combine_chunks(),
        shingles.view(np.uint64),
        offsets // 8,
        partitions,
    )


def _search(
    width: int,
    threshold: float,
    multipliers: np.ndarray,
    index: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    item_ids, item_shingles, item_offsets, partitions = index.value
    prefilters = {bound: np.zeros(_FILTER_MASK + 1, bool) for bound in partitions}
    for bound, (buckets, _) in partitions.items():
        prefilters[bound][buckets & _FILTER_MASK] = True

    for batch in slice_batches(batches, MEGABYTE // 2):
        shingles, offsets = _compute_shingles(batch["text"], width)
        candidate_pairs = [np.zeros(0, np.int64)]
        for bound, rows, signatures in _compute_window_signatures(
            shingles, offsets, multipliers, list(partitions)
        ):
            buckets, bucket_items = partitions[bound]
            window_indices, hash_indices = np.divmod(
                np.flatnonzero(prefilters[bound].take(signatures & _FILTER_MASK)),
                len(multipliers),
            )
            probe_keys = hash_indices << 32 | signatures[window_indices, hash_indices]
            starts = np.searchsorted(buckets, probe_keys)
            sizes = np.searchsorted(buckets, probe_keys, "right") - starts
            candidate_pairs.append(
                np.repeat(rows[window_indices], sizes) << 32
                | bucket_items[concat_ranges(starts, sizes)]
            )
        rows, item_indices = np.divmod(
            np.unique(np.concatenate(candidate_pairs)), 1 << 32
        )

        containment = np.zeros(len(rows))
        for start, end in pairwise(run_offsets(rows)):
            doc_shingles = np.sort(
                shingles[offsets[rows[start]] : offsets[rows[start] + 1]]
            )
            starts = item_offsets[item_indices[start:end]]
            sizes = item_offsets[item_indices[start:end] + 1] - starts
            is_match, _ = find_sorted(
                doc_shingles, item_shingles[concat_ranges(starts, sizes)]
            )
            containment[start:end] = (
                np.add.reduceat(is_match, sizes_to_offsets(sizes)[:-1]) / sizes
            )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "item_id": item_ids.take(item_indices),
                "containment": containment,
            }
        ).filter(containment >= threshold)


def _compute_window_signatures(
    shingles: np.ndarray,
    offsets: np.ndarray,
    multipliers: np.ndarray,
    bounds: list[int],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size bound with the row indices and MinHash signatures of its sliding windows.

    Windows span `2 * bound` shingles with a stride of `bound`. Each window combines two adjacent
    blocks, and every second window is reused as a block for the next bound.
    """
    if not bounds:
        return
    bound = min(bounds)
    block_counts = -(-np.diff(offsets) // bound)
    rows = offsets_to_row_indices(sizes_to_offsets(block_counts))
    block_indices = concat_ranges(0, block_counts)
    starts = offsets[rows] + bound * block_indices
    last_indices = offsets[rows + 1] - 1
    hashes = shingles.astype(np.uint32)
    block_signatures = hashes[starts, None] * multipliers
    for step in range(1, bound):
        np.minimum(
            block_signatures,
            hashes[np.minimum(starts + step, last_indices), None] * multipliers,
            out=block_signatures,
        )
    while bound <= max(bounds):
        next_blocks = np.arange(len(rows)) + (np.roll(block_indices, -1) > 0)
        window_signatures = np.minimum(block_signatures, block_signatures[next_blocks])
        if bound in bounds:
            yield bound, rows, window_signatures
        is_even = block_indices % 2 == 0
        bound = 2 * bound
        rows = rows[is_even]
        block_indices = block_indices[is_even] // 2
        block_signatures = window_signatures[is_even]
