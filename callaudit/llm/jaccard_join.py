"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

No edge between two clusters is missed, and the cost of a cluster is roughly linear in its size:

1. Deduplicate exact copies, and prune texts that have too many unique shingles to match any other.
2. Apply a prefix filter: with shingles sorted from rare to common, matching texts share a prefix
   shingle. The most typical text for each prefix shingle is its hub, so matching texts share a hub.
3. Partition each hub's texts into blocks of bounded size, replicating the hub to every block. Index
   each block and query its texts with DivideSkip, skipping candidates already in the same cluster.
4. If a hub has several blocks, also query the texts outside its largest cluster against the other blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    to_byte_buffer,
    distinct_per_row,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    filter_per_row,
    slice_batches,
)
from callaudit.llm.corpus import Corpus, document_key, settle
from callaudit.llm.divide_skip import InvertedIndex
from callaudit.llm.hashing import find_words, hash_shingles
from callaudit.llm.repeats import Fragments, compute_sharing_levels
from callaudit.operators.components import connected_components
from callaudit.operators.keyed import skew_join

BLOCK_SHINGLES = 50_000


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`%.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than
    `width` words is a single shingle. Null texts and texts without words never match.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component), the
    document `key`, and `is_first`, which marks exactly one representative per cluster: the document
    with that id, with ties broken by key. Duplicate rows collapse into one output row. Documents
    with a null id are matched as usual, and a cluster with only null ids has a null `component_id`.
    Long texts are not truncated. `block_shingles` controls task size and does not affect the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    corpus = Corpus(docs)
    texts = settle(
        _build_shingle_sets(corpus, width, percent).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    sets = texts.filter("n_shared > 0")

    assignments = _assign_blocks(sets, percent, block_shingles)
    components = settle(
        connected_components(_search(_build_index_rows(assignments), sets, percent))
    )
    cross_block_edges = settle(
        _search(
            _build_cross_block_rows(assignments.filter("n_blocks > 1"), components),
            sets,
            percent,
        )
    )
    if not cross_block_edges.isEmpty():
        components = connected_components(
            components.toDF("a", "b").union(cross_block_edges)
        )

    clustered_texts = texts.join(components, "node", "left").selectExpr(
        "key AS first_key",
        "size AS n_shingles",
        "coalesce(component, node) AS component",
    )
    clustered_docs = settle(skew_join(corpus.catalog, clustered_texts, ["first_key"]))
    sort_key = F.struct("rank", "key", "doc_id")
    representatives = clustered_docs.groupBy("component").agg(
        F.min(sort_key).alias("first")
    )
    representative_col = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        sort_key
    )
    return skew_join(clustered_docs, representatives, ["component"]).select(
        "doc_id",
        "n_shingles",
        representative_col["doc_id"].alias("component_id"),
        "key",
        (representative_col["key"] == F.col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per cluster found by `cluster_near_duplicates`, preserving all columns.

    Among rows with the same id and text, keep the one whose other columns sort first as a string.
    """
    representative_keys = (
        cluster_near_duplicates(docs, width, percent).filter("is_first").select("key")
    )
    keyed_rows = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    keyed_rows = keyed_rows.groupBy("key").agg(
        F.min_by("row", F.col("row").dropFields("text").cast("string")).alias("row")
    )
    return keyed_rows.join(representative_keys, "key").select("row.*")


def _compute_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    return distinct_per_row(*hash_shingles(data, find_words(data, offsets), width))


def _build_shingle_sets(corpus: Corpus, width: int, percent: int) -> DataFrame:
    """Compute the shingle set `size` of each distinct text, plus the search columns for texts that may match.

    A text can only match if at most `100 - percent` percent of its shingles are unique to it.
    Sampling twice that fraction is enough to prune most texts, so only the remaining texts need
    all their shingles looked up.
    """

    def sample_shingles(batch: pa.RecordBatch) -> Fragments:
        hashes, offsets = _compute_shingles(width, batch["text"])
        is_sampled = hashes.astype(np.uint8) <= min(
            255, 256 * 2 * (100 - percent) // 100
        )
        return Fragments(*filter_per_row(hashes, offsets, is_sampled), np.diff(offsets))

    def extract_all_shingles(batch: pa.RecordBatch) -> Fragments:
        return Fragments(
            *_compute_shingles(width, batch["text"]), batch["size"].to_numpy()
        )

    def attach_candidate_texts(levels: DataFrame, n_unique_expr: str) -> DataFrame:
        is_candidate = F.expr(f"100 * ({n_unique_expr}) <= {100 - percent} * size")
        return corpus.with_texts(levels).withColumns(
            {name: F.when(is_candidate, F.col(name)) for name in ("text", "levels")}
        )

    def build_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 * MEGABYTE):
            hashes, offsets, sizes = extract_all_shingles(batch)
            levels = to_byte_buffer(batch["levels"])[0]
            (hashes, offsets), levels = (
                filter_per_row(hashes, offsets, levels > 0),
                levels[levels > 0],
            )
            rows = offsets_to_row_indices(offsets)
            n_shared = np.diff(offsets)
            rarest_first = hashes[np.lexsort((levels, rows))].view(np.int64)
            prefix_lengths = np.clip(
                n_shared - (percent * sizes + 99) // 100 + 1, 0, n_shared
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": sizes,
                    "n_shared": n_shared,
                    "typicality": np.bincount(rows, levels, len(batch))
                    / np.maximum(sizes, 1),
                    "prefix": to_list_array(
                        rarest_first[concat_ranges(offsets[:-1], prefix_lengths)],
                        sizes_to_offsets(prefix_lengths),
                    ),
                    "shingles": to_binary_array(hashes, offsets),
                }
            )

    sampled_levels = compute_sharing_levels(corpus, corpus.originals(), sample_shingles)
    full_levels = compute_sharing_levels(
        corpus,
        attach_candidate_texts(sampled_levels, "octet_length(levels) - n_shared"),
        extract_all_shingles,
    )
    return attach_candidate_texts(full_levels, "size - n_shared").mapInArrow(
        build_prefixes,
        "key binary, size bigint, n_shared bigint, typicality double, prefix array<bigint>, shingles binary",
    )


def _size_bounds() -> list[Column]:
    return [
        F.min("size").alias("least_size"),
        F.max("max_partner").alias("most_partner"),
    ]


def _passes_size_filter() -> Column:
    """Check whether a text's size may allow a match within a group, given the group's `_size_bounds`."""
    return F.expr("least_size <= max_partner AND size <= most_partner")


def _assign_blocks(sets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Return one row per (text, hub) pair, with its assigned `block` and the hub's `n_blocks`.

    Applies a positional filter: two texts can only overlap from their first common shingle onward,
    so `max_partner` is an upper bound on the size of any match found through that shingle.
    """
    postings = sets.select(
        "node",
        "size",
        "n_shared",
        "typicality",
        F.posexplode("prefix").alias("place", "shingle"),
    )
    postings = postings.withColumn(
        "max_partner",
        F.expr(f"(n_shared - place) * {100 + percent} DIV {percent} - size"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.max(F.struct("typicality", "node"))["node"].alias("hub"),
        F.count("*").alias("length"),
        *_size_bounds(),
    )
    hub_members = settle(
        skew_join(postings, shingle_stats.filter("length > 1"), ["shingle"])
        .filter(_passes_size_filter())
        .groupBy("hub", "node", "size", "n_shared")
        .agg(F.max("max_partner").alias("max_partner"))
    )
    hub_stats = hub_members.groupBy("hub").agg(
        F.count("*").alias("n_members"), F.sum("n_shared").alias("weight")
    )
    hub_stats = hub_stats.filter("n_members > 1").selectExpr(
        "hub", f"least(ceil(weight / {block_shingles}), n_members DIV 2) AS n_blocks"
    )
    return settle(
        skew_join(hub_members, hub_stats, ["hub"]).withColumn(
            "block", F.expr("pmod(xxhash64(node), n_blocks)")
        )
    )


def _build_index_rows(assignments: DataFrame) -> DataFrame:
    block_ids = F.expr(
        "explode(IF(node = hub, sequence(0, n_blocks - 1), array(block)))"
    )
    return assignments.withColumn("block", block_ids).withColumns(
        {"component": F.col("node"), "is_visitor": F.lit(False)}
    )


def _build_cross_block_rows(assignments: DataFrame, components: DataFrame) -> DataFrame:
    """Replicate each text outside its hub's largest component to the hub's other blocks.

    Returns these probe rows (`is_visitor`) along with the local rows of the blocks they probe. An
    edge between two components has at least one endpoint outside the largest, so this covers all
    remaining edges.
    """
    assignments = settle(
        assignments.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    largest_components = (
        assignments.groupBy("hub", "component")
        .count()
        .groupBy("hub")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    probe_candidates = skew_join(assignments, largest_components, ["hub"]).filter(
        "component != largest"
    )
    block_bounds = assignments.groupBy("hub", "block").agg(*_size_bounds())
    probe_rows = skew_join(
        probe_candidates.withColumnRenamed("block", "home"), block_bounds, ["hub"]
    )
    probe_rows = settle(
        probe_rows.filter(_passes_size_filter())
        .filter("block != home")
        .select(*assignments.columns)
    )
    local_rows = assignments.join(
        probe_rows.select("hub", "block").distinct(), ["hub", "block"]
    )
    return local_rows.withColumn("is_visitor", F.lit(False)).unionByName(
        probe_rows.withColumn("is_visitor", F.lit(True))
    )


def _search(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return enough edges `(a, b)` to connect all matching texts within each block."""
    texts = skew_join(placed, sets.select("node", "shingles"), ["node"])
    return texts.groupBy("hub", "block").applyInArrow(
        lambda block: _link_within_block(block, percent), "a bigint, b bigint"
    )


def _link_within_block(block: pa.Table, percent: int) -> pa.Table:
    """Query each text against the preceding local (non-probe) rows and return the resulting edges.

    The hub is sorted first because most texts match it.
    """
    block = block.append_column("is_spoke", pc.not_equal(block["node"], block["hub"]))
    block = block.sort_by(
        [(name, "ascending") for name in ("is_visitor", "is_spoke", "node")]
    )
    data, offsets = to_byte_buffer(block["shingles"].combine_chunks())
    index = InvertedIndex(data.view(np.uint64), offsets // 8)
    sizes = block["size"].to_numpy()
    max_match_sizes = block["max_partner"].to_numpy()
    components = block["component"].to_numpy().copy()
    n_local_rows = len(block) - pc.sum(block["is_visitor"]).as_py()

    def find_candidates(query_id: int) -> list[int]:
        preceding = slice(min(query_id, n_local_rows))
        size_mask = (sizes[preceding] <= max_match_sizes[query_id]) & (
            sizes[query_id] <= max_match_sizes[preceding]
        )
        return np.flatnonzero(
            size_mask & (components[preceding] != components[query_id])
        ).tolist()

    def next_candidate(set_id: int) -> int:
        return (
            candidates[pos]
            if (pos := bisect_left(candidates, set_id)) < len(candidates)
            else index.n_sets
        )

    def get_min_overlap(total_size: int) -> int:
        return -(-percent * int(total_size) // (100 + percent))

    edges = []
    for query_id in range(len(block)):
        if not (candidates := find_candidates(query_id)):
            continue
        for candidate_id, overlap in index.search(
            query_id,
            get_min_overlap(sizes[query_id] + sizes[candidates].min()),
            next_candidate,
        ):
            if overlap >= get_min_overlap(sizes[query_id] + sizes[candidate_id]):
                edges.append((query_id, candidate_id))
                components[components == components[query_id]] = components[
                    candidate_id
                ]
                candidates = find_candidates(query_id)
    a, b = block["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"a": a, "b": b})
