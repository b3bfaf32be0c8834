"""Compute connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.operators.keyed import least_per_key, skew_join
from callaudit.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with its `component`, identified by a representative node.

    Each iteration assigns the nodes new pseudo-random ranks. Every batch of edges proposes, for each
    of its nodes, the lowest-ranked node reachable within that batch, and each node merges into its
    lowest-ranked proposal. This shrinks both chains and hubs by at least a constant factor, so the
    number of iterations is logarithmic. No task holds more than one batch in memory.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings = []
    edges = checkpoint(edges.select("a", "b").distinct())
    for iteration in count():
        ranked = edges.select(
            "a",
            "b",
            *[F.xxhash64(endpoint, F.lit(iteration)) for endpoint in ("a", "b")],
        )
        proposals = ranked.mapInArrow(
            _propose_merges, f"node {node_type}, rank bigint, component {node_type}"
        )
        mappings.append(
            checkpoint(least_per_key(proposals, ["node"], ["rank"]).drop("rank"))
        )
        edges = checkpoint(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = skew_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints using `mapping`, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = skew_join(edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint])
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return edges.filter("new_a != new_b").select(*endpoints).distinct()


def _propose_merges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns[:2]).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = pa.concat_arrays(batch.columns[2:])
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        ranks = ranks[rank_order]
        a, b = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)

        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "rank": ranks[root], "component": nodes.take(root)}
        )
