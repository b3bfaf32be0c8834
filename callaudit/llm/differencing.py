"""Bin-pack sequences into windows with the multiway largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Sequence
from operator import itemgetter

# (total length, item indices)
Window = tuple[int, tuple[int, ...]]

_total = itemgetter(0)


def partition_balanced(items: Sequence[Window], n_windows: int) -> list[Window]:
    """Partition the items into at most `n_windows` balanced windows, sorted by ascending total length.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged
    repeatedly, pairing the largest windows of one with the smallest of the other so that their
    imbalances cancel out. A partition stores only its non-empty windows.
    """
    heap = [(-_total(item), index, [item]) for index, item in enumerate(items)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        smaller, larger = sorted((first, second), key=len)
        n_pairs = max(0, len(smaller) + len(larger) - n_windows)
        merged = [
            (a + b, a_items + b_items)
            for (a, a_items), (b, b_items) in zip(
                smaller[:n_pairs], reversed(larger[:n_pairs])
            )
        ]
        del larger[:n_pairs]
        for window in merged + smaller[n_pairs:]:
            insort(larger, window, key=_total)
        min_total = _total(larger[0]) if len(larger) == n_windows else 0
        heapq.heappush(heap, (min_total - _total(larger[-1]), index, larger))
    return heap[0][2] if heap else []


def pack(lengths: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Pack the items into windows of at most `capacity` and return each window's item indices.

    The window count starts at its lower bound. If any window overflows, packing is retried with
    enough extra windows to hold the overflow, increasing the count by at least 0.5%.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError("an item is longer than a window")
    items = [(length, (index,)) for index, length in enumerate(lengths)]
    n_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = partition_balanced(items, n_windows)
        overflow = sum(total - capacity for total, _ in windows if total > capacity)
        if not overflow:
            return [item_indices for _, item_indices in windows]
        n_windows += max(math.ceil(overflow / capacity), n_windows // 200)
