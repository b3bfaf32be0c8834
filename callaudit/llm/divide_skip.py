"""DivideSkip T-occurrence search over the posting lists of one block of sets (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np

from callaudit.llm.arrays import find_sorted, sizes_to_offsets, offsets_to_row_indices

# Cost of probing a posting list relative to merging it, taken from the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Map each element to a posting list: the sorted ids of the sets that contain it."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        _, self._lists_of_sets, lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._offsets = offsets
        self._bounds = sizes_to_offsets(lengths)
        self.n_sets = len(offsets) - 1
        self._entries = np.sort(
            self._lists_of_sets * self.n_sets + offsets_to_row_indices(offsets)
        )
        self._postings = memoryview(self._entries % self.n_sets)

    def search(
        self, query_id: int, min_overlap: int, next_candidate: Callable[[int], int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for each candidate sharing at least `min_overlap` elements with set `query_id`.

        The longest posting lists are excluded from the merge. Fewer than `min_overlap` are excluded,
        so every match must also appear in the short lists. The short lists are merged, and only
        their matches are looked up in the long lists.

        `next_candidate(n)` returns the smallest candidate id >= `n`, or `n_sets` if there is none.
        The candidates may change between results.
        """
        list_ids = self._lists_of_sets[
            self._offsets[query_id] : self._offsets[query_id + 1]
        ]
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max(initial=1)) + 1)),
        )
        longest_first = list_ids[np.argsort(-lengths)]
        long_list_keys = longest_first[:n_long] * self.n_sets
        short_list_ids = longest_first[n_long:]
        for candidate, count in self._merge_skip(
            short_list_ids, min_overlap - n_long, next_candidate
        ):
            count += np.count_nonzero(
                find_sorted(self._entries, long_list_keys + candidate)[0]
            )
            if count >= min_overlap:
                yield candidate, count

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, next_candidate: Callable[[int], int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, count) for each candidate that appears in at least `min_count` posting lists.

        Cursors skip over sets that cannot reach the threshold.
        """
        postings = self._postings
        cursors = zip(
            self._bounds[list_ids].tolist(), self._bounds[list_ids + 1].tolist()
        )
        heap = [(postings[pos], pos, end) for pos, end in cursors]
        heapq.heapify(heap)
        while len(heap) >= min_count:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= min_count:
                if next_candidate(min_id) == min_id:
                    yield min_id, len(popped)
                target_id = next_candidate(min_id + 1)
            else:
                popped += [
                    heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))
                ]
                target_id = next_candidate(heap[0][0])
            if target_id == self.n_sets:
                return
            for _, pos, end in popped:
                if (pos := bisect_left(postings, target_id, pos, end)) < end:
                    heapq.heappush(heap, (postings[pos], pos, end))
