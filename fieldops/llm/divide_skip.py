"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008): find the sets in at least T of a query's posting lists."""

import bisect
import heapq
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np

from fieldops.llm.arrays import offsets_to_row_indices, run_offsets

# Probe-to-merge cost ratio measured in the paper. Determines how many posting lists are treated as long.
_MU = 0.0085


def merge_skip(
    postings: Sequence[int],
    spans: Sequence[tuple[int, int]],
    threshold: int,
    eligible_ids: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield (set id, count), in id order, for each eligible set in at least ``threshold`` sorted posting lists.

    ``spans`` holds each list's (start, end) offsets in ``postings``. A set can only reach the threshold if its
    id is at least the threshold-th smallest list head, so lists with smaller heads skip ahead to that id.
    """
    heap = [(postings[start], start, end) for start, end in spans]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        popped = [heapq.heappop(heap) for _ in range(threshold)]
        target_index = bisect.bisect_left(eligible_ids, popped[-1][0])
        if target_index == len(eligible_ids):
            return
        target = eligible_ids[target_index]
        if popped[0][0] == target:
            while heap and heap[0][0] == target:
                popped.append(heapq.heappop(heap))
            yield target, len(popped)
            if target_index + 1 == len(eligible_ids):
                return
            target = eligible_ids[target_index + 1]
        for _, position, end in popped:
            position = bisect.bisect_left(postings, target, position, end)
            if position < end:
                heapq.heappush(heap, (postings[position], position, end))


class InvertedIndex:
    """Maps each element to its posting list: the sorted ids of the sets that contain it."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        order = np.argsort(elements, kind="stable")
        self._sets = len(offsets) - 1
        self._set_offsets = offsets
        self._postings = offsets_to_row_indices(offsets)[order]
        self._list_offsets = run_offsets(elements[order])
        list_ids = offsets_to_row_indices(self._list_offsets)
        # Encode (list id, set id) pairs in one sorted array, so a single binary search can probe many lists.
        self._codes = list_ids * self._sets + self._postings
        self._lists_of_sets = np.empty_like(list_ids)
        self._lists_of_sets[order] = list_ids

    def search(
        self, query_id: int, eligible_ids: np.ndarray, min_overlaps: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for each eligible set whose overlap with the query meets its ``min_overlaps`` entry.

        The longest posting lists are excluded from the heap merge. A match must still occur often enough in the
        short lists, so merging those generates the candidates, and the long lists are only probed for them.
        """
        if len(eligible_ids) == 0:
            return
        list_ids = self._lists_of_sets[
            self._set_offsets[query_id] : self._set_offsets[query_id + 1]
        ]
        lengths = self._list_offsets[list_ids + 1] - self._list_offsets[list_ids]
        list_ids = list_ids[
            np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths > 1)]
        ]
        threshold = int(min_overlaps[eligible_ids].min())
        num_long = min(
            threshold - 1, int(threshold / (_MU * math.log2(lengths.max()) + 1))
        )
        long_base_codes = np.sort(list_ids[:num_long])[:, None] * self._sets
        short_list_ids = list_ids[num_long:]
        spans = list(
            zip(
                self._list_offsets[short_list_ids].tolist(),
                self._list_offsets[short_list_ids + 1].tolist(),
                strict=True,
            )
        )
        candidates = merge_skip(
            self._postings.data, spans, threshold - num_long, eligible_ids.data
        )

        # The caller may want only the first result, so candidates are probed in growing batches.
        batch_size = 1
        while batch := list(itertools.islice(candidates, batch_size)):
            set_ids, overlaps = np.array(batch).T
            codes = long_base_codes + set_ids
            overlaps += (
                self._codes.take(np.searchsorted(self._codes, codes), mode="clip")
                == codes
            ).sum(axis=0)
            is_match = overlaps >= min_overlaps[set_ids]
            yield from zip(
                set_ids[is_match].tolist(), overlaps[is_match].tolist(), strict=True
            )
            batch_size = min(4 * batch_size, 64)
