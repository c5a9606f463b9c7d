"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008) over a size-bounded block of sets."""

import heapq
import math
from bisect import bisect_left

import numpy as np

from spinledger.llm.batches import offsets_to_segment_ids, run_start_mask

# The paper's coefficient for the number of long lists, T / (mu * log M + 1).
_MU = 0.0085
_LISTS_PER_PROBE = 64


class InvertedIndex:
    """Maps each shingle to a posting list: the sorted IDs of the sets that contain it."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        order = np.argsort(shingles, kind="stable")
        is_first = run_start_mask(shingles[order])
        self._n_sets = len(offsets) - 1
        self._shingles = shingles[order][is_first]
        self._members = offsets_to_segment_ids(offsets)[order]
        # Flatten the posting lists into one sorted array so one binary search can probe many lists.
        self._entries = (np.cumsum(is_first) - 1) * self._n_sets + self._members

    def search(
        self, query: np.ndarray, threshold: int, start_id: int, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find sets in ``[start_id, end_id)`` with at least ``threshold`` shingles of ``query``.

        Returns the set IDs and their overlap counts. The short posting lists are merged to generate
        candidates that could still reach the threshold, and only those candidates are looked up in
        the long lists.
        """
        slots = np.minimum(
            np.searchsorted(self._shingles, query), len(self._shingles) - 1
        )
        base_keys = slots[self._shingles[slots] == query] * self._n_sets
        starts = np.searchsorted(self._entries, base_keys + start_id)
        ends = np.searchsorted(self._entries, base_keys + end_id)
        by_length = np.argsort(ends - starts)[np.count_nonzero(ends == starts) :]
        if len(by_length) < threshold:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        max_length = (ends - starts).max()
        n_long = min(threshold - 1, int(threshold / (_MU * math.log2(max_length) + 1)))
        short_lists, long_lists = np.split(by_length, [len(by_length) - n_long])
        bounds = zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        candidates = merge_skip(
            [self._members[a:b].tolist() for a, b in bounds], threshold - n_long
        )
        set_ids, counts = np.array(candidates, np.int64).reshape(-1, 2).T
        return self._probe(set_ids, counts, base_keys[long_lists], threshold)

    def _probe(
        self,
        set_ids: np.ndarray,
        counts: np.ndarray,
        base_keys: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add matches from the long lists, pruning candidates that cannot reach ``threshold``."""
        while len(base_keys) and len(set_ids):
            probe_keys = base_keys[:_LISTS_PER_PROBE, None] + set_ids
            base_keys = base_keys[_LISTS_PER_PROBE:]
            entries = self._entries.take(
                np.searchsorted(self._entries, probe_keys), mode="clip"
            )
            counts = counts + np.count_nonzero(entries == probe_keys, axis=0)
            is_viable = counts + len(base_keys) >= threshold
            set_ids = set_ids[is_viable]
            counts = counts[is_viable]
        return set_ids, counts


def merge_skip(posting_lists: list[list[int]], threshold: int) -> list[tuple[int, int]]:
    """Return ``(value, count)`` for values in at least ``threshold`` sorted, non-empty lists.

    A min-heap holds the head of each list. If the smallest head occurs in too few lists, no value
    below the ``threshold``-th smallest head can qualify either, so the preceding lists skip to it.
    """
    heap = [
        (values[0], list_index, 0) for list_index, values in enumerate(posting_lists)
    ]
    heapq.heapify(heap)
    matches = []
    while len(heap) >= threshold:
        min_value = heap[0][0]
        popped = []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            matches.append((min_value, len(popped)))
            target = min_value + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_index, position in popped:
            values = posting_lists[list_index]
            position = bisect_left(values, target, position)
            if position < len(values):
                heapq.heappush(heap, (values[position], list_index, position))
    return matches
