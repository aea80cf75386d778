"""T-occurrence search over the posting lists of one block of sets.

DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches", 2008) finds the sets that occur in at least T of a query's posting lists. It excludes the
L longest lists, heap-merges the rest to find candidates that occur in at least T - L of them, and
probes the long lists for only those candidates using binary search.

Near-duplicates share most of their elements, which produces identical posting lists. These are
stored once and weighted by the number of query elements that map to them. In a full block of
near-duplicates even the shortest lists contain almost every set, so merging would prune nothing
and all lists are treated as long. Each set's overlap with the majority elements (those present in
most sets) is precomputed, so only lists where the query differs from the majority are probed.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from pairday.llm.batches import mix_hashes

# Coefficient from the paper: the cost of a binary search step relative to a merge step.
_PROBE_COST = 0.0085
_MAX_MERGED_IDS = 1000


def merge_skip(
    posting_lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    threshold: int,
    first: int = 0,
) -> Iterator[tuple[int, int]]:
    """Merge sorted lists, yielding (id, total weight) for ids >= ``first`` that meet ``threshold``."""
    heap = []
    to_advance = range(len(posting_lists))
    target = first
    while True:
        for list_id in to_advance:
            ids = posting_lists[list_id]
            if (index := bisect_left(ids, target)) < len(ids):
                heapq.heappush(heap, (ids[index], list_id))
        if not heap:
            return
        min_id, to_advance, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == min_id or weight + weights[heap[0][1]] < threshold
        ):
            to_advance.append(heapq.heappop(heap)[1])
            weight += weights[to_advance[-1]]
        if weight >= threshold:
            yield min_id, weight
            target = min_id + 1
        elif heap:
            # The popped lists cannot reach ``threshold`` alone, so skip to the heap's smallest id.
            target = heap[0][0]
        else:
            return


class InvertedIndex:
    """Map each element to the sorted indices of the sets containing it. Sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        set_ids = np.repeat(
            np.arange(len(sets)), [len(element_set) for element_set in sets]
        )[order]
        self._elements, starts, lengths = np.unique(
            elements[order], return_index=True, return_counts=True
        )
        signatures = np.add.reduceat(mix_hashes((set_ids + 1).view(np.uint64)), starts)
        _, unique_indices, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        posting_lists = [
            set_ids[starts[i] : starts[i] + lengths[i]] for i in unique_indices
        ]
        self._size = len(sets)
        self._lengths = lengths[unique_indices]
        self._lists = [ids.tolist() for ids in posting_lists]
        # Concatenate the posting lists into one sorted array so that probes can be vectorized.
        offsets = np.repeat(np.arange(len(posting_lists)) * self._size, self._lengths)
        self._postings = offsets + np.concatenate(posting_lists)
        is_common = 2 * lengths > self._size
        self._majority = np.bincount(
            self._list_of[is_common], minlength=len(posting_lists)
        )
        self._in_majority = np.bincount(
            set_ids[is_common.repeat(lengths)], minlength=self._size
        )

    def search(self, query: np.ndarray, min_overlaps: np.ndarray) -> np.ndarray:
        """Return the indices of sets whose overlap with ``query`` meets their ``min_overlaps`` entry.

        Each minimum must be at least 1. A minimum greater than the query size excludes that set.
        """
        indices = _find_indices(self._elements, query)
        list_ids, weights = np.unique(
            self._list_of[indices[indices >= 0]], return_counts=True
        )
        is_feasible = min_overlaps <= weights.sum()
        if not is_feasible.any():
            return np.empty(0, np.int64)
        threshold = int(min_overlaps[is_feasible].min())

        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[longest_first]
        max_long_weight = threshold / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        num_long = np.searchsorted(
            weights.cumsum(), min(max_long_weight, threshold - 1), "right"
        )

        if self._lengths[list_ids[num_long:]].sum() > max(_MAX_MERGED_IDS, self._size):
            weight_deltas = -self._majority
            weight_deltas[list_ids] += weights
            probe_list_ids = np.flatnonzero(weight_deltas)
            weights = weight_deltas[weight_deltas != 0]
            candidates = np.flatnonzero(is_feasible)
            overlaps = self._in_majority[is_feasible]
        else:
            merged = merge_skip(
                [self._lists[list_id] for list_id in list_ids[num_long:]],
                weights[num_long:].tolist(),
                threshold - int(weights[:num_long].sum()),
                first=int(is_feasible.argmax()),
            )
            candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T
            probe_list_ids = list_ids[:num_long]
            weights = weights[:num_long]
        probes = probe_list_ids[:, None] * self._size + candidates
        overlaps = overlaps + weights @ (_find_indices(self._postings, probes) >= 0)
        return candidates[overlaps >= min_overlaps[candidates]]


def _find_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is absent."""
    indices = np.searchsorted(sorted_values, targets, "right") - 1
    return np.where(sorted_values[indices] == targets, indices, -1)
