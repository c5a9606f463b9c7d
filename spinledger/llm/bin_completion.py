"""Bin packing by bin completion (Korf, 2003) for one bounded group of items.

The search fills one bin at a time. It takes the largest remaining item and branches over the
undominated completions of its bin. Best fit decreasing supplies the incumbent, and a branch is
pruned as soon as it wastes more space than a packing with one bin fewer allows.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

BinContents = tuple[int, ...]

_BINS_PER_SET = 64


def pack_bins(
    lengths: Sequence[int], capacity: int, max_steps: float = math.inf
) -> list[list[int]]:
    """Return the indices of ``lengths`` per bin, fullest bin first. Lengths are 1 to ``capacity``.

    The packing is optimal if the search finishes within ``max_steps``. Otherwise the best packing
    found, which never has more bins than best fit decreasing, is split into small groups of
    similarly full bins. The search is much more effective on these, and repacks them with a second
    budget of ``max_steps`` in total.
    """
    best = _improve_packing(best_fit_decreasing(lengths, capacity), capacity, max_steps)
    if len(best) > max(lower_bound(lengths, capacity), _BINS_PER_SET):
        best.sort(key=sum)
        groups = [
            best[i : i + _BINS_PER_SET] for i in range(0, len(best), _BINS_PER_SET)
        ]
        best = [
            contents
            for bins in groups
            for contents in _improve_packing(bins, capacity, max_steps / len(groups))
        ]

    indices_by_length = defaultdict(list)
    for index in reversed(range(len(lengths))):
        indices_by_length[lengths[index]].append(index)
    fullest_first = sorted(best, key=sum, reverse=True)
    return [
        [indices_by_length[length].pop() for length in contents]
        for contents in fullest_first
    ]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[BinContents]:
    """Place each item, longest first, into the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return [tuple(contents) for contents in bins]


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total length plus unavoidable waste."""
    sorted_lengths = sorted(lengths)
    left, right = 0, len(sorted_lengths) - 1
    waste = surplus = 0
    while left <= right:
        free_space = capacity - sorted_lengths[right]
        right -= 1
        while left <= right and sorted_lengths[left] <= free_space:
            surplus += sorted_lengths[left]
            left += 1
        waste += max(free_space - surplus, 0)
        surplus = max(surplus - free_space, 0)
    return -(-(sum(sorted_lengths) + waste) // capacity)


def _improve_packing(
    best: list[BinContents], capacity: int, max_steps: float
) -> list[BinContents]:
    lengths = list(chain.from_iterable(best))
    min_bins = lower_bound(lengths, capacity)
    search = _BinCompletionSearch(capacity, max_steps)
    while len(best) > min_bins and (improved := search.improve(lengths, len(best))):
        best = improved
    return best


class _BinCompletionSearch:
    """Depth-first search over the remaining items, counted by length to skip duplicate branches."""

    def __init__(self, capacity: int, max_steps: float):
        self._capacity = capacity
        self._steps_left = max_steps
        self._counts: Counter[int] = Counter()
        self._lengths: list[int] = []

    def improve(self, lengths: Sequence[int], n_bins: int) -> list[BinContents] | None:
        """Return a packing into fewer than ``n_bins``, or None if none is found within budget."""
        self._counts = Counter(lengths)
        self._lengths = sorted(self._counts)
        slack = (n_bins - 1) * self._capacity - sum(lengths)
        filled_bins: list[BinContents] = []
        branches = [self._completions(slack, n_bins)]
        while branches and self._steps_left > 0:
            contents = next(branches[-1], None)
            if contents is not None:
                self._take(contents)
                filled_bins.append(contents)
                slack -= self._capacity - sum(contents)
                if not self._lengths:
                    return filled_bins
                branches.append(self._completions(slack, n_bins - len(filled_bins)))
                continue
            branches.pop()
            if filled_bins:
                slack += self._capacity - sum(filled_bins[-1])
                self._put_back(filled_bins.pop())
        # The bins filled so far waste little, so best fit on the rest may still beat the incumbent.
        packing = filled_bins + best_fit_decreasing(
            list(self._counts.elements()), self._capacity
        )
        return packing if len(packing) < n_bins else None

    def _completions(self, slack: int, n_bins: int) -> Iterator[BinContents]:
        """Yield undominated bins that contain the longest item and waste at most ``slack``.

        Bins wasting well under the average slack per bin come first, which saves short items for
        later bins.
        """
        longest = self._lengths[-1]
        free_space = self._capacity - longest
        min_waste, max_waste = 0, slack // (2 * n_bins)
        while min_waste <= min(slack, free_space):
            for contents in self._fillings(longest, min_waste, min(max_waste, slack)):
                if not self._is_dominated(contents):
                    yield contents
            min_waste = max_waste + 1
            max_waste = 2 * max_waste + 1

    def _fillings(
        self, longest: int, min_waste: int, max_waste: int
    ) -> Iterator[BinContents]:
        """Yield bins containing ``longest`` whose waste is within bounds, longer items first."""
        contents = [longest]
        free_space = self._capacity - longest
        max_length = min(longest, free_space)
        shortest = self._lengths[0]
        if min_waste <= free_space <= max_waste:
            yield (longest,)
        while self._steps_left > 0:
            self._steps_left -= 1
            length = self._longest_free(
                min(max_length, free_space - min_waste), contents
            )
            if free_space - length > max_waste:
                # An item that does not complete the bin must leave space for another.
                length = self._longest_free(
                    min(length, free_space - min_waste - shortest), contents
                )
            if length:
                contents.append(length)
                free_space = free_space - length
                max_length = length
                if free_space <= max_waste:
                    yield tuple(contents)
            elif len(contents) > 1:
                free_space = free_space + contents[-1]
                max_length = contents.pop() - 1
            else:
                return

    def _is_dominated(self, contents: BinContents) -> bool:
        """Return whether an unpacked item can be added or swapped in to dominate this bin.

        A swap must fit, and replace one shorter item or several whose total length is no greater.
        """
        waste = self._capacity - sum(contents)
        single_sums, multi_sums = {0}, set()
        for length in contents[1:]:
            multi_sums |= {
                total + length for total in single_sums | multi_sums if total
            }
            single_sums.add(length)
        self._steps_left -= len(multi_sums)
        return any(
            self._longest_free(total + waste, contents) > total for total in single_sums
        ) or any(
            self._longest_free(total + waste, contents) >= total for total in multi_sums
        )

    def _longest_free(self, max_length: int, contents: Sequence[int]) -> int:
        """Return the longest unpacked length up to ``max_length``, excluding ``contents``, or 0."""
        for i in reversed(range(bisect_right(self._lengths, max_length))):
            length = self._lengths[i]
            if self._counts[length] > contents.count(length):
                return length
        return 0

    def _take(self, contents: BinContents) -> None:
        for length in contents:
            self._counts[length] -= 1
            if not self._counts[length]:
                del self._lengths[bisect_left(self._lengths, length)]

    def _put_back(self, contents: BinContents) -> None:
        for length in contents:
            if not self._counts[length]:
                insort(self._lengths, length)
            self._counts[length] += 1
