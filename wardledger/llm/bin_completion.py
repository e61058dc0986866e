"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", AAAI 2002).

The search fills one bin at a time, starting with the longest remaining item. It branches over the undominated
completions, least waste first, and prunes a branch once it has wasted too much to beat the incumbent. Best-fit
decreasing provides the initial incumbent and completes partial packings during the search, so stopping early never
gives a worse packing than that heuristic. Items of equal length are interchangeable, and sets of lengths or sums
are stored as integer bitsets.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np

Bin = tuple[int, ...]

# A step-limited search rarely backtracks further than this, so alternatives for earlier bins are discarded.
MAX_BACKTRACK_DEPTH = 256


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        free_space, bin_items = capacity, ()
        if feasible_mask := free_space_mask >> length:
            free_space = length + (feasible_mask & -feasible_mask).bit_length() - 1
            bin_items = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        bins_by_free_space[free_space - length].append((*bin_items, length))
        free_space_mask |= 1 << (free_space - length)
    return [bin_items for bins in bins_by_free_space.values() for bin_items in bins]


def bin_count_lower_bound(lengths: list[int], capacity: int) -> int:
    """Compute the Martello-Toth bound: items longer than `capacity - k` can't share a bin with items of length >= k."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    shared_bins = -((cum_volume[k - 1] - cum_volume[capacity - k]) // capacity)
    num_large_items = len(lengths) - cum_counts[capacity // 2]
    return int(
        np.max(
            len(lengths) - cum_counts[capacity - k] + shared_bins,
            initial=num_large_items,
        )
    )


class BinCompletion:
    """Branch-and-bound search for the fewest bins of size `capacity` that hold `lengths`.

    The result is optimal if it meets the lower bound, or if it has at most MAX_BACKTRACK_DEPTH bins and the
    search did not exhaust `max_steps`.
    """

    def __init__(self, lengths: list[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._steps_left = max_steps
        self._volume = sum(lengths)
        self._bound = bin_count_lower_bound(lengths, capacity)
        self._incumbent = best_fit_decreasing(lengths, capacity)
        self._stock = Counter()
        self._in_stock = 0
        self._volume_left = 0
        self._restock(lengths, +1)
        self._bins: list[Bin] = []

    def solve(self) -> list[Bin]:
        """Return the best packing found, as the item lengths in each bin."""
        stack = deque([(0, self._fillings())], MAX_BACKTRACK_DEPTH)
        best_fit_threshold = self._volume // 2
        while stack and len(self._incumbent) > self._bound and self._steps_left > 0:
            depth, candidates = stack[-1]
            while len(self._bins) > depth:
                self._restock(self._bins.pop(), +1)
            if (bin_items := next(candidates, None)) is None:
                stack.pop()
                continue
            self._bins.append(bin_items)
            self._restock(bin_items, -1)
            if self._volume_left <= best_fit_threshold:
                packing = self._bins + best_fit_decreasing(
                    self._stock.elements(), self._capacity
                )
                self._incumbent, best_fit_threshold = (
                    min(self._incumbent, packing, key=len),
                    self._volume_left // 2,
                )
            if self._volume_left:
                stack.append((depth + 1, self._fillings()))
        return self._incumbent

    def _restock(self, lengths: Iterable[int], delta: int) -> None:
        for length in lengths:
            self._stock[length] += delta
            self._volume_left += delta * length
            self._in_stock |= 1 << length
            if not self._stock[length]:
                del self._stock[length]
                self._in_stock ^= 1 << length

    def _waste_allowed(self) -> int:
        """Return the remaining waste budget for a packing with one fewer bin than the incumbent."""
        return (
            len(self._incumbent) - 1 - len(self._bins)
        ) * self._capacity - self._volume_left

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated bins containing the longest remaining item. `_stock` must be restored before resuming."""
        self._steps_left -= 1
        longest = self._in_stock.bit_length() - 1
        free_space = self._capacity - longest
        if self._stock[free_space] > (free_space == longest):
            yield longest, free_space
            return
        # Pack frequent and long items first to keep a variety of short items for the last bins.
        available = [
            (length, count - (length == longest))
            for length, count in self._stock.items()
            if length <= free_space
        ]
        available.sort(key=lambda entry: entry[1] * entry[0] ** 2, reverse=True)
        subset_sums = _reachable_sums(available, free_space)
        for waste in range(free_space + 1):
            if waste > self._waste_allowed():
                return
            for bin_items in self._completions(
                (longest,), free_space - waste, available, subset_sums, 0
            ):
                if not self._is_dominated(bin_items, waste):
                    yield bin_items

    def _completions(
        self,
        partial_bin: Bin,
        target: int,
        available: list[tuple[int, int]],
        subset_sums: list[int],
        start: int,
    ) -> Iterator[Bin]:
        """Yield completions adding exactly `target` from `available[start:]`. A single exact fit dominates several items."""
        self._steps_left -= 1
        if not target:
            yield partial_bin
        elif self._stock[target] > partial_bin.count(target):
            if all(length != target for length, _ in available[:start]):
                yield *partial_bin, target
        else:
            for i in range(start, len(available)):
                if self._steps_left <= 0 or not subset_sums[i] >> target & 1:
                    return
                length, count = available[i]
                for copies in range(min(count, target // length), 0, -1):
                    if (
                        subset_sums[i + 1] >> (remainder := target - copies * length)
                        & 1
                    ):
                        yield from self._completions(
                            partial_bin + (length,) * copies,
                            remainder,
                            available,
                            subset_sums,
                            i + 1,
                        )

    def _is_dominated(self, bin_items: Bin, waste: int) -> bool:
        """Check if an unpacked item could be added, replace a shorter item, or replace several of no greater total length."""
        exhausted_lengths = {
            length
            for length in bin_items
            if bin_items.count(length) == self._stock[length]
        }
        unpacked_mask = self._in_stock - sum(
            1 << length for length in exhausted_lengths
        )
        single_item_sums = multi_item_sums = 0
        for length in bin_items[1:]:
            multi_item_sums |= (single_item_sums | multi_item_sums) << length
            single_item_sums |= 1 << length
        all_sums = 1 | single_item_sums | multi_item_sums
        return bool(multi_item_sums & unpacked_mask) or any(
            all_sums << gain & unpacked_mask for gain in range(1, waste + 1)
        )


def _reachable_sums(available: list[tuple[int, int]], max_sum: int) -> list[int]:
    """Return a bitset of the reachable subset sums up to `max_sum` for each suffix of `available`."""
    reachable = 1
    range_mask = (2 << max_sum) - 1
    subset_sums = [1]
    for length, count in reversed(available):
        for _ in range(min(count, max_sum // length)):
            reachable |= reachable << length & range_mask
        subset_sums.append(reachable)
    return subset_sums[::-1]
