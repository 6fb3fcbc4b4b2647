"""Best-fit decreasing bin packing over a length histogram, with a segment tree over the bins' remaining capacities."""

from collections.abc import Iterator
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns ``per_bin`` items of one length to each of a range of equally filled bins, starting at ``first_rank``."""

    length: int
    first_rank: int
    first_bin: int
    bins: int
    per_bin: int
    filled: int


class _OpenBins:
    """Ranges of bin numbers indexed by remaining capacity. Each tree node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._ranges[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Remove and return a range of bins with the least free space that still fits ``length``."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._ranges[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_best_fit(histogram: dict[int, int], capacity: int) -> Iterator[Placement]:
    """Assign the items in a length histogram, longest first, each to the fullest bin that can hold it.

    A bin that receives an item remains the best fit until no more of that length fit, so whole ranges of bins
    are filled in one step. Each length adds at most three ranges, and a step at least halves the free space
    of the range it fills. The plan thus has O(capacity log capacity) steps for any number of items.
    """
    open_bins, num_bins = _OpenBins(capacity), 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            best_fit = open_bins.take_tightest(length)
            if best_fit is None:
                best_fit = capacity, range(
                    num_bins, num_bins + max(remaining // (capacity // length), 1)
                )
                num_bins = best_fit[1].stop
            free_space, bins = best_fit
            per_bin = min(free_space // length, remaining)
            bins_used = min(len(bins), remaining // per_bin)
            yield Placement(
                length,
                count - remaining,
                bins.start,
                bins_used,
                per_bin,
                capacity - free_space,
            )
            open_bins.put(free_space, bins[bins_used:])
            open_bins.put(free_space - per_bin * length, bins[:bins_used])
            remaining -= bins_used * per_bin
