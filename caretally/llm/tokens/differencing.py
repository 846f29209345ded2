"""Multiway number partitioning using the largest differencing method (Karmarkar and Karp, 1982)."""

import math
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

Bin = tuple[int, list[int]]

# Maximum unused fraction of a nearly full bin, and the fraction by which the bin count grows after an overflow.
_SPARE_FRACTION = 0.04
_GROWTH_RATE = 0.001


def balance_bins(lengths: Mapping[int, int], num_bins: int) -> list[Bin]:
    """Distribute items, given as an item-to-length mapping, across ``num_bins`` bins of near-equal load.

    Each item starts as its own partial partition. The two partitions with the largest gap between maximum and
    minimum load are merged, pairing the fullest bins of one with the emptiest of the other, until one remains. A
    partition is a heap of only its non-empty bins, so the cost of a merge scales with the smaller partition.
    """
    partitions = [
        (-length, item, length, [(length, [item])]) for item, length in lengths.items()
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, bins), (_, _, other_max_load, other_bins) = heappop(
            partitions
        ), heappop(partitions)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        other_bins.sort(reverse=True)
        num_empty = num_bins - len(bins)
        merged_bins = other_bins[:num_empty]
        for load, items in other_bins[num_empty:]:
            lightest_load, lightest_items = heappop(bins)
            merged_bins.append((lightest_load + load, lightest_items + items))
        for merged_bin in merged_bins:
            heappush(bins, merged_bin)
        max_load = max(max_load, other_max_load, max(merged_bins)[0])
        min_load = bins[0][0] if len(bins) == num_bins else 0
        heappush(partitions, (min_load - max_load, tiebreaker, max_load, bins))
    return partitions[0][3] if partitions else []


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into a small number of bins of size ``capacity`` and return the item indices in each bin.

    No item may exceed ``capacity``. The bin count starts at the lower bound for the total length and grows while
    any bin overflows. Nearly full bins are finalized early so that one overflow does not leave the rest underfilled.
    """
    remaining = dict(enumerate(lengths))
    bins = []
    num_bins = 0
    min_accepted_load = capacity * (1 - _SPARE_FRACTION)
    while remaining:
        num_bins = max(num_bins, math.ceil(sum(remaining.values()) / capacity))
        balanced_bins = balance_bins(remaining, num_bins)
        has_overflow = max(balanced_bins)[0] > capacity
        accepted_bins = [
            items
            for load, items in balanced_bins
            if not has_overflow or min_accepted_load <= load <= capacity
        ]
        for item in chain.from_iterable(accepted_bins):
            del remaining[item]
        bins += accepted_bins
        num_bins += math.ceil(num_bins * _GROWTH_RATE) - len(accepted_bins)
    return bins
