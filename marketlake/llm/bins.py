"""Bin packing for a single pool of items: best-fit decreasing, then local search on the sum of squared fills.

The sum of squares increases whenever a bin is filled at the expense of an emptier one. Swaps that increase
it therefore concentrate the free space in fewer and fewer bins, until some are empty.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import chain, combinations, groupby, islice

import numpy as np

# (items received, items returned) per swap: a plain move, one-for-one, and two-for-one in both directions.
SWAP_SIZES = ((1, 0), (1, 1), (1, 2), (2, 1))


def merge_bins_best_fit(
    bins: Sequence[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Merge bins using best-fit decreasing: place each, fullest first, where it leaves the least free space."""
    merged_bins, free_space_by_bin = [], []
    for fill, items in sorted(
        ((sum(lengths[item] for item in items), items) for items in bins), reverse=True
    ):
        position = bisect_left(free_space_by_bin, (fill,))
        if position == len(free_space_by_bin):
            free_space_by_bin.append((capacity, len(merged_bins)))
            merged_bins.append([])
        free_space, bin_idx = free_space_by_bin.pop(position)
        merged_bins[bin_idx] += items
        insort(free_space_by_bin, (free_space - fill, bin_idx))
    return merged_bins


class _Bin:
    """A bin of `items`. `offers[n]` maps each possible total length of n items to one subset with that total."""

    def __init__(self, items: list[int], lengths: Sequence[int]) -> None:
        self._length_of = lengths.__getitem__
        self.items = items
        self.trade((), ())

    def trade(self, added: tuple[int, ...], removed: tuple[int, ...]) -> None:
        self.items = sorted(
            [*added, *(item for item in self.items if item not in removed)],
            key=self._length_of,
        )
        self.fill = sum(map(self._length_of, self.items))
        # Items of equal length are interchangeable, so two candidates per length are enough.
        candidates = [
            item
            for _, group in groupby(self.items, self._length_of)
            for item in islice(group, 2)
        ]
        self.offers = [
            {
                sum(map(self._length_of, subset)): subset
                for subset in combinations(candidates, size)
            }
            for size in range(3)
        ]


class _SwapPass:
    """One local search pass over underfull bins.

    Swap candidates are indexed once up front, so a modified bin cannot be a donor again in the same pass.
    """

    def __init__(self, bins: list[_Bin], capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        self._fills = np.array([bin_.fill for bin_ in bins])
        self._listed = {
            size: (
                np.fromiter(
                    chain.from_iterable(bin_.offers[size] for bin_ in bins), np.int64
                ),
                np.repeat(
                    np.arange(len(bins)), [len(bin_.offers[size]) for bin_ in bins]
                ),
            )
            for size in (1, 2)
        }

    def _best_exchange(
        self, bin_idx: int
    ) -> tuple[int, tuple[int, ...], tuple[int, ...]] | None:
        """Find the swap that most increases the sum of squared fills.

        Returns (donor index, items received, items returned), or None if no swap is an improvement.
        """
        receiver = self._bins[bin_idx]
        best_swap = None
        best_gain = 0
        for num_in, num_out in SWAP_SIZES:
            in_lengths, donor_indices = self._listed[num_in]
            # For each incoming subset, the best outgoing subset is the shortest one that frees enough space.
            out_candidates = np.array(
                [*sorted(receiver.offers[num_out]), self._capacity]
            )
            out_lengths = out_candidates[
                np.searchsorted(
                    out_candidates, in_lengths - (self._capacity - receiver.fill)
                )
            ]
            fill_deltas = np.maximum(in_lengths - out_lengths, 0) * (
                donor_indices != bin_idx
            )
            gains = fill_deltas * (
                receiver.fill + fill_deltas - self._fills[donor_indices]
            )
            if gains.max(initial=0) > best_gain:
                best_idx = gains.argmax()
                best_gain = gains[best_idx]
                donor_idx = donor_indices[best_idx]
                best_swap = (
                    donor_idx,
                    self._bins[donor_idx].offers[num_in][in_lengths[best_idx]],
                    receiver.offers[num_out][out_lengths[best_idx]],
                )
        return best_swap

    def run(self) -> bool:
        """Greedily apply improving swaps to each bin, fullest first. Return whether any swap was made."""
        changed = False
        for bin_idx in np.argsort(-self._fills, kind="stable"):
            while 0 < self._bins[bin_idx].fill < self._capacity and (
                swap := self._best_exchange(bin_idx)
            ):
                donor_idx, items_in, items_out = swap
                self._bins[bin_idx].trade(items_in, items_out)
                self._bins[donor_idx].trade(items_out, items_in)
                self._fills[[bin_idx, donor_idx]], changed = self._capacity, True
        return changed


def search(
    bins: Sequence[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Apply swaps from `SWAP_SIZES` until none increases the sum of squared fills.

    Returns the non-empty bins in ascending order of fill.
    """
    full_bins, underfull_bins = [], []
    for items in bins:
        (
            full_bins
            if sum(lengths[item] for item in items) == capacity
            else underfull_bins
        ).append(items)
    active_bins = [_Bin(items, lengths) for items in underfull_bins]
    while len(active_bins) > 1 and _SwapPass(active_bins, capacity).run():
        full_bins += [bin_.items for bin_ in active_bins if bin_.fill == capacity]
        active_bins = [bin_ for bin_ in active_bins if 0 < bin_.fill < capacity]
    return [
        bin_.items for bin_ in sorted(active_bins, key=lambda bin_: bin_.fill)
    ] + full_bins
