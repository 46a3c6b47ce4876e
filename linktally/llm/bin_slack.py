"""Bin packing by minimum bin slack (Gupta and Ho 1999), using an integer bitset to track subset sums."""

from bisect import bisect_right
from collections import Counter

import numpy as np


class LengthInventory:
    """Counts of the remaining unpacked items by length."""

    def __init__(self, lengths: list[int]) -> None:
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)

    def fullest(self, capacity: int) -> Counter:
        """Return the combination of lengths with the least slack, preferring one with the longest item on ties."""
        longest = self.lengths[-1]
        with_longest = [longest, *self._best_subset(capacity - longest, taken=longest)]
        if sum(with_longest) == capacity:
            return Counter(with_longest)
        return Counter(max(with_longest, self._best_subset(capacity), key=sum))

    def remove(self, length: int, count: int) -> None:
        """Remove `count` items of the given length."""
        self.counts[length] -= count
        if not self.counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]

    def _best_subset(self, capacity: int, taken: int | None = None) -> list[int]:
        """Return the subset with the largest sum within `capacity`, excluding one item of length `taken` if given.

        Tries the longest items first and stops at an exact fit, saving short items to fill gaps in later bins.
        """
        reachable = 1
        capacity_mask = (2 << capacity) - 1
        steps = []
        for length in reversed(self.lengths[: bisect_right(self.lengths, capacity)]):
            for _ in range(
                min(self.counts[length] - (length == taken), capacity // length)
            ):
                steps.append((length, reachable))
                reachable |= reachable << length & capacity_mask
            if reachable >> capacity:
                break
        total, subset = reachable.bit_length() - 1, []
        for length, prev_reachable in reversed(steps):
            if not prev_reachable >> total & 1:
                subset.append(length)
                total -= length
        return subset


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's 0-based bin index and offset within the bin. Equal-length items are packed in input order.

    A combination remains optimal while enough items are left, so it is applied to as many bins as possible at once.
    """
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every length must be from 1 to {capacity}")
    inventory = LengthInventory(lengths.tolist())
    sorted_indices = np.argsort(lengths, kind="stable")
    ends = np.cumsum(np.bincount(lengths))
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_bins = 0
    while inventory.lengths:
        combination, offset = inventory.fullest(capacity), 0
        repeats = min(
            inventory.counts[length] // count for length, count in combination.items()
        )
        for length in combination.elements():
            item_indices = sorted_indices[ends[length] - inventory.counts[length] :][
                :repeats
            ]
            bins[item_indices], offsets[item_indices] = (
                np.arange(n_bins, n_bins + repeats),
                offset,
            )
            inventory.remove(length, repeats)
            offset += length
        n_bins += repeats
    return bins, offsets
