"""NumPy helpers for 64-bit keys and arrays segmented into contiguous runs."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd

_MERGE_THRESHOLD = 1 << 20


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = keys.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_bucket(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to `n_buckets` buckets using their high bits."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = run_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and sizes of runs of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items. A chunk may exceed `limit`, but by less than the size of its last item."""
    for start, count in zip(*find_runs(run_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + count))


def count_by_group(
    group_ids: np.ndarray, hashes: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and optionally weighted count of each (group, hash) pair, in order of appearance."""
    codes, _ = pd.factorize(hashes + group_ids.astype(np.uint64))
    first_indices, _ = find_runs(np.maximum.accumulate(codes))
    return first_indices, np.bincount(codes, weights).astype(np.int64, copy=False)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the integer values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts, _ = find_runs(keys)
    return keys[starts], np.add.reduceat(values[order], starts, dtype=np.int64)


def merge_sums(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `sum_by_key` across one or more chunks. Memory use grows only with the number of distinct keys."""
    buffer, n_unmerged = [], 0
    for keys, values in chunks:
        buffer.append((keys, values))
        n_unmerged += len(keys)
        if n_unmerged > _MERGE_THRESHOLD:
            buffer = [sum_by_key(*map(np.concatenate, zip(*buffer)))]
            n_unmerged = 0
    return sum_by_key(*map(np.concatenate, zip(*buffer)))


class KeyIndex:
    """An index from distinct hashes to their positions. The hash table is built lazily in the process that uses it."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys.view(np.uint64)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is missing."""
        return self._index.get_indexer(keys)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)
