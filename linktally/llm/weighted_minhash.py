"""Weighted MinHash using improved consistent weighted sampling (Ioffe 2010), and exact weighted Jaccard verification."""

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from linktally.llm.arrays import mix64, run_offsets, concat_ranges

_FEATURE_BATCH_SIZE = 256


def compute_minhash_signature(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute the weighted MinHash signature of a set of hashed features with positive weights.

    Two signatures match at each position with a probability equal to the sets' weighted Jaccard similarity.
    """
    min_log_a = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    sample_indices = np.arange(n_samples)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        u1, u2, u3, u4, beta = (
            _hash_to_uniform(features[batch], row)
            for row in _hash_multipliers(n_samples)
        )
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(np.log(weights[batch].astype(np.float32)) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = log_a.argmin(axis=1)
        batch_hashes = features[batch][min_indices] + t[
            sample_indices, min_indices
        ].astype(np.int64).view(np.uint64)
        signature = np.where(
            log_a[sample_indices, min_indices] < min_log_a, batch_hashes, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[sample_indices, min_indices])
    return signature


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one hash per LSH band of consecutive samples. Keys from different bands collide only by chance."""
    position_salts = mix64(np.arange(1, len(signature) + 1))
    return mix64(signature ^ position_salts).reshape(n_bands, -1).sum(axis=1)


def max_candidate_weights(
    totals: np.ndarray, max_overlaps: np.ndarray, threshold: float
) -> np.ndarray:
    """Return an upper bound on a similar set's total weight, given each set's maximum overlap with any other."""
    return (np.ceil(max_overlaps * (1 + threshold) / threshold) - totals).astype(
        np.int64
    )


class JaccardVerifier:
    """Check whether rows of a table have an exact weighted Jaccard similarity of at least `threshold`.

    Each row holds its `total` weight, and the `shingles` and `weights` of the features it may share with other rows.
    """

    def __init__(self, threshold: float, vectors: pa.Table) -> None:
        self._threshold = threshold
        self._sizes = pc.list_value_length(vectors["shingles"]).to_numpy()
        self._starts = run_offsets(self._sizes)[:-1]
        self._features, distinct = pd.factorize(
            pc.list_flatten(vectors["shingles"]).to_numpy()
        )
        self._weights = pc.list_flatten(vectors["weights"]).to_numpy()
        self._listed = np.add.reduceat(self._weights, self._starts, dtype=np.int64)
        self._totals = vectors["total"].to_numpy()
        self._dense = np.zeros(len(distinct), self._weights.dtype)

    def __call__(self, one: int, candidates: np.ndarray) -> np.ndarray:
        is_similar = self._suffices(
            np.minimum(self._listed[one], self._listed[candidates]), one, candidates
        )
        if is_similar.any():
            remaining = candidates[is_similar]
            is_similar[is_similar] = self._suffices(
                self._overlaps(one, remaining), one, remaining
            )
        return is_similar

    def _suffices(
        self, overlaps: np.ndarray, one: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps / (self._totals[one] + self._totals[candidates] - overlaps)
            >= self._threshold
        )

    def _overlaps(self, one: int, candidates: np.ndarray) -> np.ndarray:
        query_slice = slice(self._starts[one], self._starts[one] + self._sizes[one])
        candidate_positions = concat_ranges(
            self._starts[candidates], self._sizes[candidates]
        )
        self._dense[self._features[query_slice]] = self._weights[query_slice]
        min_weights = np.minimum(
            self._dense[self._features[candidate_positions]],
            self._weights[candidate_positions],
        )
        self._dense[self._features[query_slice]] = 0
        return np.add.reduceat(
            min_weights, run_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )


@cache
def _hash_multipliers(n_samples: int) -> np.ndarray:
    """Return the odd multipliers that define the five random draws for each sample."""
    return (mix64(np.arange(1, 5 * n_samples + 1)).astype(np.uint32) | 1).reshape(
        5, n_samples
    )


def _hash_to_uniform(features: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Map each (multiplier, feature) pair to a value in the open interval (0, 1) using multiply-shift hashing."""
    hashes = multipliers[:, None] * features.astype(np.uint32)
    return ((hashes >> 9).view(np.int32).astype(np.float32) + 0.5) * 2.0**-23
