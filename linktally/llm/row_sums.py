"""Sum selected rows of a dense matrix, which is equivalent to a sparse-dense matrix product.

Random updates to wide rows are memory-bound. To avoid this, a matrix can be split into bands of a few columns, each
of which stays in the CPU cache while its rows are processed.
"""

import numpy as np

from linktally.llm.arrays import run_offsets, concat_ranges

BAND_COLUMNS = 8

_BAND_ROW = np.dtype((np.void, BAND_COLUMNS * np.dtype(np.float32).itemsize))
_CELLS_PER_BATCH = 1 << 16
_CHUNK_ROWS = 32


def to_bands(matrix: np.ndarray) -> np.ndarray:
    """Split a matrix into column bands indexed by (band, row, column within band). The last band is zero-padded."""
    bands = np.zeros(
        (-(-matrix.shape[1] // BAND_COLUMNS), len(matrix), BAND_COLUMNS), np.float32
    )
    for band, start in zip(bands, range(0, matrix.shape[1], BAND_COLUMNS)):
        band[:, : matrix.shape[1] - start] = matrix[:, start : start + BAND_COLUMNS]
    return bands


def to_matrix(bands: np.ndarray, n_columns: int) -> np.ndarray:
    """Reconstruct the original matrix from the output of `to_bands`."""
    return np.ascontiguousarray(bands.view(_BAND_ROW)[:, :, 0].T).view(np.float32)[
        :, :n_columns
    ]


class FixedSizeGroups:
    """Equal-sized groups of row indices, one per row of `groups`, for bands about `n_columns` wide."""

    def __init__(self, groups: np.ndarray, n_columns: int = BAND_COLUMNS) -> None:
        self._count = len(groups)
        self._ones = np.ones(groups.shape[1], np.float32)
        batch_size = -(-_CELLS_PER_BATCH // (len(self._ones) * n_columns))
        batch_slices = (
            slice(start, start + batch_size)
            for start in range(0, len(groups), batch_size)
        )
        self._parts = [
            (batch, np.ascontiguousarray(groups[batch].T, np.intp))
            for batch in batch_slices
        ]

    def sums(self, band: np.ndarray) -> np.ndarray:
        """Sum the rows of `band` for each group."""
        sums = np.empty((self._count, band.shape[1]), np.float32)
        for batch, row_indices in self._parts:
            rows = band.take(row_indices, axis=0, mode="wrap")
            np.dot(self._ones, rows.reshape(len(rows), -1), out=sums[batch].ravel())
        return sums


class VariableSizeGroups:
    """Groups of row indices, given as a flat index array and group sizes. Groups may be empty.

    Most of a large group is summed in fixed-size chunks. Remainders are added in layers, one row per group at a time.
    """

    def __init__(self, row_indices: np.ndarray, sizes: np.ndarray) -> None:
        starts, (n_chunks, remainders) = run_offsets(sizes)[:-1], np.divmod(
            sizes, _CHUNK_ROWS
        )
        self._boxes = FixedSizeGroups(
            row_indices[concat_ranges(starts + remainders, sizes - remainders)].reshape(
                -1, _CHUNK_ROWS
            )
        )
        self._first_boxes = run_offsets(n_chunks[n_chunks > 0])[:-1]

        descending_order = np.argsort(remainders.astype(np.uint8), kind="stable")[::-1]
        starts, depths = starts[descending_order], range(remainders.max(initial=0))
        self._layers = [
            row_indices[starts[: np.count_nonzero(remainders > depth)] + depth]
            for depth in depths
        ]
        self._places = np.empty_like(descending_order)
        self._places[descending_order] = np.arange(len(sizes))
        self._boxed_places = self._places[n_chunks > 0]

    def sums(self, band: np.ndarray) -> np.ndarray:
        """Sum the rows of `band` for each group."""
        sums = np.zeros((len(self._places), BAND_COLUMNS), np.float32)
        sums[self._boxed_places] = np.add.reduceat(
            self._boxes.sums(band), self._first_boxes
        )
        for layer in self._layers:
            sums[: len(layer)] += band.take(layer, axis=0, mode="wrap")
        return sums.take(self._places, axis=0, mode="wrap")
