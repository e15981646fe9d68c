"""Compute one tile of the product of a sparse binary matrix with its transpose."""

import numpy as np

from marketspark.llm.arrays import expand_ranges, lengths_to_offsets, run_offsets

_PAIRS_PER_BATCH = 1 << 20
_PANEL_CELLS = 1 << 21
# Use dense multiplication for columns that contribute to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 256


def count_overlaps(
    rows: np.ndarray, columns: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the columns that each ``left`` row shares with each ``right`` row.

    The matrix is in COO format, with a 1 at each (``rows[i]``, ``columns[i]``). Coordinates must be
    distinct.
    """
    order = np.argsort(columns)
    offsets = run_offsets(columns[order])
    rows, columns = rows[order], np.repeat(
        np.arange(len(offsets) - 1), np.diff(offsets)
    )
    a, b = (
        _ColumnMajorBlock(rows, columns, row_range, len(offsets) - 1)
        for row_range in (left, right)
    )
    counts = np.zeros((a.height, b.height), np.int64)
    n_pairs = a.sizes * b.sizes
    is_dense = n_pairs > counts.size * _DENSITY_THRESHOLD

    dense_columns = np.flatnonzero(is_dense)
    panel_width = _PANEL_CELLS // (a.height + b.height + 1) + 1
    for start in range(0, len(dense_columns), panel_width):
        panel_columns = dense_columns[start : start + panel_width]
        counts += (a.panel(panel_columns) @ b.panel(panel_columns).T).astype(np.int64)

    sparse_columns = np.flatnonzero(~is_dense & (n_pairs > 0))
    for batch in np.split(
        sparse_columns,
        run_offsets(np.cumsum(n_pairs[sparse_columns]) // _PAIRS_PER_BATCH)[1:-1],
    ):
        entry_columns = np.repeat(batch, a.sizes[batch])
        cell_indices = np.repeat(
            a.rows_in(batch), b.sizes[entry_columns]
        ) * b.height + b.rows_in(entry_columns)
        counts += np.bincount(cell_indices, minlength=counts.size).reshape(counts.shape)
    return counts


class _ColumnMajorBlock:
    """A range of matrix rows in compressed sparse column (CSC) format."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, row_range: slice, n_columns: int
    ):
        in_range = (rows >= row_range.start) & (rows < row_range.stop)
        self.height = row_range.stop - row_range.start
        self.sizes = np.bincount(columns[in_range], minlength=n_columns)
        self._rows, self._offsets = rows[
            in_range
        ] - row_range.start, lengths_to_offsets(self.sizes)

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[expand_ranges(self._offsets[columns], self.sizes[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.rows_in(columns),
            np.repeat(np.arange(len(columns)), self.sizes[columns]),
        ] = 1
        return matrix
