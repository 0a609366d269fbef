"""Constant-time range minimum queries using a sparse table (Bender and Farach-Colton, 2000)."""

import numpy as np


class SparseTable:
    """Sparse table with vectorized queries. Row k holds the minimum of each window of size 2**k."""

    def __init__(self, values: np.ndarray):
        self._rows = np.tile(values, (max(1, len(values).bit_length()), 1))
        for k, (prev_row, row) in enumerate(zip(self._rows, self._rows[1:])):
            np.minimum(prev_row[: -(2**k)], prev_row[2**k :], out=row[: -(2**k)])

    def minima(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range, using two windows that cover it."""
        k = np.frexp(stops - starts)[1].astype(np.int64) - 1
        return np.minimum(self._rows[k, starts], self._rows[k, stops - 2**k])

    def reach_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Binary search for each start's largest stop with all values in range >= threshold."""
        stops = starts.copy()
        n_values = self._rows.shape[1]
        for k in reversed(range(len(self._rows))):
            meets_threshold = self._rows[k].take(stops, mode="clip") >= thresholds
            stops += 2**k * (meets_threshold & (stops + 2**k <= n_values))
        return stops

    def reach_left(self, stops: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Binary search for each stop's smallest start with all values in range >= threshold."""
        starts = stops.copy()
        for k in reversed(range(len(self._rows))):
            meets_threshold = (
                self._rows[k].take(starts - 2**k, mode="clip") >= thresholds
            )
            starts -= 2**k * (meets_threshold & (starts >= 2**k))
        return starts
