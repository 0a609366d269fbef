"""Longest common extension (LCE) queries using a difference cover (Burkhardt and Kärkkäinen, 2003).

Only suffixes that start at a residue in the cover are sampled and sorted. For any two positions,
a common shift smaller than ``MODULUS`` moves both to sampled positions. A query compares symbols
directly up to that shift, then gets the remainder from a range minimum query on the longest common
prefix (LCP) array between the two samples' ranks.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from taxonloom.llm.range_minimum import SparseTable

# A perfect difference set: every residue is the difference of two of its members.
MODULUS = 31
COVER = np.array([0, 1, 3, 8, 12, 18])

# For each gap, a cover member whose value plus the gap (mod MODULUS) is also in the cover.
_LOWER_MEMBER = np.array(
    [
        next(low for low in COVER if (low + gap) % MODULUS in COVER)
        for gap in range(MODULUS)
    ]
)


class LongestCommonExtension:
    """An index for LCE queries on a sequence, which must end with a unique sentinel symbol."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = np.append(symbols, np.zeros(MODULUS, symbols.dtype))
        samples = (np.arange(0, len(symbols), MODULUS)[:, None] + COVER).ravel()
        samples = samples[samples < len(symbols)]
        levels = self._rank_by_doubling(samples)
        self._ranks = levels.pop()

        order = np.argsort(self._ranks)
        lower, upper = order[:-1].copy(), order[1:].copy()
        for k, ranks in reversed(list(enumerate(levels))):
            step = (len(COVER) << k) * (ranks[lower] == ranks[upper])
            lower, upper = lower + step, upper + step
        remainder = self._compare(
            samples[lower], samples[upper], np.full(len(lower), MODULUS)
        )
        lcp = samples[lower] - samples[order[:-1]] + remainder
        self._common_prefixes = SparseTable(lcp.astype(np.int32))

    def lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of distinct positions."""
        lengths = np.zeros(len(first), np.int64)
        candidates = np.flatnonzero(self._symbols[first] == self._symbols[second])
        first, second = first[candidates], second[candidates]
        shifts = (_LOWER_MEMBER[(second - first) % MODULUS] - first) % MODULUS
        lcp = self._compare(first, second, shifts)

        reached_sample = lcp == shifts
        a, b = (
            self._rank_at((pos + shifts)[reached_sample]) for pos in (first, second)
        )
        lcp[reached_sample] += self._common_prefixes.minima(
            np.minimum(a, b), np.maximum(a, b)
        )
        lengths[candidates] = lcp
        return lengths

    def _rank_by_doubling(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank samples by prefixes of length MODULUS, 2 * MODULUS, ... until ranks are unique."""
        windows = sliding_window_view(self._symbols, MODULUS)[samples]
        keys = windows.view(f"V{windows.itemsize * MODULUS}").ravel()
        levels = []
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            shifted_ranks = ranks[len(COVER) << len(levels) :]
            levels.append(ranks.astype(np.int32))
            if len(unique_keys) == len(samples):
                return levels
            keys = ranks * (len(unique_keys) + 1)
            keys[: len(shifted_ranks)] += shifted_ranks + 1

    def _rank_at(self, samples: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(samples, MODULUS)
        return self._ranks[periods * len(COVER) + COVER.searchsorted(residues)]

    def _compare(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCP lengths by direct symbol comparison, capped at ``limits``."""
        lengths, active, offset = (
            np.zeros(len(first), np.int64),
            np.arange(len(first)),
            0,
        )
        while len(active := active[limits[active] > offset]):
            left, right = (
                self._symbols[pos[active] + offset] for pos in (first, second)
            )
            active, offset = active[left == right], offset + 1
            lengths[active] = offset
        return lengths
