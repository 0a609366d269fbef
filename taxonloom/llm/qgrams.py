"""Approximate matching with the q-gram lemma (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006).

A window of w characters that matches a text with e edits shares at least w + 1 - q(e + 1) of its
q-grams with it, all on e + 1 adjacent diagonals. Bands of twice that width, overlapping by half,
cover every such range of diagonals. Bands with fewer shared q-grams can therefore be pruned, and
the remaining candidates need only a banded alignment.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple

import ahocorasick
import numpy as np
from numpy.typing import ArrayLike

from taxonloom.llm.batches import expand_ranges, lengths_to_offsets

_SPACE, _BARRIER = ord(" "), 2**32 - 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 2**16
_HITS_AT_ONCE = 2**17
_BANDS_AT_ONCE = 2**12
_COUNTER_CELLS = 2**16
_WINDOWS_PER_CORE = 16


@dataclass(frozen=True)
class MatchRule:
    """Criteria for deciding whether a text contains a passage from a benchmark item.

    Both are lowercased, and each run of non-alphanumeric characters is replaced with one space. A
    text matches if it contains any ``window`` consecutive characters of an item, or all of a
    shorter item, with at most ``edit_percent`` edits per hundred characters. Items shorter than
    ``exact_below`` characters must match exactly on word boundaries, since allowing edits would
    cause false positives.
    """

    window: int = 100
    edit_percent: int = 10
    q: int = 7
    exact_below: int = 24

    def __post_init__(self) -> None:
        lengths = np.arange(self.exact_below, self.window + 1)
        if not len(lengths) or min(self.q, self.min_shared(lengths).min()) < 1:
            raise ValueError("a match might share no q-gram: lower q or edit_percent")

    def max_edits(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance allowed for a window of this length."""
        return length * self.edit_percent // 100

    def min_shared(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a matching window must share with the text."""
        return length + 1 - self.q * (self.max_edits(length) + 1)


class Match(NamedTuple):
    """An item found in a text, with the edit distance and end offset of its best window."""

    item_id: int | None
    edits: int
    end: int


class QGramIndex:
    """A hash index of q-gram positions for a block of benchmark items."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: Sequence[str], rule: MatchRule
    ):
        self._item_ids, self._rule = item_ids, rule
        self._half_band = rule.max_edits(rule.window) + 1
        self._folding = _build_case_folding_table()
        self._codes, self._starts, self._lengths, _ = self._normalise(texts)
        self._widths = np.minimum(self._lengths, rule.window)
        self._min_shared = rule.min_shared(self._widths).astype(np.int32)

        self._short_items = ahocorasick.Automaton()
        for item in np.flatnonzero(
            (self._lengths > 0) & (self._lengths < rule.exact_below)
        ):
            padded = _decode_code_points(
                self._codes[self._starts[item] - 1 :][: self._lengths[item] + 2]
            )
            self._short_items.add_word(
                padded, [*self._short_items.get(padded, ()), item]
            )
        self._short_items.make_automaton()

        n_grams = (self._lengths - rule.q + 1) * (self._lengths >= rule.exact_below)
        items, positions = expand_ranges(self._starts, n_grams)
        self._n_bits = min(22, 4 + len(positions).bit_length())
        slots = self._slots(self._codes)[positions]
        order = np.argsort(slots)
        self._items = items[order].astype(np.int32)
        self._offsets = (positions - self._starts[items])[order].astype(np.int32)
        self._slot_bounds = lengths_to_offsets(
            np.bincount(slots, minlength=2**self._n_bits)
        ).astype("i4")

    def search(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return the best match for every item found in each text."""
        codes, starts, lengths, source_offsets = self._normalise(texts)
        best_matches: list[dict[int, Match]] = [{} for _ in texts]
        for items, edits, last_pos in chain(
            self._exact_matches(codes), self._near_matches(codes)
        ):
            text_indices = starts.searchsorted(last_pos, "right") - 1
            ends = (
                source_offsets[
                    np.minimum(last_pos, (starts + lengths)[text_indices] - 1)
                ]
                + 1
            )
            hits = np.array([text_indices, items, edits, ends])
            hits = hits[:, np.lexsort(hits[::-1])]
            is_best = np.diff(hits[:2], prepend=-1).any(axis=0)
            for text_idx, item, *rest in hits[:, is_best].T.tolist():
                match = Match(self._item_ids[item], *rest)
                best_matches[text_idx][item] = min(
                    match, best_matches[text_idx].get(item, match)
                )
        return [list(matches.values()) for matches in best_matches]

    def _exact_matches(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the item, edit distance and last text position of exact matches of short items."""
        if len(self._short_items):
            for hits in batched(
                self._short_items.iter(_decode_code_points(codes)), _HITS_AT_ONCE
            ):
                yield np.array(
                    [
                        (item, 0, space_pos - 1)
                        for space_pos, items in hits
                        for item in items
                    ]
                ).T

    def _near_matches(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the item, edit distance and last text position of longer items' matching windows.

        Adjacent windows share a core substring whose edit distance is a lower bound on theirs.
        Aligning the core once prunes most windows that only partially overlap a shared passage.
        """
        for grams in self._shared_grams(codes):
            items, starts, diagonals = self._promising_bands(*grams)
            if not len(items):
                continue
            widths = self._widths[items]
            margin = _WINDOWS_PER_CORE - 1
            core_starts = starts - starts % _WINDOWS_PER_CORE + margin
            cores = np.array(
                [items, core_starts, diagonals, np.maximum(widths - margin, 0)]
            )
            is_new_core = np.diff(cores, prepend=-1).any(axis=0)
            min_edits = self._align(codes, cores[:, is_new_core])[
                0, is_new_core.cumsum() - 1
            ]
            is_candidate = min_edits <= self._rule.max_edits(widths)

            windows = np.array([items, starts, diagonals, widths])[:, is_candidate]
            edits, last_pos = self._align(codes, windows)
            yield np.array([windows[0], edits, last_pos])[
                :, edits <= self._rule.max_edits(windows[3])
            ]

    def _normalise(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Case-fold and concatenate texts, with separators too wide for any alignment to cross.

        Returns the code points, each text's start and length within them, and each character's
        original offset.
        """
        gap = 4 * self._half_band
        raw_codes = np.frombuffer(
            (" " * gap).join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        codes = self._folding.take(raw_codes)
        raw_starts = lengths_to_offsets([len(text) + gap for text in texts]) + gap
        # Keep only the first space of each run, and trim leading and trailing spaces.
        alnum_positions = np.flatnonzero(codes != _SPACE)
        keep_mask = np.zeros(len(codes), bool)
        keep_mask[alnum_positions + 1] = True
        keep_mask[
            np.append(-1, alnum_positions)[alnum_positions.searchsorted(raw_starts)] + 1
        ] = False
        keep_mask[alnum_positions] = True
        separators = (raw_starts[:, None] - np.arange(1, gap + 1)).ravel()
        keep_mask[separators], codes[separators] = True, _BARRIER
        positions = np.flatnonzero(keep_mask)
        starts = positions.searchsorted(raw_starts)
        source_offsets = positions - np.repeat(
            np.append(0, raw_starts[:-1]), np.diff(starts, prepend=0)
        )
        return codes[positions], starts[:-1], np.diff(starts) - gap, source_offsets

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(codes) - self._rule.q + 1), np.uint32)
        for i in range(self._rule.q):
            hashes += codes[i : i + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> (32 - self._n_bits)).astype(np.intp)

    def _shared_grams(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the item, item offset and diagonal of shared q-grams, in bounded chunks of text.

        Chunks overlap by more than the maximum match length. Hash collisions can add q-grams but
        never drop any.
        """
        overlap = self._rule.window + self._half_band
        start = 0
        while True:
            slots = self._slots(codes[start : start + _CHARS_AT_ONCE + 2 * overlap])
            slot_starts = self._slot_bounds.take(slots)
            n_hits = self._slot_bounds[1:].take(slots) - slot_starts
            chunk_size = max(2 * overlap, n_hits.cumsum().searchsorted(_HITS_AT_ONCE))
            positions = np.flatnonzero(n_hits[:chunk_size])
            position_indices, entries = expand_ranges(
                slot_starts[positions], n_hits[positions]
            )
            offsets = self._offsets[entries]
            yield self._items[entries], offsets, start + positions[
                position_indices
            ] - offsets
            if start + chunk_size + self._rule.q > len(codes):
                return
            start += chunk_size - overlap

    def _promising_bands(
        self, items: np.ndarray, offsets: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return the item, window offset and lowest diagonal of bands meeting the q-gram bound."""
        rule = self._rule
        half_bands = diagonals // self._half_band
        if not len(items):
            return np.zeros((3, 0), np.int64)
        min_band = half_bands.min() - 1
        n_half_bands = half_bands.max() + 2 - min_band
        n_offsets = int(offsets.max()) + 2 * rule.window
        # Hashed counts can only overestimate, so they safely prune most q-grams before exact counting.
        half_bands += items * n_half_bands - min_band
        buckets = half_bands & (_COUNTER_CELLS - 1)
        approx_counts = np.bincount(buckets, minlength=_COUNTER_CELLS).astype(np.int32)
        approx_counts += np.maximum(
            np.roll(approx_counts, 1), np.roll(approx_counts, -1)
        )
        keep_mask = approx_counts.take(buckets) >= self._min_shared.take(items)
        # Sort by item, half band and offset so a window's q-grams are contiguous in each half band.
        gram_keys = np.sort(half_bands[keep_mask] * n_offsets + offsets[keep_mask])

        def meets_bound(
            bands: np.ndarray, start: ArrayLike, stop: ArrayLike
        ) -> np.ndarray:
            base_keys = (bands * n_offsets, (bands + 1) * n_offsets)
            counts = (
                gram_keys.searchsorted(b + stop) - gram_keys.searchsorted(b + start)
                for b in base_keys
            )
            return sum(counts) >= self._min_shared[bands // n_half_bands]

        bands = np.union1d(half_bands[keep_mask] - 1, half_bands[keep_mask])
        bands = bands[meets_bound(bands, 0, n_offsets)]

        # Check every window that overlaps this chunk of text anywhere in the band.
        items, half_bands = np.divmod(bands, n_half_bands)
        min_diagonals = (half_bands + min_band) * self._half_band
        positions = diagonals + offsets
        min_starts = np.maximum(
            positions.min() - min_diagonals - 2 * self._half_band - rule.window, 0
        )
        max_starts = np.minimum(
            positions.max() - min_diagonals, (self._lengths - self._widths)[items]
        )
        band_indices, window_starts = expand_ranges(
            min_starts, np.maximum(max_starts + 1 - min_starts, 0)
        )
        bands, items, half_bands = (
            bands[band_indices],
            items[band_indices],
            half_bands[band_indices],
        )
        stops = np.minimum(window_starts + self._widths[items] - rule.q + 1, n_offsets)
        is_candidate = meets_bound(bands, window_starts, stops)
        return np.array(
            [items, window_starts, (half_bands + min_band) * self._half_band]
        )[:, is_candidate]

    def _align(self, codes: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the edit distance and last text position for each window.

        Each column of ``windows`` holds an item, start, lowest diagonal and width.
        """
        alignments = np.zeros((2, windows.shape[1]), np.int64)
        for batch_start in range(0, windows.shape[1], _BANDS_AT_ONCE):
            batch = slice(batch_start, batch_start + _BANDS_AT_ONCE)
            alignments[:, batch] = self._align_in_bands(codes, *windows[:, batch])
        return alignments

    def _align_in_bands(
        self, codes: np.ndarray, *windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        (items, starts, diagonals, widths), band_width = windows, 2 * self._half_band
        offsets = np.arange(widths.max() + band_width)[:, None]
        regions = codes.take(diagonals + starts + offsets, mode="clip")
        patterns = self._codes.take(
            self._starts[items] + starts + offsets[:-band_width], mode="clip"
        )
        costs = np.zeros((band_width, len(items)), np.min_scalar_type(len(offsets)))
        min_width = widths.min()
        for row, pattern_chars in enumerate(patterns):
            next_costs = costs + (regions[row : row + band_width] != pattern_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for stride in (2**k for k in range((band_width - 1).bit_length())):
                np.minimum(
                    next_costs[stride:],
                    next_costs[:-stride] + stride,
                    out=next_costs[stride:],
                )
            costs = (
                next_costs
                if row < min_width
                else np.where(row < widths, next_costs, costs)
            )
        return costs.min(axis=0), diagonals + starts + widths - 1 + costs.argmin(axis=0)


def _build_case_folding_table() -> np.ndarray:
    """Map each code point to its lowercase form, or to a space if it is not alphanumeric."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    folded = np.where(np.strings.isalnum(characters), codes, _SPACE)
    upper_codes = np.flatnonzero(np.strings.istitle(characters) & (folded != _SPACE))
    folded[upper_codes] = [ord(char.lower()[0]) for char in characters[upper_codes]]
    return folded


def _decode_code_points(codes: np.ndarray) -> str:
    return np.where(codes == _BARRIER, _SPACE, codes).tobytes().decode("utf-32-le")
