"""Detect and collapse periodic runs (consecutive repeats) in text, as seen in degenerate output.

In a run of period q, some minimum number of consecutive words equal the word q positions later.
Anchors sampled at that spacing hit every such run, and all periods together need only O(n log n)
anchors. A forward and a backward longest common extension (LCE) query from an anchor give the
run's boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.llm.batches import (
    expand_ranges,
    map_texts,
    lengths_to_offsets,
    split_words,
    struct_array,
    utf8_bytes,
)
from taxonloom.llm.extensions import LongestCommonExtension

_RESULT_SCHEMA = """struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>,
                      collapsed: string>"""
_ANCHORS_AT_ONCE = 2**18


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: ``min_words`` words and ``min_repeats`` times its smallest period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")


def find_runs(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each input row.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic sequence
    of words, described by its zero-based ``start``, ``length`` and smallest ``period``. Runs are
    sorted by start, then period. Collapsing removes every word in a run after its first period,
    along with the preceding whitespace. The rest of the text is unchanged.

    Null and empty texts have no runs and are returned unchanged. Texts are never truncated, and
    the search uses about 150 bytes of memory per word. IDs are passed through, so they may be null
    or duplicated. Other columns are ignored, and empty input gives empty output. No shuffle is
    required.
    """
    return documents.select(
        "doc_id", "text", _detect_runs(thresholds).alias("found")
    ).select(
        "doc_id",
        "found.n_words",
        "found.runs",
        F.coalesce("found.collapsed", "text").alias("collapsed"),
    )


def collapse_runs(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Collapse the runs in ``text`` as in ``find_runs``, preserving all rows and columns."""
    return documents.withColumn(
        "text", F.coalesce(_detect_runs(thresholds)["collapsed"], "text")
    )


def find_sequence_runs(
    symbols: np.ndarray, bounds: np.ndarray, thresholds: RunThresholds
) -> np.ndarray:
    """Find all runs in the sequences delimited by ``bounds``.

    Returns an array with three rows: starts, lengths and periods. Runs are sorted by start, then
    period. Symbols must be non-negative.
    """
    # Unique separators around each sequence stop LCE queries at sequence boundaries.
    delimited = np.insert(symbols.astype(np.int32), bounds, -1 - np.arange(len(bounds)))
    forward_lce = LongestCommonExtension(delimited)
    backward_lce = LongestCommonExtension(delimited[::-1])

    run_batches = [np.zeros((3, 0), np.int64)]
    for seq_ids, offsets, periods, spacings in _iter_anchors(
        np.diff(bounds), thresholds
    ):
        anchors = bounds[seq_ids] + seq_ids + 1 + offsets
        forward_len = forward_lce.lengths(anchors, anchors + periods)
        hits = np.flatnonzero(forward_len)
        seq_ids, anchors, periods, spacings, forward_len = (
            arr[hits] for arr in (seq_ids, anchors, periods, spacings, forward_len)
        )
        backward_len = backward_lce.lengths(
            len(delimited) - anchors, len(delimited) - anchors - periods
        )
        # Emit each run only from its first anchor to avoid duplicates.
        is_first_anchor = (backward_len < spacings) & (
            backward_len + forward_len >= spacings
        )
        starts = anchors - backward_len - seq_ids - 1
        run_batches.append(
            np.array([starts, backward_len + forward_len + periods, periods])[
                :, is_first_anchor
            ]
        )

    # Multiples of a run's period match the same span, so keep only the smallest period.
    runs = np.unique(np.concatenate(run_batches, axis=1), axis=1)
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_anchors(
    sizes: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each anchor's sequence index, offset, period and spacing, in batches of whole grids."""
    seq_ids, periods = expand_ranges(
        np.ones_like(sizes), sizes // thresholds.min_repeats
    )
    spacings = (
        np.maximum(thresholds.min_words, thresholds.min_repeats * periods) - periods
    )
    anchor_counts = (sizes[seq_ids] - periods) // spacings
    batch_bounds = (
        np.flatnonzero(np.diff(anchor_counts.cumsum() // _ANCHORS_AT_ONCE)) + 1
    )
    for grids in np.split(np.arange(len(anchor_counts)), batch_bounds):
        grid_indices, ordinals = expand_ranges(
            np.ones_like(grids), anchor_counts[grids]
        )
        seq_id, period, spacing = (
            arr[grids][grid_indices] for arr in (seq_ids, periods, spacings)
        )
        yield seq_id, ordinals * spacing - 1, period, spacing


def _detect_runs(thresholds: RunThresholds) -> Column:
    def find_batch_runs(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        starts, lengths, periods = find_sequence_runs(
            words.ids, words.bounds, thresholds
        )
        run_offsets = starts.searchsorted(words.bounds)
        relative_starts = starts - words.bounds[:-1].repeat(np.diff(run_offsets))
        runs = struct_array(start=relative_starts, length=lengths, period=periods)
        repeat_ranges = (
            words.ends[starts + periods - 1],
            words.ends[starts + lengths - 1],
        )
        return struct_array(
            n_words=np.diff(words.bounds),
            runs=pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
            collapsed=_remove_byte_ranges(
                texts, *repeat_ranges, is_unchanged=np.diff(run_offsets) == 0
            ),
        )

    return map_texts(find_batch_runs, _RESULT_SCHEMA, "text")


def _remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, stops: np.ndarray, is_unchanged: np.ndarray
) -> pa.Array:
    """Remove possibly overlapping byte ranges from the texts. Return null for unchanged texts."""
    data, offsets = utf8_bytes(texts)
    keep_mask = np.repeat(~is_unchanged, np.diff(offsets))
    for start, stop in zip(starts.tolist(), stops.tolist()):
        keep_mask[start:stop] = False
    buffers = lengths_to_offsets(keep_mask)[offsets].astype(np.int32), data[keep_mask]
    validity = np.packbits(~is_unchanged, bitorder="little")
    return pa.StringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (*buffers, validity))
    )
