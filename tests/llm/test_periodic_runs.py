"""Tests for periodic runs and their longest common extension queries. Texts are synthetic."""

import hashlib
import random
from fractions import Fraction
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxonloom.llm import periodic_runs
from taxonloom.llm.batches import lengths_to_offsets
from taxonloom.llm.extensions import LongestCommonExtension
from taxonloom.llm.periodic_runs import (
    RunThresholds,
    collapse_runs,
    find_runs,
    find_sequence_runs,
)
from taxonloom.llm.queries import run_report
from taxonloom.llm.range_minimum import SparseTable

LOOPS = st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 30))
SEQUENCES = st.lists(LOOPS, max_size=4).map(
    lambda loops: sum((pattern * n for pattern, n in loops), [])
)


def brute_force(words, thresholds=RunThresholds()):
    ids, runs = np.unique(np.array(words, object), return_inverse=True)[1], {}
    for period in range(len(ids) // 2, 0, -1):
        is_boundary = np.diff(
            ids[:-period] == ids[period:], prepend=False, append=False
        )
        spans = np.flatnonzero(is_boundary).reshape(-1, 2) + [0, period]
        long_enough = np.diff(spans)[:, 0] >= max(
            thresholds.min_words, thresholds.min_repeats * period
        )
        runs |= {
            (start, stop - start): period for start, stop in spans[long_enough].tolist()
        }
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda run: run[::2]
    )


def reference_report(words):
    runs = brute_force(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        hashlib.sha256(b"".join(b"%d,%d,%d\n" % run for run in runs)).hexdigest(),
        hashlib.sha256(
            b" ".join(w for i, w in enumerate(words) if i not in dropped)
        ).hexdigest(),
        len(words),
    )


@settings(database=None, deadline=None, max_examples=100)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    positions = np.arange(len(values) + 1)
    starts, stops = np.triu_indices(len(values) + 1, 1)
    assert table.minima(starts, stops).tolist() == [
        min(values[a:b]) for a, b in zip(starts, stops)
    ]
    boundaries = [
        -1,
        *(i for i, value in enumerate(values) if value < threshold),
        len(values),
    ]
    right = table.reach_right(positions, threshold)
    left = table.reach_left(positions, threshold)
    assert right.tolist() == [min(j for j in boundaries if j >= i) for i in positions]
    assert left.tolist() == [max(j for j in boundaries if j < i) + 1 for i in positions]


@settings(database=None, deadline=None, max_examples=60)
@given(SEQUENCES)
def test_longest_common_extension_matches_brute_force(sequence):
    symbols = [*sequence, 3, *sequence, -1]
    first, second = np.random.default_rng(1).integers(len(symbols), size=(2, 500))
    first, second = first[first != second], second[first != second]
    expected = [
        len(commonprefix([symbols[i:], symbols[j:]])) for i, j in zip(first, second)
    ]
    assert (
        LongestCommonExtension(np.array(symbols)).lengths(first, second).tolist()
        == expected
    )


@settings(database=None, deadline=None, max_examples=100)
@given(st.lists(SEQUENCES, max_size=3), st.sampled_from([(6, 4), (0, 2), (20, 3)]))
def test_finds_each_run_once_within_sequence_boundaries(sequences, limits):
    thresholds, sequences = RunThresholds(*limits), sequences * 2
    offsets = lengths_to_offsets(list(map(len, sequences)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "_ANCHORS_AT_ONCE", 300)
        result = find_sequence_runs(
            np.array(sum(sequences, []), int), offsets, thresholds
        )
    assert result.T.tolist() == [
        [offset + start, length, period]
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in brute_force(sequence, thresholds)
    ]


def test_report_matches_brute_force_on_edge_cases(documents):
    rng = random.Random(4)
    texts = [None, "", " \n", "a " * 5, "\ta " * 6, "A a " * 3, "é\xa0é " * 9]
    texts += ["x y " * 6 + "z " * 6, ("a " * 6 + "b\x0b") * 4, "a b " * 4 + "b " * 7]
    texts += [
        " ".join(rng.choices("ab", [5, 1], k=rng.randrange(200))) for _ in range(100)
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[7])]
    result = run_report(documents(rows)).collect()
    assert result == [
        (i, *reference_report((text or "").encode().split())) for i, text in rows
    ]
    assert run_report(documents([])).count() == 0


def test_collapse_runs_preserves_other_text_rows_and_columns(documents):
    docs_df = documents(
        [(1, " go\ton,  go on, go on, go on, go\n\nend "), (1, None), (2, "a  b")]
    )
    collapsed_df = collapse_runs(docs_df)
    assert collapsed_df.drop("text").collect() == docs_df.drop("text").collect()
    assert [row.text for row in collapsed_df.collect()] == [
        " go\ton,\n\nend ",
        None,
        "a  b",
    ]


def test_handles_long_texts_and_periods_without_truncation(documents, prose):
    chapter = f"chapter {prose(50_000)} "
    docs_df = documents([(1, "la " * 1_000_000), (2, f"start {chapter * 4}end")])
    assert find_runs(docs_df).drop("doc_id").collect() == [
        (1_000_000, [(0, 1_000_000, 1)], "la "),
        (200_006, [(1, 200_004, 50_001)], f"start {chapter}end"),
    ]
