"""Tests comparing pair and similarity searches with brute-force results."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest

from taxonloom.operators.pairs import count_shared, salted_join
from taxonloom.operators.similarity import (
    find_fuzzy_matches,
    find_candidate_pairs,
    find_similar_sets,
)
from taxonloom.queries.annotations import NAMED_GENES_SQL, similar_gene_sets
from tests.comparing import run_sql


@pytest.mark.parametrize("tile_size", [1, 4, 256])
def test_counts_shared_groups_once_regardless_of_tile_size(frame, tile_size):
    rng = random.Random(2)
    groups = [rng.sample(range(30), rng.randrange(1, 8)) for _ in range(60)]
    groups += [list(range(30))] * 3
    rows = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    actual_df = count_shared(
        frame("team INT, member INT", rows), "team", "member", tile_size
    )
    expected = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    assert sorted(actual_df.collect()) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


@cache
def edits(a: str, b: str, limit: int = 3) -> int:
    """Return the Levenshtein distance between ``a`` and ``b``, capped at ``limit``."""
    if not a or not b or not limit:
        return min(len(a + b), limit)
    if a[0] == b[0]:
        return edits(a[1:], b[1:], limit)
    return 1 + min(
        edits(x, y, limit - 1) for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def test_fuzzy_matching_finds_all_pairs_within_edit_distance_two(frame):
    rng = random.Random(4)
    alphabet = "ab é湾🐟"

    def apply_random_edits(text, n_edits):
        for _ in range(n_edits):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [*range(20), 33, 64] * 5
    targets = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    queries = {
        apply_random_edits(text, n)
        for text in sorted(targets)
        for n in (0, 1, 2, 2, 2, 3)
    }
    actual_df = find_fuzzy_matches(
        frame("query STRING", [(text,) for text in queries]),
        frame("target STRING", [(text,) for text in targets]),
    )
    expected = [
        (q, t, edits(q, t)) for q in queries for t in targets if edits(q, t) <= 2
    ]
    assert sorted(actual_df.collect()) == sorted(expected)


def assert_finds_similar_pairs(actual_df, sets):
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    rows = actual_df.collect()
    pairs = {row[:4] for row in rows}
    assert expected and len(pairs) == len(rows) and pairs <= expected
    assert len(pairs) >= 0.99 * len(expected)
    assert all(n_shared < n_union for *_, n_shared, n_union in expected - pairs)
    assert all(row.jaccard == row.n_shared / row.n_union for row in rows)


def test_similar_sets_have_exact_scores_and_include_all_identical_sets(frame):
    rng = random.Random(6)
    element_pools = [range(start, start + 30) for start in range(0, 200, 20)]
    sets = {i: {-1, *rng.sample(rng.choice(element_pools), 21)} for i in range(150)}
    sets |= {1000 + i: sets[0] for i in range(300)} | {
        2000: {-1},
        2001: {-1},
        2002: {-1, 5},
    }
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    assert_finds_similar_pairs(
        find_similar_sets(frame("owner INT, element INT", rows * 2)), sets
    )


def test_prunes_candidate_pairs_sharing_only_frequent_elements(frame):
    rows = [
        (set_id, element, 200)
        for set_id in range(1, 201)
        for element in [*range(100), *range(100 * set_id, 100 * set_id + 100)]
    ]
    elements_df = frame("owner INT, element INT, size INT", rows)
    assert (
        find_candidate_pairs(elements_df, threshold=0.5, miss_rate=0.01).count()
        < 0.01 * 19_900
    )


def test_similar_gene_sets_on_sample_data(spark, data_dir):
    gene_sets = defaultdict(set)
    for gene in run_sql(NAMED_GENES_SQL, data_dir):
        gene_sets[gene["accession"]].add(gene["gene_name"])
    assert_finds_similar_pairs(similar_gene_sets(spark, data_dir), gene_sets)


def test_salted_join_matches_unsalted_join(frame):
    left_df = frame(
        "key INT, a INT", [(min(i % 9, 3), i) for i in range(40)] + [(None, 0), (7, 0)]
    )
    right_df = frame(
        "key INT, b INT", [(min(i % 7, 3), i) for i in range(50)] + [(None, 0), (8, 0)]
    )
    salted_df = salted_join(left_df, right_df, ["key"], "b", tile_size=4)
    assert sorted(salted_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
