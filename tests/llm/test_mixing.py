"""Tests for mixing sources according to target weights."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from taxonloom.llm.mixing import (
    MixConfig,
    allocate_targets,
    mix_documents,
    named_weights,
    plan_mix,
    repeating_weights,
)

RECIPE = MixConfig(repeating_weights([5, 2, 1]))


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (0.1, [20 * 5 / 8, 20 * 2 / 8, 20 / 8, 0, 0]),
        (0.5, [20, 80 * 2 / 3, 80 / 3, 0, 0]),
        (0.7, [20, 60, 60, 0, 0]),
        (5.0, [20, 60, 200, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(frame, budget, expected):
    rows = [
        ("a", 10, 5.0),
        ("b", 30, 2.0),
        ("c", 100, 1.0),
        ("d", 60, 0.0),
        ("e", 0, 9.0),
    ]
    sources_df = frame("source string, source_size long, weight double", rows)
    allocations = (
        allocate_targets(sources_df, budget, max_epochs=2).sort("source").collect()
    )
    assert [row.target for row in allocations] == pytest.approx(expected)


def test_plan_approximates_targets_regardless_of_partitioning(documents):
    rng = random.Random(1)
    sources = ["b", "B", "é", None, "B", "B"]
    rows = [(i, "w " * rng.randrange(1, 90), "en", sources[i % 6]) for i in range(900)]
    rows.append((900, "long " * 3_000, "en", "b"))
    plan = plan_mix(documents(rows), RECIPE).sort("doc_id").collect()
    assert (
        plan
        == plan_mix(documents(rows[::-1]).repartition(5), RECIPE)
        .sort("doc_id")
        .collect()
    )

    targets = {row.source: row.target for row in plan}
    sizes = Counter()
    sampled_sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.repeats
        assert row.repeats <= 2 and abs(row.repeats - row.target / row.source_size) < 1
    assert sum(targets.values()) == pytest.approx(1.5 * sizes.total())
    assert targets[None] == 2 * sizes[None] and targets["B"] == pytest.approx(
        5 * targets["é"]
    )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)


def test_mix_matches_plan_on_edge_cases(documents):
    rows = [
        (1, None),
        (2, ""),
        (3, " a\tb\x0bc d "),
        (None, "x y"),
        (4, "same"),
        (4, "same"),
    ]
    docs_df = documents([*rows, (5, "word " * 300_000, None, "large")])
    config = MixConfig(named_weights({None: 1, "large": 1}), budget=2)
    plan = plan_mix(docs_df, config).collect()
    assert sorted(row.size for row in plan) == [0, 0, 1, 1, 2, 3, 300_000]
    assert {row.repeats for row in plan} == {2}

    mixed_df = mix_documents(docs_df, config)
    assert set(mixed_df.columns) == set(docs_df.columns)
    mixed_rows = mixed_df.select("doc_id", "epoch", "draw").collect()
    assert Counter(mixed_rows) == Counter(
        (row.doc_id, epoch, "extra") for row in plan for epoch in (1, 2)
    )


def reference_partial_epoch(sizes, budget):
    """Return the indices sampled for the partial epoch, given document sizes in seeded order."""
    cutoff = sum(total <= budget for total in accumulate(sizes))
    gap = budget - sum(sizes[:cutoff])
    candidates = [i for i in range(cutoff, len(sizes)) if sizes[i] <= gap]
    top_up = [
        i
        for i, total in zip(candidates, accumulate(sizes[i] for i in candidates))
        if total <= gap
    ]
    remaining = gap - sum(sizes[i] for i in top_up)
    alternatives = (
        (abs(remaining - sizes[i]), [i])
        for i in set(range(cutoff, len(sizes))) - set(top_up)
    )
    error, extra = min((remaining, []), *alternatives)
    return {
        *range(cutoff),
        *(top_up + extra if error <= sizes[cutoff] - gap else [cutoff]),
    }


def test_partial_epoch_sampling_matches_reference(documents):
    rng = random.Random(2)
    sizes = {
        f"mixed{n}": [int(rng.paretovariate(0.9)) for _ in range(n)]
        for n in range(1, 40)
    }
    sizes |= {f"lopsided{n}": [1] * 900 + [3000] for n in range(8)}
    doc_specs = [(source, n) for source, doc_sizes in sizes.items() for n in doc_sizes]
    docs_df = documents(
        (i, "w " * n, None, source) for i, (source, n) in enumerate(doc_specs)
    )
    config = MixConfig(
        lambda sources_df: sources_df.withColumn("weight", F.col("source_size")), 0.125
    )
    sort_keys_df = docs_df.select(
        "doc_id", F.xxhash64(F.lit(0), "doc_id", "text").alias("draw")
    )
    plan = (
        plan_mix(docs_df, config)
        .join(sort_keys_df, "doc_id")
        .sort("source", "draw")
        .collect()
    )

    assert len(plan) == len(doc_specs)
    for source, rows in groupby(plan, lambda row: row.source):
        rows, total = list(rows), sum(sizes[source])
        sampled = reference_partial_epoch([row.size for row in rows], total / 8)
        assert [row[1:6] for row in rows] == [
            (*doc_specs[row.doc_id], total, total / 8, i in sampled)
            for i, row in enumerate(rows)
        ]


def test_partial_epoch_sample_depends_on_seed(documents):
    docs_df = documents((i, "a b c") for i in range(100))
    first_ids, second_ids = (
        {
            row.doc_id
            for row in mix_documents(
                docs_df, MixConfig(RECIPE.weighting, 0.5, 2, seed)
            ).collect()
        }
        for seed in (1, 2)
    )
    assert len(first_ids) == len(second_ids) == 50 and first_ids != second_ids


def test_empty_input_produces_empty_plan(documents):
    assert plan_mix(documents([]), RECIPE).count() == 0
