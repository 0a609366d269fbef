"""Tests for near-duplicate clustering and deduplication."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from taxonloom.llm import near_duplicates
from taxonloom.llm.components import label_components
from taxonloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from taxonloom.llm.shingles import SimilarityConfig


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def is_near_duplicate(a, b, min_percent):
    return bool(a) and 100 * len(a & b) >= min_percent * len(a | b)


def brute_force(texts, config):
    shingles = [shingle_set(text, config.shingle_words) for text in texts]
    labels = list(range(len(shingles)))
    for i, j in combinations(labels[:], 2):
        if labels[i] != labels[j] and is_near_duplicate(
            shingles[i], shingles[j], config.min_percent
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(3, 85)])
def test_clusters_match_brute_force(documents, prose, similarity):
    rng = random.Random(6)
    base_text = prose(120)
    prefix = prose(60)
    long_text = prose(40_000)
    words = prose(400).split()
    texts = [apply_random_edits(base_text, rng.randrange(6), rng) for _ in range(150)]
    texts += [" ".join(words[i : i + 80]) for i in range(0, 300, 5)]
    texts += [f"{prefix} {prose(rng.randrange(1, 25))}" for _ in range(80)]
    texts += [
        long_text,
        apply_random_edits(long_text, 200, rng),
        base_text.upper().replace(" ", "\t\n"),
        prose(50),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE  two",
        "two one",
        "É",
        "é",
        "a " * 9,
        "a " * 7,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(enumerate(texts)), similarity, tile_rows=16
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(texts, similarity)


def test_star_shaped_cluster_avoids_all_pairs_comparison(documents, monkeypatch):
    def spy_pairs_across(bucketed_df, *args):
        component_counts.append(bucketed_df.select("component").distinct().count())
        return real_pairs_across(bucketed_df, *args)

    component_counts = []
    real_pairs_across = near_duplicates._pairs_across
    monkeypatch.setattr(near_duplicates, "_pairs_across", spy_pairs_across)
    original = " ".join(f"w{i}" for i in range(90))
    texts = [original + "".join(f" own{n}-{i}" for i in range(10)) for n in range(1500)]
    result_df = find_near_duplicates(
        documents(enumerate([*texts, original])), SimilarityConfig(1, 85), 24
    )
    assert {row.component_id for row in result_df.collect()} == {0}
    assert component_counts[0] > 1400 and component_counts[-1] < 75


def test_templated_documents_below_threshold_avoid_all_pairs_comparison(
    documents, monkeypatch
):
    def spy_pairs_across(bucketed_df, *args):
        row_counts.append(bucketed_df.count())
        return real_pairs_across(bucketed_df, *args)

    row_counts = []
    real_pairs_across = near_duplicates._pairs_across
    monkeypatch.setattr(near_duplicates, "_pairs_across", spy_pairs_across)
    template = " ".join(f"w{i}" for i in range(70))
    texts = [template + "".join(f" own{n}-{i}" for i in range(30)) for n in range(2000)]
    texts += [text + " more" for text in texts[:10]]
    duplicates_df = find_near_duplicates(
        documents(enumerate(texts)), SimilarityConfig(3, 85)
    ).filter("NOT kept")
    assert sorted(duplicates_df["doc_id", "component_id"].collect()) == [
        (2000 + i, i) for i in range(10)
    ]
    assert max(row_counts) <= 20


def test_similarity_threshold_is_inclusive_and_exact(documents):
    texts = []
    for group in range(40):
        words = [f"w{group}-{i}" for i in range(100)]
        texts += [" ".join(words), " ".join(words[:85]), " ".join(words[16:])]
    result = find_near_duplicates(
        documents(enumerate(texts)), SimilarityConfig(1, 85)
    ).collect()
    assert sorted(row.doc_id for row in result if not row.kept) == list(
        range(1, 120, 3)
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(documents, prose):
    rng = random.Random(8)
    base_words = prose(290).split()
    config = SimilarityConfig(3, 85)
    texts = [
        apply_random_edits(" ".join(base_words[: rng.randrange(230, 290)]), i % 12, rng)
        for i in range(60)
    ]
    sketches_df = documents(enumerate(texts)).select("doc_id", config.sketch("text"))
    pairs_df = sketches_df.toDF("i", "a").join(
        sketches_df.toDF("j", "b"), F.col("i") < F.col("j")
    )
    candidate_pairs = (
        pairs_df.filter(config.may_link(F.col("a"), F.col("b")))
        .select("i", "j")
        .collect()
    )
    shingles = [shingle_set(text, 3) for text in texts]
    duplicate_pairs, similar_pairs = (
        {
            (i, j)
            for i, j in combinations(range(60), 2)
            if is_near_duplicate(shingles[i], shingles[j], percent)
        }
        for percent in (85, 75)
    )
    assert duplicate_pairs and duplicate_pairs <= set(candidate_pairs) <= similar_pairs


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(documents, prose):
    a, b, c = prose(50), prose(50), prose(50)
    rows = [
        (5, a),
        (5, a),
        (6, a + " more"),
        (None, a),
        (None, b),
        (6, c),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert deduped_df.select("doc_id", "text").sort("doc_id").collect() == [
        rows[4],
        rows[0],
        *rows[5:],
    ]


@pytest.mark.parametrize("max_task_links", [0, 30, 10**6])
def test_connected_components_are_independent_of_max_task_links(frame, max_task_links):
    chain = [(i, i + 1) for i in range(199)]
    star = [(i, 250) for i in range(200, 400) if i != 250]
    edges_df = frame("node long, other long", [*chain, *star, (400, 401), (401, 400)])
    labels = dict(label_components(edges_df, max_task_links).collect())
    assert len(labels) == 402 and len(set(labels.values())) == 3
    assert all(node // 200 == label // 200 for node, label in labels.items())


def test_empty_input_produces_no_rows(documents):
    assert find_near_duplicates(documents([])).count() == 0


def test_lsh_tensoring_uses_fewer_hashes_than_tables():
    config = SimilarityConfig(3, 85)
    n_tables = config.n_halves * (config.n_halves - 1) // 2
    assert (config.n_halves * config.hashes_per_half, n_tables) == (80, 190)
    with pytest.raises(ValueError):
        SimilarityConfig(min_percent=20)
