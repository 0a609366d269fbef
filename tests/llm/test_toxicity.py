"""Tests for toxic span detection and toxicity scoring. All insults are synthetic."""

import random
import re
from itertools import groupby, product

import numpy as np
import pytest

from taxonloom.llm.chain import compute_marginals
from taxonloom.llm.toxicity import THRESHOLD, train_toxicity_model

INSULTS = ["snorgle", "blörfing twerp", "grumkin"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("n", [0, 1, 2, 7, 10])
def test_marginals_match_brute_force(n):
    emissions = np.random.default_rng(n).normal(0, 2, n)
    has_previous = ~np.isin(np.arange(n), [0, 4, 5])
    tags = np.array(list(product([0, 1], repeat=n)))
    pairs = tags * np.roll(tags, 1, axis=1) * has_previous
    weights = np.exp(tags @ emissions + 1.7 * pairs.sum(axis=1))
    unary, pairwise = compute_marginals(emissions, 1.7, has_previous)
    assert unary == pytest.approx(weights @ tags / weights.sum())
    assert pairwise == pytest.approx(weights @ pairs / weights.sum())


def test_marginals_are_numerically_stable_on_long_chain_with_extreme_scores():
    emissions = np.repeat([500.0, -500.0], 200_000)
    unary, _ = compute_marginals(emissions, 8.0, np.arange(len(emissions)) > 0)
    assert np.allclose(unary, emissions > 0)


@pytest.fixture
def corpus(prose):
    rng = random.Random(11)

    def generate_text(is_toxic):
        insults = rng.choices(INSULTS, k=rng.randrange(1, 4) * is_toxic)
        return " ".join(
            f"{prose(rng.randrange(3, 30))} {word}" for word in [*insults, "end."]
        )

    return [(i, generate_text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]


def test_predicts_scores_and_spans_for_unseen_documents(
    documents, cluttered, corpus, prose
):
    labels = [(i, label) for i, _, label in corpus[:300]] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    long_text = f"{prose(60_000)} snorgle {prose(9)} grumkin"
    edge_cases = [(500, None), (501, ""), (502, "é😀 ok, BLÖRFING twerp! ok")]
    edge_cases += [(503, long_text), (504, long_text[:-99])]
    docs_df = documents(
        [row[:2] for row in corpus] + edge_cases + [(None, "«grumkin»")] * 2
    )
    model = train_toxicity_model(docs_df, cluttered(LABELS_SCHEMA, [*labels, (500, 1)]))

    scored = model.score(docs_df).collect()
    assert len(scored) == 407 and all(0 <= row.score <= 1 for row in scored)
    toxic_ids = {row.doc_id for row in scored if row.score >= THRESHOLD}
    assert toxic_ids == {i for i, _, label in corpus if label} | {502, 503, None}
    by_id = {row.doc_id: row for row in scored}
    assert by_id[500][1:] == by_id[501][1:] == (0.0, [])
    assert [span[:2] for span in by_id[502].spans] == [(7, 21)]
    assert [long_text[span.start : span.end] for span in by_id[503].spans] == [
        "snorgle",
        "grumkin",
    ]

    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns
    assert {row.doc_id for row in non_toxic_df.select("doc_id").collect()} == set(
        by_id
    ) - toxic_ids
    assert model.score(documents([])).count() == 0


def reference_prediction(model, text):
    """Compute the expected score and spans for a short text by enumerating all tag sequences."""
    tagger = model.tagger
    tokens = list(re.finditer(r"\w+", text))
    weights = dict(zip(tagger.known.to_pylist(), tagger.weights.T))
    words = [None, *(token[0].lower() for token in tokens), None]
    emissions = []
    for prev_word, word, next_word in zip(words, words[1:], words[2:]):
        features = enumerate([word, word[:5], word[-5:], prev_word, next_word])
        feature_score = sum(
            weights[feature][i] for i, feature in features if feature in weights
        )
        emissions.append(feature_score + tagger.bias - 6)

    tags = np.array(list(product([0, 1], repeat=len(tokens))))
    odds = np.exp(
        tags @ emissions + tagger.coupling * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
    )
    marginals = odds @ tags / odds.sum()
    # Below 100 tokens, the density feature equals the mass feature, so the value is used twice.
    log_mass = np.log1p(marginals @ marginals)
    score = 1 / (
        1 + np.exp(-model.calibration @ [1, marginals.max(), log_mass, log_mass])
    )
    groups = groupby(range(len(tokens)), lambda i: marginals[i] >= 0.5)
    runs = [list(run) for is_toxic, run in groups if is_toxic]
    return score, [
        (tokens[r[0]].start(), tokens[r[-1]].end(), marginals[r].max()) for r in runs
    ]


def test_scores_and_spans_match_brute_force(documents, frame, corpus, prose):
    labels_df = frame(LABELS_SCHEMA, [row[::2] for row in corpus])
    model = train_toxicity_model(documents(row[:2] for row in corpus), labels_df)
    rng = random.Random(3)
    words = [*INSULTS, "SNORGLED", "end.", "é", *prose(12).split()]
    texts = [
        rng.choice([" ", ", "]).join(rng.choices(words, k=1 + i % 7)) for i in range(80)
    ]

    scored = model.score(documents(enumerate(texts))).collect()
    assert len(scored) == len(texts) and {0, 1, 2} <= {len(row.spans) for row in scored}
    for doc_id, score, spans in scored:
        expected_score, expected_spans = reference_prediction(model, texts[doc_id])
        assert score == pytest.approx(expected_score)
        assert np.array(spans) == pytest.approx(np.array(expected_spans))


def test_training_sample_respects_document_and_byte_limits(documents, frame, corpus):
    docs_df = documents(row[:2] for row in corpus)
    labels_df = frame(LABELS_SCHEMA, [r[::2] for r in corpus])
    full_size, doc_limited_size, byte_limited_size = (
        len(train_toxicity_model(docs_df, labels_df, **limits).tagger.known)
        for limits in ({}, {"max_documents": 30}, {"max_bytes": 9000})
    )
    assert 0 < doc_limited_size < full_size and 0 < byte_limited_size < full_size


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(2, 1)]])
def test_scores_are_zero_without_toxic_training_tokens(documents, frame, marks):
    docs_df = documents([(1, "some words"), (2, "?!")])
    scores_df = train_toxicity_model(docs_df, frame(LABELS_SCHEMA, marks)).score(
        docs_df
    )
    assert [row.score for row in scores_df.collect()] == [0, 0]
