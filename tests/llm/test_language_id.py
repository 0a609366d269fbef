"""Tests for language identification."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from taxonloom.llm.language_id import train_language_model
from taxonloom.llm.lattice import Lattice, PieceTrie
from taxonloom.llm.queries import PIECE_VOCABULARY
from taxonloom.llm.vocabularies import Vocabulary

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbbb"]
PROBABILITIES = np.array([0.3, 0.2, 0.2, 0.1, 0.15, 0.05])
SYLLABLES = {
    "aa": "the ing and wh th",
    "bb": "sch ung ein keit ü",
    "cc": "да не то ли ов",
}


def segmentations(word):
    if not word:
        yield []
    for i, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([i, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_sums_over_all_segmentations():
    rng = random.Random(9)
    words = [bytes(rng.choices(b"ab", k=rng.randrange(1, 12))) for _ in range(60)]
    likelihoods, counts = [], np.zeros(len(PIECES))
    for frequency, word in enumerate(words, 1):
        paths = [(path, math.prod(PROBABILITIES[path])) for path in segmentations(word)]
        likelihoods.append(sum(p for _, p in paths))
        for path, p in paths:
            np.add.at(counts, path, frequency * p / likelihoods[-1])

    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    log_probs = np.log(PROBABILITIES)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(log_probs, np.arange(1, 61)) == pytest.approx(counts)


def reference_log_likelihood(word, log_probs):
    forward = [0.0]
    for end in range(1, len(word) + 1):
        starts = (i for i in range(max(0, end - 50), end) if word[i:end] in log_probs)
        path_scores = [forward[i] + log_probs[word[i:end]] for i in starts]
        forward.append(np.logaddexp.reduce(path_scores))
    return forward[-1]


@pytest.mark.parametrize("n_words", [1, 30])
def test_lattice_sums_over_all_segmentations_of_long_words(n_words):
    words = [b"b" + b"ab" * (600 + 9 * i) for i in range(n_words)]
    log_probs = np.log(PROBABILITIES)
    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    expected = [
        reference_log_likelihood(word, dict(zip(PIECES, log_probs))) for word in words
    ]
    assert lattice.log_likelihoods(log_probs) == pytest.approx(expected)
    n_bytes = lattice.expected_counts(log_probs, np.ones(n_words)) @ list(
        map(len, PIECES)
    )
    assert n_bytes == pytest.approx(sum(map(len, words)))


@pytest.fixture(scope="module")
def pieces():
    return Vocabulary.load(PIECE_VOCABULARY).pieces()


def test_identifies_unseen_texts_and_edge_cases(documents, pieces):
    rng = random.Random(10)

    def generate_text(lang, n_words):
        return " ".join(
            "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
        )

    train_rows = [
        (None, generate_text(lang, 30), lang) for lang in SYLLABLES for _ in range(10)
    ]
    train_rows += [
        (1, generate_text("bb", 500), None),
        (2, None, "aa"),
        (3, " ", "wordless"),
    ]
    model = train_language_model(documents(train_rows), pieces)
    assert model.languages == ("aa", "bb", "cc")

    cases = [(generate_text(lang, 3), lang) for lang in SYLLABLES for _ in range(20)]
    cases += [
        (generate_text("cc", 5).upper(), "cc"),
        (f"{generate_text('aa', 20_000)} {generate_text('bb', 90_000)}", "bb"),
    ]
    cases += [
        ("дане" * 50_000, "cc"),
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        cases[0],
    ]
    docs_df = documents((i, text, "misleading") for i, (text, _) in enumerate(cases))
    predictions = model.identify(docs_df).sort("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    assert model.identify(documents([(None, None)])).collect() == [(None, "und", 0.0)]
    assert model.identify(documents([])).count() == 0


def test_score_matches_forward_algorithm_posterior(documents, pieces):
    train_rows = [
        (1, "the then there ether", "x"),
        (2, "the them these other thee", "y"),
    ]
    model = train_language_model(documents(train_rows), pieces, n_steps=1)
    texts = ["the", "The thee", "he the"]
    for text, prediction in zip(
        texts, model.identify(documents(enumerate(texts))).collect()
    ):
        words = [b" " + word for word in text.lower().encode().split()]
        lang_log_probs = (dict(zip(pieces, row)) for row in model.log_probabilities)
        log_likelihoods = [
            sum(reference_log_likelihood(word, log_probs) for word in words)
            for log_probs in lang_log_probs
        ]
        odds = np.exp(log_likelihoods) * [4, 5]
        assert prediction[1:] == (
            "xy"[odds.argmax()],
            pytest.approx(odds.max() / odds.sum()),
        )


def test_breaks_language_ties_alphabetically(documents, pieces):
    docs_df = documents([(1, "same", "y"), (1, "same", "x")])
    predictions = (
        train_language_model(docs_df, pieces, n_steps=1).identify(docs_df).collect()
    )
    assert predictions == [(1, "x", 0.5)] * 2


def test_predicts_undetermined_without_training_data(documents, pieces):
    model = train_language_model(documents([]), pieces)
    assert model.identify(documents([(1, "words")])).collect() == [(1, "und", 0.0)]
