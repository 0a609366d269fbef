"""Tests for benchmark decontamination. Items are synthetic and deliberately corrupted."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxonloom.files import get_folder_size
from taxonloom.llm import qgrams
from taxonloom.llm.decontamination import drop_contaminated, find_contamination
from taxonloom.llm.qgrams import MatchRule, QGramIndex
from taxonloom.workspace import shared_folder

BENCHMARK_SCHEMA = "item_id long, text string"


def min_edit_distance(windows, text):
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    distances = np.zeros((len(windows), len(text) + 1), int)
    for window_chars in zip(*windows):
        substitution_costs = distances[:, :-1] + (
            text_chars != np.array(window_chars)[:, None]
        )
        distances = np.hstack(
            [distances[:, :1] + 1, np.minimum(substitution_costs, distances[:, 1:] + 1)]
        )
        distances = np.minimum.accumulate(distances - offsets, axis=1) + offsets
    return distances.min()


def brute_force(items, text, rule):
    text, *items = (
        " ".join(re.findall(r"[^\W_]+", raw.lower())) for raw in (text, *items)
    )
    edits_by_item = {}
    for item_id, item in enumerate(items):
        width = min(len(item), rule.window)
        edits = min_edit_distance(
            [item[i : i + width] for i in range(len(item) - width + 1)], text
        )
        is_short = len(item) < rule.exact_below
        if f" {item} " in f" {text} " if is_short else edits <= rule.max_edits(width):
            edits_by_item[item_id] = edits
    return edits_by_item


def corrupt_text(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "é"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(40, 15, 4, 12)])
def test_qgram_search_matches_brute_force(prose, rule, monkeypatch):
    monkeypatch.setattr(qgrams, "_CHARS_AT_ONCE", 300)
    rng = random.Random(12)
    items = [prose(n) for n in (1, 2, 5, 14, 25)] + ["ab" * 40]
    texts = []
    for item in items * 25:
        passage = corrupt_text(
            item[rng.choice([0, 0, 9]) :], rng.randrange(len(item) // 4), rng
        )
        texts.append(
            f"{prose(rng.randrange(4))}, {passage.upper()} {prose(rng.randrange(4))}"
        )
    texts += [items[2][:50], items[2][50:], "", "...", "ab" * 500]
    result = QGramIndex(range(len(items)), items, rule).search(texts)
    expected = [brute_force(items, text, rule) for text in texts]
    assert [
        {match.item_id: match.edits for match in matches} for matches in result
    ] == expected
    assert 20 < sum(map(bool, expected)) < len(texts) - 20


@pytest.mark.parametrize("block_chars", [9, 150, 10**6])
def test_handles_edge_cases_for_any_block_size(
    documents, cluttered, prose, block_chars
):
    a = prose(14)
    b = prose(14)
    c = prose(30)
    long_text = prose(150_000)
    items = [
        (2, a),
        (2, a),
        (1, b),
        (None, c),
        (3, None),
        (4, ""),
        (5, "the"),
        (6, "-" * 40),
    ]
    rows = [
        (1, f"é😀 {a}! {b}"),
        (2, f"{long_text} {b}"),
        (3, long_text),
        (4, None),
        (5, "the"),
        (6, a[:60]),
    ]
    docs_df = documents([*rows, (None, c[70:190]), rows[0]])
    result = find_contamination(
        docs_df, cluttered(BENCHMARK_SCHEMA, items), block_chars=block_chars
    )
    result = result.sort("doc_id").collect()
    assert [row.contaminated for row in result] == [True] * 4 + [
        False,
        False,
        True,
        False,
    ]
    assert result[0].matches[0][:2] == (None, 0)
    assert (
        result[1].matches
        == result[2].matches
        == [(1, 0, len(rows[0][1])), (2, 0, 3 + len(a))]
    )
    assert result[3].matches == [(1, 0, len(rows[1][1]))]


def test_finds_passage_at_any_offset_in_item():
    item = "".join(random.Random(5).choices("abcdefghijklmnop", k=300))
    passages = [
        re.sub("(.{9}).", r"\1x", item[start : start + 100]) for start in range(201)
    ]
    result = QGramIndex([1], [item], MatchRule()).search(passages)
    assert [[match.edits for match in matches] for matches in result] == [[10]] * 201


def test_short_item_requires_exact_whole_word_match():
    index = QGramIndex(
        [1, 2], ["What is 17 times 23?", "what is 17 TIMES 23"], MatchRule()
    )
    texts = [
        "So: what is 17 times 23? Easy.",
        "Somewhat is 17 times 23",
        "What is 17 times 234",
    ]
    assert index.search(texts) == [[(1, 0, 23), (2, 0, 23)], [], []]


def test_multi_block_benchmark_scans_corpus_once(spark, documents, frame, prose):
    items = [prose(20) for _ in range(10)]
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(lambda: not rows_read.add(1), "boolean").asNondeterministic()
    docs_df = documents(enumerate(items)).filter(count_row_udf())
    result_df = find_contamination(
        docs_df, frame(BENCHMARK_SCHEMA, list(enumerate(items))), block_chars=139
    )
    assert sorted(result_df.collect()) == [(i, True, [(i, 0, 100)]) for i in range(10)]
    assert rows_read.value == 10


def test_drop_contaminated_preserves_clean_rows(documents, cluttered, prose):
    item = prose(20)
    docs_df = documents([(1, item), (1, prose(20)), (None, None)])
    clean_df = drop_contaminated(docs_df, cluttered(BENCHMARK_SCHEMA, [(1, item)]))
    assert clean_df.collect() == docs_df.collect()[1:]
    assert drop_contaminated(docs_df, cluttered(BENCHMARK_SCHEMA, [])).count() == 3
    assert (
        drop_contaminated(
            documents([]), cluttered(BENCHMARK_SCHEMA, [(1, item)])
        ).count()
        == 0
    )


def test_multi_block_benchmark_does_not_materialize_corpus(
    spark, documents, frame, prose
):
    items = [prose(20) for _ in range(3)]
    clean_rows = [(0, prose(100_000)), (None, None)]
    contaminated_rows = [(0, f"{prose(30_000)} {item}") for item in items]
    docs_df = documents(clean_rows + 2 * contaminated_rows)
    benchmark_df = frame(BENCHMARK_SCHEMA, list(enumerate(items)))
    bytes_before = get_folder_size(spark, shared_folder(spark))
    result = drop_contaminated(docs_df, benchmark_df, block_chars=8).collect()
    assert len(result) == 2 and set(result) == set(docs_df.collect()[:2])
    assert (
        get_folder_size(spark, shared_folder(spark)) - bytes_before
        < len(clean_rows[0][1]) / 10
    )


def test_rejects_rule_with_non_positive_qgram_lemma_bound():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(q=12)
