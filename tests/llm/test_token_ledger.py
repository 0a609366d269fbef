"""Tests for token totals maintained incrementally from signed deltas."""

from collections import Counter

import pytest

from taxonloom.llm.token_ledger import TokenLedger
from taxonloom.llm.vocabularies import Vocabulary


@pytest.fixture(scope="module")
def ranks():
    return Vocabulary.load("byte_bpe_50k.tiktoken")


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "token-ledger"))


def tokens_by_group(totals_df):
    return {
        (row.source, row.lang, row.tokenizer): row.n_tokens
        for row in totals_df.collect()
    }


def recount_tokens(rows, vocabulary):
    count_tokens = vocabulary.counter()
    totals = Counter()
    for _, text, lang, source in rows:
        totals[source, lang, vocabulary.version] += count_tokens(text or "")
    return dict(totals)


def test_vocabulary_formats_count_full_text_without_special_tokens(ranks):
    text = "Hello wörld 😀 <|endoftext|>\n\n" * 2000
    assert ranks.counter()("Hello world") == 2
    assert ranks.counter()(text) == Vocabulary.load("byte_bpe_50k.json").counter()(text)
    with pytest.raises(ValueError):
        Vocabulary("words.txt", b"").counter()


@pytest.mark.parametrize("run", ["a", " ", "\n", "7"])
def test_counts_tokens_in_long_run_of_repeated_characters(ranks, run):
    assert 10_000 < ranks.counter()(run * 1_500_000 + "x") <= 1_500_001


def test_totals_match_recount_after_inserts_updates_and_deletes(
    ledger, documents, ranks
):
    retained = [
        (1, "one two", "en", "a"),
        (2, None, None, None),
        (3, "long " * 200_000, "en", "a"),
    ]
    removed = [
        (4, "gone", "de", "b"),
        (5, "old", "fr", "c"),
        (5, "old", "fr", "c"),
        (None, "x", "", ""),
    ]
    ledger.commit("first", ranks, documents(retained + removed))
    assert tokens_by_group(ledger.totals()) == recount_tokens(retained + removed, ranks)

    upserts = [(5, "revised and moved", "en", "a"), (6, "", "es", "d")]
    deletes_df = documents([(4,), (4,), (5,), (99,), (None,)])
    ledger.commit("second/batch", ranks, documents(upserts), deletes_df)
    sp_vocab = Vocabulary.load("piece_bpe_32k.model")
    ledger.commit("third", sp_vocab, documents(upserts + removed[:1]))
    expected = recount_tokens(retained + upserts, ranks) | recount_tokens(
        upserts + removed[:1], sp_vocab
    )
    assert tokens_by_group(ledger.totals()) == expected
    doc_counts = ledger.document_counts().collect()
    assert sorted(row.doc_id for row in doc_counts) == [1, 2, 3, 4, 5, 5, 6, 6]
    assert {row.n_documents for row in doc_counts} == {1}


def test_batch_replay_is_idempotent_after_later_commits(ledger, documents, ranks):
    assert ledger.commit("a", ranks, documents([(1, "one")]))
    assert ledger.commit("b", ranks, documents([(1, "one two three")]))
    assert not ledger.commit("a", ranks, documents([(1, "one")]))
    assert ledger.totals().collect() == [(None, None, ranks.version, 1, 3, 13)]


def test_failed_commit_leaves_ledger_unchanged(ledger, documents, ranks, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TokenLedger, "_totals", lambda *_: 1 / 0)
        ledger.commit("a", ranks, documents([(1, "one")]))
    assert ledger.totals().count() == ledger.document_counts().count() == 0
    assert ledger.commit("a", ranks, documents([(1, "one")]))
    assert ledger.totals().first().n_documents == 1


def test_empty_batch_records_only_batch_id(ledger, documents, ranks):
    assert ledger.commit("", ranks, documents([])) and not ledger.commit("", ranks)
    assert ledger.totals().count() == 0


def test_reads_skip_commits_before_latest_snapshot(spark, documents, ranks, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), snapshot_every=2)
    latest_rows = {}
    for n in range(6):
        latest_rows[n % 4] = (n % 4, "word " * n, "en", "a")
        ledger.commit(
            f"{'a long batch id ' * 30}{n}", ranks, documents([latest_rows[n % 4]])
        )
    assert tokens_by_group(ledger.totals()) == recount_tokens(
        latest_rows.values(), ranks
    )
    counts_df = ledger.document_counts()
    assert {int(uri.split("/")[-3][:12]) for uri in counts_df.inputFiles()} == {4, 5}
    assert sorted(counts_df["doc_id", "n_bytes"].collect()) == [
        (0, 20),
        (1, 25),
        (2, 10),
        (3, 15),
    ]
