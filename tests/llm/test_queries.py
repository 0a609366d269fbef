"""Tests for the built-in corpus queries, run against the sample tables."""

import base64
import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

from taxonloom.llm import queries
from taxonloom.llm.shingles import SimilarityConfig
from taxonloom.llm.tables import read_table
from tests.comparing import collect_by_key
from tests.llm import test_near_duplicates, test_personal_data


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return collect_by_key(
        read_table(spark, data_dir, "documents").sort("doc_id"), "doc_id"
    )


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return collect_by_key(read_table(spark, data_dir, "pages"), "page_id")


def test_source_mix(spark, data_dir, docs):
    plan = collect_by_key(queries.source_mix(spark, data_dir), "doc_id")
    totals = Counter()
    for doc_id, doc in docs.items():
        assert (
            plan[doc_id].size
            == len(doc.text.encode().split())
            >= plan[doc_id].taken / 2
        )
        totals[doc.source] += plan[doc_id].taken
    assert dict(totals) == pytest.approx(
        {row.source: row.target for row in plan.values()}, rel=0.03
    )


def test_nearest_vectors(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert (
        sorted(queries.nearest_vectors(spark, data_dir).collect())
        == sorted(expected)
        != []
    )


def test_personal_data_spans(spark, data_dir, docs):
    actual = collect_by_key(queries.personal_data_spans(spark, data_dir), "doc_id")
    for doc_id, doc in docs.items():
        base = [
            ":".join(map(str, span))
            for span in test_personal_data.reference_spans(doc.text)
        ]
        assert (
            actual[doc_id].base_sha256
            == hashlib.sha256(",".join(base).encode()).hexdigest()
        )
        assert sum(actual[doc_id][1:5]) == len(base)
        secrets = [
            f"secret:{m.start()}:{m.end()}"
            for m in re.finditer("[0-9a-f]{40}", doc.text)
        ]
        assert {*base, *secrets} <= set(actual[doc_id].spans.split(","))


def test_archived_pages(spark, data_dir, pages):
    records = collect_by_key(queries.archived_pages(spark, data_dir), "page_id")
    first_ids = {}
    assert len({record.record_id for record in records.values()}) == len(pages)
    for page_id, page in sorted(pages.items()):
        payload = page.html.encode()
        first_id = first_ids.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert records[page_id][1:5] == (len(payload), digest, *type_and_ref)


def test_near_duplicate_groups(spark, data_dir, docs):
    texts = [doc.text for doc in docs.values()]
    expected = test_near_duplicates.brute_force(texts, SimilarityConfig(3, 85))
    assert sorted(queries.near_duplicate_groups(spark, data_dir).collect()) == expected


def test_document_languages(spark, data_dir, docs):
    held_out = queries.document_languages(spark, data_dir).filter("held_out").collect()
    assert sum(row.lang_pred == docs[row.doc_id].lang for row in held_out) > 0.98 * len(
        held_out
    )


def test_toxicity_scores(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion = Counter(labelled_df.select("toxic", "predicted").collect())
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_benchmark_contamination(spark, data_dir, docs):
    items = [
        item.text.lower() for item in read_table(spark, data_dir, "benchmark").collect()
    ]
    expected_ids = {
        i for i, doc in docs.items() if any(item in doc.text.lower() for item in items)
    }
    contaminated_df = queries.benchmark_contamination(spark, data_dir).filter(
        "contaminated"
    )
    assert set(collect_by_key(contaminated_df, "doc_id")) == expected_ids != set()


def test_page_texts(spark, data_dir, pages):
    texts = collect_by_key(queries.page_texts(spark, data_dir), "page_id")
    for page_id, page in pages.items():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page.html)[0]
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert texts[page_id][1:4] == (page.url, expected, len(expected))


def test_balanced_shards(spark, data_dir, docs):
    assignments = collect_by_key(queries.balanced_shards(spark, data_dir), "doc_id")
    sizes = Counter()
    for doc_id, doc in docs.items():
        data = doc.text.encode()
        assert assignments[doc_id][1:4] == (len(data) + 8, zlib.crc32(data), "bytes")
        sizes[assignments[doc_id].shard] += len(data) + 8
    n_rows = Counter(row.shard for row in assignments.values())
    max_doc_size = max(row.size for row in assignments.values())
    slots = [(shard, slot) for shard in range(24) for slot in range(n_rows[shard])]
    assert sorted((row.shard, row.slot) for row in assignments.values()) == slots
    assert all(
        abs(sizes[shard] - sizes.total() / 24) <= max_doc_size for shard in range(24)
    )
