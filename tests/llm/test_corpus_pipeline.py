"""Tests for the corpus pipeline stages. The toxic word and the email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxonloom.llm.tables import DOCUMENT_COLUMNS
from taxonloom.sources.releases import Dataset
from taxonloom.workspace import materialize

TOXIC = set(range(0, 120, 4))
COPY = 200
LEAK = 201
PRIVATE = 202


@pytest.fixture
def corpus(documents, frame, prose, tmp_path):
    """Write input tables with one case per stage plus edge cases, and return their directory."""
    benchmark_text = prose(20)
    rows = [
        (i, f"{prose(30)} {'snorgle' * (i in TOXIC)} {prose(30)}") for i in range(120)
    ]
    rows += [
        (COPY, rows[1][1] + " more"),
        (LEAK, f"{prose(9)} {benchmark_text}"),
        (PRIVATE, "a@b.org hi"),
    ]
    rows = [(i, text, "en", f"source{i % 3}", len(text)) for i, text in rows]
    rows += [(300, None), (301, ""), (None, prose(9)), (302, prose(50_000)), rows[2]]
    tables = {
        "documents": documents(rows),
        "labels": frame(
            "doc_id long, toxic int", [(i, int(i in TOXIC)) for i in range(100)]
        ),
        "benchmark": frame("item_id long, text string", [(1, benchmark_text)]),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_changes_only_targeted_documents(spark, corpus, monkeypatch):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    snapshots = [docs_df.select(*DOCUMENT_COLUMNS).collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == list(
            zip(DOCUMENT_COLUMNS, ["bigint", *["string"] * 3, "bigint"])
        )
        snapshots.append(docs_df.collect())

    changed_ids = [
        {row.doc_id for row in set(a) - set(b)}
        for a, b in zip(snapshots, snapshots[1:])
    ]
    assert changed_ids == [TOXIC, {COPY}, {LEAK}, {PRIVATE}]
    assert list(map(len, snapshots)) == [128, 98, 96, 95, 95]
    assert (PRIVATE, "[EMAIL] hi", "en", "source1", 10) in snapshots[-1]

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", "--data", corpus, "--output", corpus]
    )
    corpus_pipeline.main()
    mixed_rows = Dataset(spark, corpus).release().read("training_mix").collect()
    assert {row[:-1] for row in mixed_rows} <= set(snapshots[-1])
    assert {row.epoch for row in mixed_rows} == {1, 2} and len(set(mixed_rows)) == len(
        mixed_rows
    ) > 95


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, documents, corpus, stage):
    result_df = stage(spark, documents([]), corpus)
    assert tuple(result_df.columns[:5]) == DOCUMENT_COLUMNS and result_df.count() == 0


def test_empty_tables_produce_empty_mix(spark, documents, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = documents([]).withColumns({"item_id": F.lit(1), "toxic": F.lit(1)})
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
