"""Tests for table and search index sinks, focusing on interruptions and retries."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from taxonloom.plans import upserts
from taxonloom.plans.rollup import DOCUMENTS
from taxonloom.sinks.dataset import publish
from tests.builders import day, line, page, run, sample, taxon

LOAD_TIME = datetime(2025, 3, 1, 0, 30, 59, tzinfo=timezone(timedelta(hours=1)))


def test_run_upsert_ignores_stale_reports_and_is_idempotent(land, tmp_path):
    dates = {
        "newer": "2024-03-01",
        "same": "2024-02-01",
        "older": "2024-01-01",
        "undated": "",
    }
    updates = [
        {"run_accession": name, "last_updated": last_updated, "base_count": "2"}
        for name, last_updated in {**dates, "new": ""}.items()
    ]
    landing = land(
        read_runs=[
            run(name, last_updated="2024-02-01", base_count="1")
            for name in [*dates, "R"]
        ],
        api_pages=[page("read_run", "ST1", updates)],
    )
    for _ in range(2):
        table = upserts.open_run_table(landing, str(tmp_path))
        upserts.upsert_run_reports(table, landing.read("api_pages"), str(tmp_path))
        base_counts = dict(table.read().select("run_accession", "base_count").collect())
        assert base_counts == {
            "newer": 2,
            "same": 2,
            "older": 1,
            "undated": 1,
            "new": 2,
            "R": 1,
        }


def test_species_refresh_handles_taxon_reassignment_and_is_idempotent(
    spark, land, tmp_path
):
    landing = land(
        samples=[sample("moves", 1), sample("stays", 2), sample("apart", 3)],
        sample_lines=[
            line(sample("moves", 2, updated_at=day(1))),
            line(sample("new", 4)),
        ],
        taxon_xml=[taxon(tax_id) for tax_id in range(1, 5)],
    )
    first_run_changes = {1: "removed", 2: "changed", 3: "same", 4: "added"}
    for expected in (first_run_changes, dict.fromkeys([2, 3, 4], "same")):
        changes_df = upserts.refresh_species(landing, str(tmp_path))
        assert dict(changes_df.select("tax_id", "change").collect()) == expected
        species_df = upserts.open_species_table(spark, str(tmp_path)).read()
        assert dict(species_df.select("tax_id", "n_members").collect()) == {
            2: 2,
            3: 1,
            4: 1,
        }


@pytest.fixture
def documents(spark):
    """Return ten documents in two of four partitions, with a large payload for ID 7."""
    text_col = F.repeat(F.lit("é"), F.when(F.col("id") == 7, 500).otherwise(1))
    return (
        spark.range(0, 20, numPartitions=4)
        .filter("id < 10")
        .select(F.col("id").cast("string"), F.to_json(F.struct(text_col.alias("text"))))
        .toDF("doc_id", "document")
    )
