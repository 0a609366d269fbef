"""Tests that physical query plans scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from taxonloom.execution import join_group_aggregates, unsorted_writes
from taxonloom.operators.annotations import annotation_rows
from taxonloom.operators.species import with_lineage
from taxonloom.operators.taxonomy import parse_lineages
from taxonloom.plans.rollup import DOCUMENTS, Rollup
from taxonloom.queries import (
    assemblies,
    audits,
    geography,
    runs,
    samples,
    species,
    taxonomy,
)
from taxonloom.sinks.dataset import REJECTED_FLAG, Output, publish_with_rejects
from taxonloom.sources.annotation_files import filter_annotation_lines
from taxonloom.sources.landing import Landing
from taxonloom.workspace import materialize
from tests.builders import run, sample, taxon
from tests.pacing import rows_awaiting_output


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        samples.sample_attributes,
        taxonomy.taxon_lineages,
        taxonomy.taxon_ranks,
        geography.coordinate_audit,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, data_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        samples.member_records,
        species.species_tracking,
        runs.study_overlap,
        assemblies.assembly_input_runs,
        audits.organism_name_suggestions,
        geography.nearby_species,
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)


def test_annotations_push_down_filters_and_tokenize_once(spark, data_dir, plan_of):
    lines = filter_annotation_lines(Landing(spark, data_dir).read("annotation_lines"))
    plan = plan_of(
        annotation_rows(lines).where("record_type = 'gene' AND gene_name <> ''")
    )
    assert re.search(r"PushedFilters:.*EqualTo\(record_type,gene\)", plan)
    assert plan.count("split(") == 1 and "Exchange" not in plan


def test_species_summaries_prune_nested_columns_and_avoid_collect_list(
    spark, data_dir, plan_of
):
    plan = plan_of(species.species_tracking(spark, data_dir))
    assert "experiments:array<struct<run_accession:string>>" in plan
    assert not re.search("fastq_ftp|ontology_terms|collect_list", plan)


def test_name_and_host_joins_do_not_shuffle_run_data(spark, data_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(species.build_exported_rollup(session, data_dir).documents)
    exchanges = re.findall(
        r"Exchange\nInput.*?: (.*)\nArguments: hashpartitioning\((\w+)", plan
    )
    assert "organism" in {key for _, key in exchanges}
    assert [key for columns, key in exchanges if "experiment" in columns] == [
        "role",
        "tax_id",
    ]
    assert "sample_archive" not in plan and "link#" not in plan


def test_runs_are_limited_per_sample_before_shuffle(spark, data_dir, plan_of):
    assert "row_number(), 1000, Partial" in plan_of(
        runs.sample_run_lists(spark, data_dir)
    )


def test_group_aggregate_join_splits_skewed_partitions(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id"
    )
    joined = join_group_aggregates(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 90_000
    assert "skew=true" in plan_of(joined)


def test_attribute_changes_broadcasts_neither_table(spark, land, plan_of):
    landing = land(
        samples=[sample("S1", sex="male")], sample_archive=[sample("S1", sex="female")]
    )
    changes = audits.attribute_changes(spark, landing.folder)
    assert changes.collect() == [("S1", "sex", "changed", "male", "female")]
    assert "Broadcast" not in plan_of(changes)


@pytest.fixture
def two_species(spark, land):
    landing = land(
        samples=[sample("S1", 1), sample("S2", 2)], taxon_xml=[taxon(1), taxon(2)]
    )
    return species.build_exported_rollup(spark, landing.folder)


def broadcast_columns(plan):
    inputs = re.findall(r"BroadcastExchange\nInput.*?: (.*)", plan)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_full_documents_broadcast_neither_summaries_nor_lists(two_species, plan_of):
    documents = two_species.documents
    assert sorted(row.tax_id for row in documents.collect()) == [1, 2]
    assert not broadcast_columns(plan_of(documents)) & {"summary", "records"}


def test_document_parts_broadcast_neither_summaries_nor_parts(two_species, plan_of):
    parts = two_species.document_parts_output(max_entries=2).rows
    assert len(parts.collect()) == 4
    assert not broadcast_columns(plan_of(parts)) & {"summary", "part"}


def test_lineage_join_does_not_broadcast(land, frame, plan_of):
    lineages = parse_lineages(
        land(taxon_xml=[taxon(1, genus="Name")]).read("taxon_xml")
    )
    joined = with_lineage(frame("tax_id LONG", [(1,), (2,)]), lineages)
    assert sorted(row[:2] for row in joined.collect()) == [(1, "ok"), (2, "no_lineage")]
    assert "Broadcast" not in plan_of(joined)


def test_multi_programme_rollup_does_not_broadcast_species(two_species, plan_of):
    samples_df = two_species.samples.selectExpr(
        "*", "explode(array('north', 'south')) AS programme"
    )
    documents = Rollup(samples_df, two_species.landing, scope=["programme"]).documents
    assert len(documents.collect()) == 4
    assert not re.search(r"BroadcastHashJoin.*\nLeft keys.*tax_id#", plan_of(documents))


def test_publish_with_rejects_writes_before_input_is_exhausted(spark, tmp_path):
    df = rows_awaiting_output(spark, tmp_path, 50_000).withColumn(
        REJECTED_FLAG, F.expr("id % 10 = 0")
    )
    release = publish_with_rejects(
        str(tmp_path),
        Output("kept", df),
        lambda rejected_df: Output("aside", rejected_df),
    )
    assert sorted(row.id for row in release.read("aside").collect()) == list(
        range(0, 50_000, 10)
    )
    valid_ids = sorted(row.id for row in release.read("kept").collect())
    assert valid_ids == [number for number in range(50_000) if number % 10]


def test_unsorted_writes_handle_extra_partitions_and_restore_session_config(
    spark, tmp_path
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    path = str(tmp_path / "rows")
    original_value = spark.conf.get(config_key)
    df = spark.range(60, numPartitions=1).selectExpr(
        "id", "int(id % if(id < 30, 2, 6)) AS key"
    )
    with pytest.raises(InterruptedError), unsorted_writes(spark, n_folders=2):
        df.write.option("maxRecordsPerFile", 4).partitionBy("key").parquet(path)
        raise InterruptedError
    assert sorted(spark.read.parquet(path).collect()) == df.collect()
    assert spark.conf.get(config_key) == original_value
