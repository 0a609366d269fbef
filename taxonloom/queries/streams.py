"""Streaming queries that process all available landing zone data and return the final tables."""

from pyspark.sql import DataFrame, SparkSession

from taxonloom.analytics.genes import count_by_record_type
from taxonloom.execution import has_few_partitions, repartition_across_cores
from taxonloom.functions.lists import n_entries
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.annotations import ANNOTATIONS_SQL
from taxonloom.queries.runs import LATEST_RUNS_SQL
from taxonloom.queries.samples import CLASSIFIED_SQL, SYMBIONT_HOSTS_SQL
from taxonloom.schemas import ANNOTATION_KEYS
from taxonloom.sources.annotation_files import filter_annotation_lines
from taxonloom.sources.landing import Landing
from taxonloom.streaming import appends, matches, upserts
from taxonloom.streaming.control import await_all
from taxonloom.workspace import scratch_path


def stream_sample_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, classify and route incoming sample lines, resolving symbiont hosts."""
    landing = Landing(spark, data_dir)
    output_dir = scratch_path(spark, "routing")
    lines = landing.stream("sample_lines")
    archive = landing.read("sample_archive")
    appends.start_sample_routing(lines, archive, output_dir).awaitTermination()
    schema = "line_id BIGINT, programme STRING, accession STRING, host_tax_id BIGINT, route STRING"
    routed = spark.read.schema(schema).parquet(f"{output_dir}/{appends.ROUTES}")
    return routed.select("line_id", "programme", "route", "accession", "host_tax_id")


SAMPLE_ROUTING_SQL = f"""
WITH samples AS ({sql.ACCEPTED_LINES_SQL})
SELECT line_id, sample_lines.programme, coalesce(role, 'quarantine') AS route, s.accession,
       if(role = 'specimen', tax_id, host_tax_id) AS host_tax_id
FROM sample_lines LEFT JOIN ({CLASSIFIED_SQL}) s USING (line_id)
LEFT JOIN ({SYMBIONT_HOSTS_SQL}) USING (line_id)
"""


def stream_latest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each sample, handling duplicate and out-of-order lines."""
    output_dir = scratch_path(spark, "latest-samples")
    lines = Landing(spark, data_dir).stream("sample_lines")
    upserts.start_latest_samples(lines, output_dir).awaitTermination()
    samples = upserts.latest_samples_table(spark, output_dir).read()
    return samples.select(
        "accession",
        "line_id",
        "tax_id",
        "updated_at",
        "project_name",
        n_entries("experiments.run_accession").alias("n_runs"),
        "n_lines",
        "first_landed_at",
    )


_LATEST_LINES_SQL = f"""
SELECT *, count(*) OVER versions AS n_lines, min(landed_at) OVER versions AS first_landed_at
FROM ({sql.ACCEPTED_LINES_SQL}) WINDOW versions AS (PARTITION BY accession)
QUALIFY row_number() OVER (versions ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
"""

LATEST_SAMPLES_SQL = f"""
SELECT accession, line_id, tax_id, updated_at, project_name, {sql.size("experiments")} AS n_runs,
       n_lines, first_landed_at
FROM ({_LATEST_LINES_SQL})
"""


def stream_species_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each species' specimen counts and status as sample versions arrive."""
    output_dir = scratch_path(spark, "species-status")
    lines = Landing(spark, data_dir).stream("sample_lines")
    upserts.start_species_status(lines, output_dir).awaitTermination()
    return upserts.species_status_table(spark, output_dir).read()


SPECIES_STATUS_SQL = f"""
WITH samples AS ({_LATEST_LINES_SQL})
SELECT tax_id, count(*) AS n_specimens, sum({sql.size("experiments")}) AS n_runs,
       sum({sql.size("assemblies")}) AS n_assemblies,
       CASE WHEN n_assemblies > 0 THEN 'Assemblies - Submitted'
            WHEN n_runs > 0 THEN 'Raw Data - Submitted'
            ELSE 'Submitted to BioSamples' END AS current_status
FROM ({CLASSIFIED_SQL}) WHERE role = 'specimen' GROUP BY tax_id
"""


def stream_annotation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest annotation lines exactly once and count the loaded rows by record type."""
    landing = Landing(spark, data_dir)
    output_dir = scratch_path(spark, "annotations")
    lines = filter_annotation_lines(landing.stream("annotation_lines"))
    if has_few_partitions(landing.read("annotation_lines")):
        lines = repartition_across_cores(lines)
    await_all(appends.start_annotation_load(lines, output_dir))
    return count_by_record_type(appends.read_loaded_annotations(spark, output_dir))


RECORD_TYPE_COUNTS_SQL = f"""
SELECT accession, coalesce(record_type, 'unknown') AS record_type, count(*) AS n_lines,
       sum(list_count([{", ".join(ANNOTATION_KEYS)}])) AS n_values,
       count(DISTINCT gene_id) AS n_genes
FROM ({ANNOTATIONS_SQL}) GROUP BY ALL
"""


def stream_weekly_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly totals per platform, handling late, duplicate and corrected run reports."""
    output_dir = scratch_path(spark, "weekly-yield")
    reports = Landing(spark, data_dir).stream("read_runs")
    upserts.start_weekly_yield(reports, output_dir).awaitTermination()
    return upserts.weekly_yield_table(spark, output_dir).read()


WEEKLY_YIELD_SQL = f"""
SELECT date_trunc('week', first_public)::DATE AS week_start,
       coalesce(nullif(instrument_platform, ''), 'unknown') AS platform, count(*) AS n_runs,
       coalesce(sum(base_count), 0) AS total_bases,
       count_if(make_timestamp(epoch_us(first_fetched_at))::DATE - first_public > 7) AS n_late
FROM ({LATEST_RUNS_SQL}) WHERE first_public IS NOT NULL GROUP BY ALL
"""


def stream_sample_run_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sample deliveries to the run reports that arrive within 30 days of them."""
    landing = Landing(spark, data_dir)
    output_dir = scratch_path(spark, "matches")
    lines = landing.stream("sample_lines")
    reports = landing.stream("read_runs")
    matches.start_matching(lines, reports, output_dir).awaitTermination()
    return matches.read_deliveries_with_matches(spark, output_dir)


SAMPLE_RUN_MATCHES_SQL = f"""
SELECT line_id, accession, landed_at, row_id, run_accession, fetched_at
FROM ({sql.ACCEPTED_LINES_SQL}) LEFT JOIN read_runs
  ON sample_accession = accession AND abs(epoch(fetched_at) - epoch(landed_at)) <= 720 * 3600
"""
