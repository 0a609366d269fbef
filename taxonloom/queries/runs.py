"""Queries on sequencing runs: their current state, protocols, yields and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom.analytics import sequencing
from taxonloom.operators import runs
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.taxonomy import TAXON_RANKS_SQL, load_lineages
from taxonloom.sinks.dataset import Output, publish
from taxonloom.sources.landing import Landing
from taxonloom.workspace import scratch_path


def read_landed_runs(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the given fields of each run's latest report from the landing zone."""
    return runs.latest_runs(Landing(spark, data_dir).read("read_runs"), fields)


LATEST_RUNS_SQL = f"""
SELECT * REPLACE ({sql.number("tax_id")} AS tax_id, {sql.number("read_count")} AS read_count,
                  {sql.number("base_count")} AS base_count,
                  {sql.date("first_public")} AS first_public,
                  {sql.date("last_updated")} AS last_updated),
       count(*) OVER run AS n_reports, min(fetched_at) OVER run AS first_fetched_at
FROM read_runs WHERE run_accession <> '' WINDOW run AS (PARTITION BY run_accession)
QUALIFY row_number() OVER (run ORDER BY fetched_at DESC, row_id DESC) = 1
"""


def current_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate run reports to one typed row per run, keeping the latest."""
    fields = [
        "study_id",
        "sample_accession",
        "experiment_accession",
        *sequencing.METHOD_COLUMNS,
    ]
    fields += ["tax_id", "read_count", "base_count", "first_public", "last_updated"]
    latest_runs = read_landed_runs(spark, data_dir, *fields)
    return latest_runs.select("run_accession", "row_id", *fields, "n_reports")


CURRENT_RUNS_SQL = f"""
SELECT run_accession, row_id, study_id, sample_accession, experiment_accession, instrument_platform,
       library_strategy, tax_id, read_count, base_count, first_public, last_updated, n_reports
FROM ({LATEST_RUNS_SQL})
"""


def run_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each run with the library construction protocol from its experiment's XML."""
    latest_runs = read_landed_runs(spark, data_dir, "experiment_accession")
    return runs.with_protocols(
        latest_runs, Landing(spark, data_dir).read("record_xml")
    ).selectExpr(
        "run_accession",
        "experiment_accession",
        runs.PROTOCOL,
        "protocol_outcome AS outcome",
    )


RUN_PROTOCOLS_SQL = f"""
SELECT run_accession, experiment_accession,
       CASE outcome WHEN 'empty' THEN NULL
            WHEN 'found' THEN text.replace('&lt;', '<').replace('&quot;', '"').replace('&amp;', '&')
            ELSE 'Not specified' END AS library_construction_protocol,
       outcome
FROM (SELECT run_accession, experiment_accession,
             regexp_extract_all(xml, '<LIBRARY_CONSTRUCTION_PROTOCOL(?:/>|>([^<]*))', 1) AS texts,
             texts[1] AS text,
             CASE WHEN NOT {sql.is_well_formed("xml")} THEN 'unreadable'
                  WHEN len(texts) = 0 THEN 'absent'
                  WHEN text <> '' THEN 'found' ELSE 'empty' END AS outcome
      FROM ({LATEST_RUNS_SQL}) LEFT JOIN record_xml ON accession = experiment_accession)
"""


def sample_run_lists(
    spark: SparkSession, data_dir: str, limit: int = runs.MAX_RUNS_PER_SAMPLE
) -> DataFrame:
    """Return up to ``limit`` runs for each sample, along with its total run count."""
    samples = Landing(spark, data_dir).read("samples")
    latest_runs = read_landed_runs(spark, data_dir, "sample_accession", "base_count")
    return runs.with_sample_runs(
        samples, latest_runs, F.col("run_accession"), limit
    ).select("line_id", "accession", "tax_id", "n_found", "runs", "base_count")


_NUMBERED_RUNS_SQL = f"""
SELECT sample_accession AS accession, run_accession, base_count,
       row_number() OVER (PARTITION BY sample_accession ORDER BY run_accession) <= 1000 AS is_listed
FROM ({LATEST_RUNS_SQL})
"""

SAMPLE_RUN_LISTS_SQL = f"""
SELECT line_id, accession, tax_id, count(run_accession) AS n_found,
       coalesce(list(run_accession ORDER BY run_accession) FILTER (is_listed), []) AS runs,
       sum(base_count) FILTER (is_listed) AS base_count
FROM samples LEFT JOIN ({_NUMBERED_RUNS_SQL}) USING (accession)
WHERE accession IS NOT NULL GROUP BY ALL
"""


def taxon_run_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the samples' runs and their protocols into one list per taxon."""
    landing = Landing(spark, data_dir)
    latest_runs = read_landed_runs(
        spark, data_dir, "sample_accession", "experiment_accession"
    )
    runs_with_protocols = runs.with_protocols(latest_runs, landing.read("record_xml"))
    run_struct = F.struct("run_accession", runs.PROTOCOL)
    return runs.collect_taxon_runs(
        landing.read("samples"), runs_with_protocols, run_struct
    )


TAXON_RUN_LISTS_SQL = f"""
SELECT tax_id, count(DISTINCT line_id) AS n_samples, count(*) FILTER (is_listed) AS n_runs,
       coalesce(list(struct_pack(run_accession, library_construction_protocol)
                     ORDER BY run_accession) FILTER (is_listed), []) AS runs
FROM samples LEFT JOIN ({_NUMBERED_RUNS_SQL}) USING (accession)
LEFT JOIN ({RUN_PROTOCOLS_SQL}) USING (run_accession)
WHERE accession IS NOT NULL AND tax_id IS NOT NULL GROUP BY tax_id
"""


def sequencing_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sequencing yield into a cube over study, platform and year."""
    dimensions = ("study_id", "instrument_platform", "first_public")
    measures = ("sample_accession", "tax_id", "read_count", "base_count")
    return sequencing.build_yield_cube(
        read_landed_runs(spark, data_dir, *dimensions, *measures)
    )


SEQUENCING_YIELD_SQL = f"""
SELECT study_id, coalesce(nullif(instrument_platform, ''), 'unknown') AS platform,
       coalesce(year(first_public), 0) AS public_year, count(*) AS n_runs,
       count(DISTINCT nullif(sample_accession, '')) AS n_samples, count(DISTINCT tax_id) AS n_taxa,
       coalesce(sum(read_count), 0) AS total_reads, coalesce(sum(base_count), 0) AS total_bases
FROM ({LATEST_RUNS_SQL}) GROUP BY CUBE (study_id, platform, public_year) HAVING n_runs > 0
"""


def top_species_by_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three taxa by total base count in each taxonomic order."""
    latest_runs = read_landed_runs(spark, data_dir, "tax_id", "base_count")
    return sequencing.get_top_taxa_per_order(
        latest_runs, load_lineages(spark, data_dir)
    )


TOP_SPECIES_BY_YIELD_SQL = f"""
SELECT order_name,
       row_number() OVER (PARTITION BY order_name ORDER BY total_bases DESC, tax_id) AS place,
       tax_id, n_runs, total_bases, sum(total_bases) OVER (PARTITION BY order_name) AS order_bases
FROM (SELECT coalesce(taxonomies[4].scientific_name, 'Other') AS order_name, tax_id,
             count(*) AS n_runs, sum(base_count) AS total_bases
      FROM ({LATEST_RUNS_SQL}) LEFT JOIN ({TAXON_RANKS_SQL}) USING (tax_id)
      WHERE tax_id IS NOT NULL AND base_count IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3
"""


def run_yield_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose yield is an outlier for their platform and library strategy."""
    return sequencing.find_yield_outliers(
        read_landed_runs(spark, data_dir, *sequencing.METHOD_COLUMNS, "base_count")
    )


RUN_YIELD_OUTLIERS_SQL = f"""
SELECT run_accession, instrument_platform, library_strategy, base_count,
       0.6745 * deviation / nullif(median(abs(deviation))
           OVER (PARTITION BY instrument_platform, library_strategy), 0) AS score
FROM (SELECT *, ln(base_count) - median(ln(base_count)) OVER method AS deviation
      FROM ({LATEST_RUNS_SQL})
      WHERE base_count > 0 AND instrument_platform <> '' AND library_strategy <> ''
      WINDOW method AS (PARTITION BY instrument_platform, library_strategy)
      QUALIFY count(*) OVER method >= 10)
QUALIFY abs(score) > 3.5
"""


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run yield quantiles per platform and library strategy."""
    latest_runs = read_landed_runs(
        spark, data_dir, *sequencing.METHOD_COLUMNS, "base_count"
    )
    return sequencing.estimate_yield_quantiles(latest_runs)


def run_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a download manifest with the path, size and checksum of every run's files."""
    files = sequencing.explode_run_files(
        read_landed_runs(spark, data_dir, *sequencing.FILE_FIELDS)
    )
    return publish(scratch_path(spark, "manifest"), Output("run_files", files)).read(
        "run_files"
    )


_FILE_LISTS_SQL = " UNION ALL ".join(
    f"""SELECT run_accession, '{kind}' AS file_kind, split(nullif({kind}_ftp, ''), ';') AS paths,
               split(nullif({kind}_bytes, ''), ';') AS sizes,
               split(nullif({kind}_md5, ''), ';') AS sums FROM latest"""
    for kind in sequencing.FILE_KINDS
)

RUN_FILE_MANIFEST_SQL = f"""
WITH latest AS ({LATEST_RUNS_SQL})
SELECT run_accession, file_kind, i - 1 AS position, paths[i] AS path,
       coalesce(len(paths) = len(sizes) AND len(paths) = len(sums), false) AS aligned,
       if(aligned, {sql.number("(sizes[i])")}, NULL) AS size_bytes,
       if(aligned AND regexp_full_match(sums[i], '[0-9a-fA-F]{{32}}'), lower(sums[i]), NULL) AS md5
FROM (SELECT *, generate_subscripts(paths, 1) AS i FROM ({_FILE_LISTS_SQL})) WHERE path <> ''
"""


def duplicate_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files duplicated across runs by MD5 checksum and report the wasted storage."""
    latest_runs = read_landed_runs(
        spark, data_dir, "sample_accession", *sequencing.FILE_FIELDS
    )
    return sequencing.find_duplicate_files(latest_runs)


DUPLICATE_RUN_FILES_SQL = f"""
SELECT md5, count(*) AS n_files, list_sort(list(DISTINCT run_accession)) AS runs,
       count(DISTINCT nullif(sample_accession, '')) AS n_samples,
       coalesce(sum(size_bytes) - max(size_bytes), 0) AS wasted_bytes
FROM ({RUN_FILE_MANIFEST_SQL}) JOIN ({LATEST_RUNS_SQL}) USING (run_accession)
WHERE md5 IS NOT NULL GROUP BY md5 HAVING len(runs) > 1
"""


def study_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of studies with taxa in common and count their shared taxa and runs."""
    landing = Landing(spark, data_dir)
    return sequencing.find_overlapping_studies(
        landing.read("read_runs"), landing.read("study_registry")
    )


STUDY_OVERLAP_SQL = f"""
WITH studies AS (
    SELECT study_id, list_distinct(list({sql.number("tax_id")})) AS taxa,
           list_distinct(list(nullif(run_accession, ''))) AS runs,
           list_distinct(list(programme)) AS programmes
    FROM read_runs LEFT JOIN study_registry USING (study_id) GROUP BY study_id
)
SELECT a.study_id AS study_a, b.study_id AS study_b,
       len(list_intersect(a.taxa, b.taxa)) AS n_shared_taxa,
       len(list_intersect(a.runs, b.runs)) AS n_shared_runs,
       n_shared_taxa / len(list_distinct(a.taxa || b.taxa)) AS jaccard,
       list_has_any(a.programmes, b.programmes) AS same_programme
FROM studies a JOIN studies b ON a.study_id < b.study_id AND list_has_any(a.taxa, b.taxa)
"""
