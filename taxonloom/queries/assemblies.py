"""Queries on genome assemblies, their sequencing runs and unassembled taxa."""

from pyspark.sql import DataFrame, SparkSession

from taxonloom.analytics import assemblies
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.runs import LATEST_RUNS_SQL, read_landed_runs
from taxonloom.sources.landing import Landing
from taxonloom.workspace import materialize


def read_landed_assemblies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each assembly from the landing zone, with its taxon ID."""
    landing = Landing(spark, data_dir)
    return assemblies.get_latest_assemblies(
        landing.read("assemblies"), landing.read("sample_archive")
    )


def latest_assemblies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assembly's latest version with its taxon ID, flagging the newest per taxon."""
    return assemblies.with_is_latest(
        materialize(read_landed_assemblies(spark, data_dir))
    )


LATEST_ASSEMBLIES_SQL = f"""
SELECT a.*, tax_id,
       tax_id IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY tax_id ORDER BY last_updated DESC NULLS LAST, a.accession) AS is_newest
FROM (SELECT * FROM (SELECT accession, {sql.number("version", 9)} AS version,
                            {sql.date("last_updated")} AS last_updated, sample_accession, study_id
                     FROM assemblies WHERE accession <> '')
      QUALIFY 1 = row_number() OVER (
          PARTITION BY accession ORDER BY version DESC NULLS LAST, last_updated DESC NULLS LAST,
                                          sample_accession DESC NULLS LAST, study_id DESC)) a
LEFT JOIN sample_archive s ON s.accession = sample_accession
"""


def assembly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List taxa that have WGS reads but no assembly, with base counts per library strategy."""
    runs = read_landed_runs(
        spark, data_dir, "tax_id", "base_count", "library_strategy", "first_public"
    )
    return assemblies.find_unassembled_taxa(
        runs, read_landed_assemblies(spark, data_dir)
    )


ASSEMBLY_BACKLOG_SQL = f"""
SELECT tax_id, count(*) AS n_runs, sum(if(library_strategy = 'WGS', base_count, 0)) AS wgs_bases,
       sum(if(library_strategy = 'Hi-C', base_count, 0)) AS hic_bases,
       sum(if(library_strategy = 'RNA-Seq', base_count, 0)) AS rna_bases,
       sum(base_count) - wgs_bases - hic_bases - rna_bases AS other_bases,
       min(first_public) FILTER (library_strategy = 'WGS') AS waiting_since
FROM ({LATEST_RUNS_SQL}) ANTI JOIN ({LATEST_ASSEMBLIES_SQL}) USING (tax_id)
WHERE tax_id IS NOT NULL AND base_count > 0 GROUP BY tax_id HAVING wgs_bases > 0
"""


def assembly_input_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the public runs for each assembly's taxon as of the assembly's last update."""
    runs = read_landed_runs(spark, data_dir, "tax_id", "base_count", "first_public")
    return assemblies.aggregate_runs_as_of_assembly(
        materialize(read_landed_assemblies(spark, data_dir)), runs
    )


ASSEMBLY_INPUT_RUNS_SQL = f"""
SELECT accession, a.tax_id, a.last_updated, count(run_accession) AS n_runs,
       coalesce(sum(base_count), 0) AS total_bases,
       last(run_accession ORDER BY first_public, run_accession) AS latest_run,
       max(first_public) AS latest_run_date
FROM ({LATEST_ASSEMBLIES_SQL}) a
LEFT JOIN ({LATEST_RUNS_SQL}) r ON r.tax_id = a.tax_id AND first_public <= a.last_updated
GROUP BY ALL
"""
