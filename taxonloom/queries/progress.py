"""Queries on sequencing progress over time and by clade."""

from pyspark.sql import DataFrame, SparkSession

from taxonloom.analytics import progress
from taxonloom.operators.species import with_lineage
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.runs import LATEST_RUNS_SQL, read_landed_runs
from taxonloom.queries.species import DOCUMENTED_SPECIES_SQL, build_tracking_summaries
from taxonloom.queries.taxonomy import load_lineages
from taxonloom.sources.landing import Landing


def species_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-taxon lead times: first sample to first run, and first run to first assembly."""
    landing = Landing(spark, data_dir)
    runs = read_landed_runs(spark, data_dir, "sample_accession", "first_public")
    return progress.compute_lead_times(
        landing.read("sample_archive"), runs, landing.read("assemblies")
    )


SPECIES_LEAD_TIMES_SQL = f"""
SELECT s.tax_id, make_timestamp(epoch_us(min(released_at)))::DATE AS first_sample,
       min(first_public) AS first_run, min({sql.date("a.last_updated")}) AS first_assembly,
       first_run - first_sample AS days_to_run, first_assembly - first_run AS days_to_assembly
FROM sample_archive s LEFT JOIN ({LATEST_RUNS_SQL}) r ON r.sample_accession = s.accession
LEFT JOIN assemblies a ON a.sample_accession = s.accession
WHERE s.tax_id IS NOT NULL GROUP BY s.tax_id
"""


def monthly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative counts of sampled, sequenced and assembled taxa."""
    return progress.compute_monthly_totals(species_lead_times(spark, data_dir))


_MILESTONE_COUNTS_SQL = ", ".join(
    f"(SELECT count(*) FROM firsts WHERE date_trunc('month', {column}) {operator} month_start)"
    f" AS {prefix}_{name}"
    for prefix, operator in (("new", "="), ("total", "<="))
    for name, column in progress.MILESTONES.items()
)

MONTHLY_PROGRESS_SQL = f"""
WITH firsts AS ({SPECIES_LEAD_TIMES_SQL})
SELECT month_start, {_MILESTONE_COUNTS_SQL}
FROM (SELECT unnest(generate_series(
                 date_trunc('month', min(least(first_sample, first_run, first_assembly))),
                 max(greatest(first_sample, first_run, first_assembly)), INTERVAL 1 MONTH))::DATE
             AS month_start
      FROM firsts)
"""


def clade_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count species by sequencing status, rolled up by kingdom, phylum, class and order."""
    species = with_lineage(
        build_tracking_summaries(spark, data_dir), load_lineages(spark, data_dir)
    )
    return progress.compute_clade_totals(species)


CLADE_PROGRESS_SQL = f"""
SELECT 4 - bit_count(grouping(kingdom_name, phylum_name, class_name, order_name)) AS depth,
       kingdom_name, phylum_name, class_name, order_name,
       count(*) AS n_species, sum(len(records)) AS n_specimens,
       count_if(current_status = 'Submitted to BioSamples') AS n_submitted,
       count_if(current_status = 'Raw Data - Submitted') AS n_raw_data,
       count_if(current_status = 'Assemblies - Submitted') AS n_assembled,
       count_if(current_status = 'Annotation Complete') AS n_annotated,
       count_if(len(symbionts_records) > 0) AS n_with_symbionts
FROM (SELECT *, taxonomies[1].scientific_name AS kingdom_name,
             taxonomies[2].scientific_name AS phylum_name,
             taxonomies[3].scientific_name AS class_name,
             taxonomies[4].scientific_name AS order_name
      FROM ({DOCUMENTED_SPECIES_SQL}))
GROUP BY ROLLUP (kingdom_name, phylum_name, class_name, order_name) HAVING n_species > 0
"""
