"""Queries on the network of host taxa and symbiont taxa."""

from pyspark.sql import DataFrame, SparkSession

from taxonloom.analytics import symbiosis
from taxonloom.models.communities import find_modules
from taxonloom.models.symbiont_ranking import suggest_symbionts
from taxonloom.operators.hosts import specimens_as_hosts
from taxonloom.queries.samples import SYMBIONT_HOSTS_SQL, load_classified_samples
from taxonloom.queries.taxonomy import TAXON_RANKS_SQL, load_lineages
from taxonloom.sources.landing import Landing


def _load_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Landing(spark, data_dir).read("sample_archive")
    return symbiosis.build_associations(
        load_classified_samples(spark, data_dir), archive
    )


ASSOCIATIONS_SQL = f"""
SELECT host_tax_id, tax_id AS symbiont_tax_id, count(DISTINCT h.accession) AS n_samples,
       count(DISTINCT host_accession) AS n_host_samples
FROM ({SYMBIONT_HOSTS_SQL}) h JOIN samples USING (line_id) WHERE outcome = 'resolved' GROUP BY ALL
"""


def host_symbiont_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network of host taxa and symbiont taxa, with each symbiont's host range."""
    associations = _load_associations(spark, data_dir)
    return symbiosis.with_host_range(associations, load_lineages(spark, data_dir))


HOST_SYMBIONT_PAIRS_SQL = f"""
SELECT pairs.*, n_samples / sum(n_samples) OVER symbiont AS share,
       count(*) OVER symbiont AS n_hosts,
       count(DISTINCT taxonomies[5].ancestor_id) OVER symbiont AS n_host_families
FROM ({ASSOCIATIONS_SQL}) pairs LEFT JOIN ({TAXON_RANKS_SQL}) ON tax_id = host_tax_id
WINDOW symbiont AS (PARTITION BY symbiont_tax_id)
"""


def symbiont_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of symbiont taxa sharing a host species."""
    return symbiosis.find_cooccurring_symbionts(_load_associations(spark, data_dir))


SYMBIONT_COOCCURRENCE_SQL = f"""
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY symbiont_tax_id) AS n_hosts,
           count(DISTINCT host_tax_id) OVER () AS all_hosts
    FROM ({ASSOCIATIONS_SQL})
)
SELECT a.symbiont_tax_id AS symbiont_a, b.symbiont_tax_id AS symbiont_b, count(*) AS n_shared,
       a.n_hosts AS n_hosts_a, b.n_hosts AS n_hosts_b,
       sum(a.all_hosts / (a.n_hosts * b.n_hosts)) AS lift
FROM pairs a JOIN pairs b USING (host_tax_id) WHERE a.symbiont_tax_id < b.symbiont_tax_id
GROUP BY ALL
"""


def host_symbiont_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the host-symbiont network."""
    return find_modules(_load_associations(spark, data_dir))


def symbiont_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five candidate symbiont taxa for each host species with no known symbiont."""
    hosts = specimens_as_hosts(load_classified_samples(spark, data_dir))
    associations = _load_associations(spark, data_dir)
    return suggest_symbionts(hosts, associations, load_lineages(spark, data_dir))
