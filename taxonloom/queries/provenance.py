"""Queries on the links between archived samples."""

from pyspark.sql import DataFrame, SparkSession

from taxonloom import vocabulary as v
from taxonloom.analytics import provenance
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.geography import COORDINATE_AUDIT_SQL
from taxonloom.sources.landing import Landing


def sample_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ancestors of each sample, for provenance and recall checks."""
    return provenance.find_ancestors(Landing(spark, data_dir).read("sample_archive"))


SAMPLE_ANCESTRY_SQL = f"""
WITH RECURSIVE readable AS (FROM sample_archive WHERE http_status = 200), links AS (
    SELECT accession AS child,
           coalesce({sql.first_text(v.DERIVED_FROM)}, {sql.first_text(v.SYMBIONT_OF)}) AS parent
    FROM readable WHERE parent IN (SELECT accession FROM readable)
), walk AS (
    SELECT [accession] AS path FROM readable
    UNION ALL
    SELECT list_append(path, parent) FROM walk JOIN links ON child = path[-1]
    WHERE NOT list_contains(path, parent)
)
SELECT path[1] AS accession, path[-1] AS ancestor, len(path) - 1 AS hops, child IS NULL AS is_root
FROM walk LEFT JOIN links ON child = path[-1] WHERE len(path) > 1
"""


def sample_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group samples into connected components of the relationship graph."""
    return provenance.find_sample_families(
        Landing(spark, data_dir).read("sample_archive")
    )


SAMPLE_FAMILIES_SQL = """
WITH RECURSIVE links AS (
    SELECT link.source, link.target FROM (SELECT unnest(relationships) AS link FROM sample_archive)
    WHERE link.source IN (SELECT accession FROM sample_archive)
      AND link.target IN (SELECT accession FROM sample_archive)
), edges AS (FROM links UNION SELECT target, source FROM links),
reached AS (
    SELECT accession, accession AS label FROM sample_archive
    UNION
    SELECT target, label FROM reached JOIN edges ON source = accession WHERE label < target
)
SELECT accession, family, count(*) OVER (PARTITION BY family) AS n_members,
       count(DISTINCT tax_id) OVER (PARTITION BY family) AS n_taxa
FROM (SELECT accession, min(label) AS family FROM reached GROUP BY accession)
JOIN sample_archive USING (accession)
"""


def inherited_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or invalid sample coordinates from the nearest ancestor with valid ones."""
    return provenance.resolve_locations(Landing(spark, data_dir).read("sample_archive"))


INHERITED_LOCATIONS_SQL = f"""
WITH sources AS (
    SELECT up.accession, ancestor AS source_accession, hops, latitude, longitude
    FROM (SELECT accession, ancestor, hops FROM ({SAMPLE_ANCESTRY_SQL})
          UNION ALL SELECT accession, accession, 0 FROM sample_archive) up
    JOIN ({COORDINATE_AUDIT_SQL}) c ON c.accession = ancestor AND status = 'valid'
    QUALIFY row_number() OVER (PARTITION BY up.accession ORDER BY hops) = 1
)
SELECT accession, source_accession, hops, latitude, longitude
FROM sample_archive LEFT JOIN sources USING (accession) WHERE http_status = 200
"""
