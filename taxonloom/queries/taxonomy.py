"""Taxonomy queries: lineages, ranks, the taxonomy tree and the source lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom.analytics import progress
from taxonloom.files import to_qualified_uri
from taxonloom.operators.hosts import specimens_as_hosts
from taxonloom.operators.species import count_members, has_lineage
from taxonloom.operators.taxonomy import lineage_rows, parse_lineages, with_taxonomies
from taxonloom.plans.lookup_table import build_lookup_table
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.samples import CLASSIFIED_SQL, load_classified_samples
from taxonloom.sources.callers import RequestPolicy
from taxonloom.sources.landing import Landing
from taxonloom.sources.lookup_services import SnapshotService
from taxonloom.vocabulary import RANKS
from taxonloom.workspace import scratch_path


def load_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the lineage of every taxon in the landing zone."""
    return parse_lineages(Landing(spark, data_dir).read("taxon_xml"))


def taxon_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the taxonomy XML into one row per taxon and ancestor."""
    return lineage_rows(load_lineages(spark, data_dir))


_ANCESTOR_FIELDS_SQL = ", ".join(
    f"""replace(regexp_extract_all(tag, ' {name}="([^"]*)"', 1)[1], '&amp;', '&') AS {column}"""
    for name, column in {
        "rank": "taxon_rank",
        "scientificName": "scientific_name",
        "commonName": "common_name",
        "taxId": "ancestor_id",
    }.items()
)

TAXON_LINEAGES_SQL = f"""
SELECT tax_id, place - 1 AS position, {_ANCESTOR_FIELDS_SQL}
FROM (SELECT tax_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place
      FROM (SELECT tax_id, regexp_extract(xml, '(?s)<lineage/>|<lineage>.*?</lineage>') AS lineage,
                   regexp_extract_all(lineage, '<taxon[^>]*>') AS tags
            FROM taxon_xml WHERE {sql.is_well_formed("xml")}))
"""


def taxon_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each taxon's lineage onto the 33 ranks used in species documents."""
    return with_taxonomies(load_lineages(spark, data_dir)).select(
        "tax_id",
        F.col("lineage_outcome").alias("outcome"),
        F.when(has_lineage(), F.col("taxonomies")).alias("taxonomies"),
    )


TAXON_RANKS_SQL = f"""
WITH slots AS (
    SELECT tax_id, unnest({list(RANKS)}) AS taxon_rank, unnest(range({len(RANKS)})) AS slot,
           CASE WHEN NOT {sql.is_well_formed("xml")} THEN 'unreadable'
                WHEN NOT contains(xml, '<lineage') THEN 'no_lineage' ELSE 'ok' END AS outcome
    FROM taxon_xml
), winners AS (
    SELECT * FROM ({TAXON_LINEAGES_SQL})
    QUALIFY row_number() OVER (PARTITION BY tax_id, taxon_rank ORDER BY position DESC) = 1
)
SELECT tax_id, outcome,
       list(struct_pack(taxon_rank,
                        scientific_name := coalesce(nullif(scientific_name, ''), 'Other'),
                        common_name := coalesce(nullif(common_name, ''), 'Other'),
                        ancestor_id := nullif(ancestor_id, '')) ORDER BY slot)
           FILTER (outcome = 'ok') AS taxonomies
FROM slots LEFT JOIN winners USING (tax_id, taxon_rank) GROUP BY tax_id, outcome
"""


def taxon_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the browsable taxonomy tree, with taxon and sample counts for each node's subtree."""
    archive = Landing(spark, data_dir).read("sample_archive")
    return progress.build_tree_nodes(load_lineages(spark, data_dir), archive)


TAXON_TREE_SQL = f"""
WITH steps AS (
    SELECT *, ancestor_id AS node_id,
           lead(ancestor_id) OVER (PARTITION BY tax_id ORDER BY position) AS parent_id
    FROM ({TAXON_LINEAGES_SQL}) WHERE ancestor_id <> ''
), counts AS (
    SELECT node_id, count(DISTINCT parent_id) AS n_parents, count(DISTINCT tax_id) AS n_taxa,
           count(DISTINCT accession) AS n_samples
    FROM steps LEFT JOIN sample_archive USING (tax_id) GROUP BY node_id
)
SELECT node_id, taxon_rank, scientific_name, parent_id, n_parents, n_taxa, n_samples
FROM steps JOIN counts USING (node_id)
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY tax_id, position) = 1
"""


def nearest_assembled_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each species without a genome assembly, find the closest relatives that have one."""
    species = count_members(
        specimens_as_hosts(load_classified_samples(spark, data_dir))
    )
    return progress.find_assembled_relatives(species, load_lineages(spark, data_dir))


NEAREST_ASSEMBLED_RELATIVE_SQL = f"""
WITH species AS (
    SELECT tax_id, bool_or({sql.size("assemblies")} > 0) AS is_assembled
    FROM ({CLASSIFIED_SQL}) WHERE role = 'specimen' GROUP BY tax_id
), steps AS (
    SELECT * FROM species JOIN ({TAXON_LINEAGES_SQL}) USING (tax_id) WHERE ancestor_id <> ''
), shared AS (
    SELECT own.tax_id, ancestor_id, own.taxon_rank, own.position,
           count(DISTINCT other.tax_id) AS n_relatives, min(other.tax_id) AS relative_tax_id
    FROM steps own JOIN steps other USING (ancestor_id) WHERE other.is_assembled GROUP BY ALL
)
SELECT tax_id, ancestor_id, taxon_rank, position, coalesce(n_relatives, 0) AS n_relatives,
       relative_tax_id
FROM species LEFT JOIN shared USING (tax_id) WHERE NOT is_assembled
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY position) = 1
"""


def lookup_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table by querying a taxonomy service snapshot once per distinct taxon."""
    landing = Landing(spark, data_dir)
    snapshot_uri = to_qualified_uri(spark, landing.path("taxon_xml"))
    service = SnapshotService(
        snapshot_uri, key_column="tax_id", body_column="xml", stored_key=int
    )
    keys = landing.read("samples").select("tax_id")
    output_dir = scratch_path(spark, "taxon-answers")
    responses = build_lookup_table(
        keys, service, output_dir, RequestPolicy(first_pause_seconds=0)
    )
    return responses.drop("attempts")


LOOKUP_TABLE_SQL = """
SELECT s.tax_id,
       CASE WHEN t.tax_id IS NULL THEN 404 WHEN xml IS NULL THEN 500 ELSE 200 END AS status,
       xml AS body
FROM (SELECT DISTINCT tax_id FROM samples WHERE tax_id IS NOT NULL) s
LEFT JOIN taxon_xml t ON t.tax_id = s.tax_id
"""
