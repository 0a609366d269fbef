"""Sample-level queries: roles, attributes, records and hosts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.files import to_qualified_uri
from taxonloom.functions.attributes import first_text
from taxonloom.operators import hosts, samples
from taxonloom.plans import rollup
from taxonloom.plans.host_chains import fetch_host_chains
from taxonloom.queries import sql_fragments as sql
from taxonloom.sinks.dataset import publish
from taxonloom.sources.landing import Landing
from taxonloom.sources.lookup_services import ArchiveSnapshotService
from taxonloom.workspace import scratch_path


def load_classified_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported samples and classify them by role."""
    return samples.classify(Landing(spark, data_dir).read("samples"))


def sample_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sample to the output for its role and return the union of the outputs."""
    columns = ["line_id", "accession", "tax_id", "checklist", "role"]
    outputs = rollup.role_outputs(
        load_classified_samples(spark, data_dir).select(columns)
    )
    release = publish(scratch_path(spark, "roles"), *outputs)
    return reduce(DataFrame.union, map(release.read, v.ROLES))


CLASSIFIED_SQL = f"""
SELECT *, {sql.first_text(v.CHECKLIST)} AS checklist,
       CASE WHEN accession IS NULL OR tax_id IS NULL THEN 'rejected'
            WHEN checklist IN ('CHK_META', 'CHK_BIN') THEN 'metagenome'
            WHEN checklist IS DISTINCT FROM 'ERC000053' THEN 'error'
            WHEN {sql.size("characteristics['symbiont']")} = 0 THEN 'specimen'
            WHEN {sql.first_text("symbiont")} IS NULL THEN 'error'
            WHEN {sql.first_text("symbiont")} = 'Y' THEN 'symbiont'
            ELSE 'specimen' END AS role
FROM samples
"""

SAMPLE_ROLES_SQL = (
    f"SELECT line_id, accession, tax_id, checklist, role FROM ({CLASSIFIED_SQL})"
)


def checklist_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the error table of samples whose checklist is unknown or missing."""
    output = rollup.checklist_error_output(load_classified_samples(spark, data_dir))
    return publish(scratch_path(spark, "checklists"), output).read(output.name)


CHECKLIST_ERRORS_SQL = f"""
SELECT accession AS biosample_id,
       coalesce(nullif(checklist, 'ERC000053'), 'Wasn''t found') AS checklist
FROM ({CLASSIFIED_SQL}) WHERE role = 'error'
"""


def sample_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the attributes of every archived sample into name, value, unit and ontology term."""
    return samples.attribute_rows(Landing(spark, data_dir).read("sample_archive"))


_FLATTENED_ATTRIBUTES_SQL = f"""
[struct_pack(field_name := item.key,
             field_value := {sql.field_value("item.value")},
             unit := {sql.join_non_null("[e.unit FOR e IN item.value]")},
             ontology_term := {sql.join_non_null("[e.ontology_terms[1] FOR e IN item.value]")})
 FOR item IN map_entries(characteristics) IF item.value IS NOT NULL]
"""

SAMPLE_ATTRIBUTES_SQL = f"""
SELECT accession, unnest({_FLATTENED_ATTRIBUTES_SQL}, recursive := true) FROM sample_archive
"""


def specimen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested specimens table, with tracking status, attributes and relationships."""
    outputs = rollup.specimen_outputs(load_classified_samples(spark, data_dir))
    specimens = publish(scratch_path(spark, "specimens"), *outputs).read("specimens")
    return specimens.select(
        "biosample_id", "tracking_status", "characteristics", "relationships"
    )


_SAMPLE_STATUS_SQL = """
CASE WHEN len(experiments) > 0 THEN 'Raw Data - Submitted'
     WHEN len(assemblies) > 0 THEN 'Assemblies - Submitted'
     ELSE 'Submitted to BioSamples' END
"""

SPECIMEN_TABLE_SQL = f"""
SELECT accession AS biosample_id, {_SAMPLE_STATUS_SQL} AS tracking_status,
       {_FLATTENED_ATTRIBUTES_SQL} AS characteristics, coalesce(relationships, []) AS relationships
FROM ({CLASSIFIED_SQL}) s
WHERE role = 'specimen'
  AND len([e FOR e IN flatten(map_values(s.characteristics)) IF e.text IS NULL]) = 0
"""


def member_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted sample into the member record stored in a species document."""
    name_lookups = Landing(spark, data_dir).read("name_lookups")
    return samples.enrich_members(
        load_classified_samples(spark, data_dir), name_lookups
    ).select(
        "line_id",
        "accession",
        "role",
        "organism",
        "ontology_term",
        "common_name",
        "sex",
        "organism_part",
        "tolid",
        "lat",
        "lon",
        "locality",
        "tracking_status",
    )


_MEMBER_TEXTS_SQL = ", ".join(
    sql.field_value(f"characteristics['{name}']") + f" AS {column}"
    for column, name in samples.MEMBER_ATTRIBUTES.items()
)

MEMBER_RECORDS_SQL = f"""
WITH members AS (
    SELECT *, {_MEMBER_TEXTS_SQL} FROM ({CLASSIFIED_SQL})
    WHERE role IN ('specimen', 'symbiont', 'metagenome')
), matches AS (SELECT organism, {sql.try_parse_json("match_body", "ARRAY")} AS body FROM name_lookups)
SELECT line_id, accession, role, organism,
       CASE WHEN organism IS NOT NULL
            THEN {sql.join_non_null("[e.ontology_terms[1] FOR e IN characteristics['organism']]")}
       END AS ontology_term,
       CASE WHEN coalesce(organism, '') = '' THEN NULL
            WHEN json_exists(body, '$[0].commonName') THEN body ->> '$[0].commonName'
            ELSE 'Not specified' END AS common_name,
       sex, organism_part, tolid, lat, lon, locality, {_SAMPLE_STATUS_SQL} AS tracking_status
FROM members LEFT JOIN matches USING (organism)
"""


def symbiont_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each symbiont's host taxon from the host sample it references."""
    host_index = hosts.build_symbiont_host_index(
        Landing(spark, data_dir).read("sample_archive")
    )
    symbionts = load_classified_samples(spark, data_dir).filter(
        samples.has_role(v.SYMBIONT)
    )
    return hosts.look_up_hosts(symbionts, host_index).selectExpr(
        "line_id",
        "accession",
        "link AS host_accession",
        "host_outcome AS outcome",
        "host_tax_id",
    )


SYMBIONT_HOSTS_SQL = f"""
SELECT s.line_id, s.accession, host_accession,
       CASE WHEN host_accession IS NULL THEN 'missing_link'
            WHEN host.tax_id IS NULL THEN 'host_not_found' ELSE 'resolved' END AS outcome,
       host.tax_id AS host_tax_id
FROM (SELECT *, {sql.first_text(v.SYMBIONT_OF)} AS host_accession FROM ({CLASSIFIED_SQL})) s
LEFT JOIN sample_archive host ON host.accession = host_accession AND host.http_status = 200
WHERE role = 'symbiont'
"""


def metagenome_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each metagenome's parent chain to the nearest host sample, or report why it failed."""
    host_index = hosts.build_host_index(Landing(spark, data_dir).read("sample_archive"))
    metagenomes = load_classified_samples(spark, data_dir).filter(
        samples.has_role(v.METAGENOME)
    )
    return hosts.look_up_hosts(metagenomes, host_index).selectExpr(
        "line_id",
        "accession",
        "host_outcome AS outcome",
        "host_accession",
        "host_tax_id",
        "hops",
    )


METAGENOME_HOSTS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT accession AS node, tax_id, {sql.first_text(v.CHECKLIST)} AS checklist,
           {sql.first_text(v.DERIVED_FROM)} AS parent
    FROM sample_archive WHERE http_status = 200
), walk AS (
    SELECT line_id, accession, {sql.first_text(v.DERIVED_FROM)} AS link, []::VARCHAR[] AS visited,
           NULL::BIGINT AS tax_id, NULL::VARCHAR AS outcome
    FROM ({CLASSIFIED_SQL}) WHERE role = 'metagenome'
    UNION ALL
    SELECT line_id, accession, parent, list_append(visited, link), nodes.tax_id,
           CASE WHEN link IS NULL THEN 'missing_link'
                WHEN node IS NULL THEN 'host_not_found'
                WHEN list_contains(visited, node) THEN 'cycle'
                WHEN checklist IS NULL THEN 'ancestor_without_checklist'
                WHEN checklist = 'ERC000053'
                THEN if(nodes.tax_id IS NULL, 'host_not_found', 'resolved') END
    FROM walk LEFT JOIN nodes ON node = link WHERE outcome IS NULL
)
SELECT line_id, accession, outcome,
       if(outcome = 'resolved', visited[-1], NULL) AS host_accession,
       if(outcome = 'resolved', tax_id, NULL) AS host_tax_id,
       if(outcome = 'resolved', len(visited), NULL) AS hops
FROM walk WHERE outcome IS NOT NULL
"""

SAMPLES_WITH_HOST_SQL = f"""
SELECT s.*, outcome, if(role = 'specimen', tax_id, h.host_tax_id) AS host_tax_id
FROM ({CLASSIFIED_SQL}) s
LEFT JOIN (({SYMBIONT_HOSTS_SQL}) UNION ALL BY NAME ({METAGENOME_HOSTS_SQL})) h USING (line_id)
"""


def host_link_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and union the error tables for symbionts and metagenomes with no host link."""
    landing = Landing(spark, data_dir)
    output_dir = scratch_path(spark, "host-links")
    samples_with_hosts = rollup.Rollup(landing.read("samples"), landing).placed
    release = publish(output_dir, *rollup.host_link_outputs(samples_with_hosts))
    symbiont_errors, metagenome_errors = (
        release.read(name).select(F.lit(name).alias("error_table"), "*")
        for name in ("symbionts_errors", "metagenomes_errors")
    )
    return symbiont_errors.union(metagenome_errors)


HOST_LINK_ERRORS_SQL = f"""
SELECT role || 's_errors' AS error_table, accession AS biosample_id,
       if(role = 'symbiont', 'missing ''sample symbiont of'' field for symbiont sample',
          'missing ''sample derived from'' field for metagenome sample') AS error_message
FROM ({SAMPLES_WITH_HOST_SQL}) WHERE outcome = 'missing_link'
"""


def host_chain_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store the samples needed for host resolution from a sample service snapshot."""
    landing = Landing(spark, data_dir)
    service = ArchiveSnapshotService(
        to_qualified_uri(spark, landing.path("sample_archive"))
    )
    fetched = fetch_host_chains(
        landing.read("samples"), service, scratch_path(spark, "hosts")
    )
    return fetched.select(
        "accession",
        "depth",
        "http_status",
        "tax_id",
        first_text(v.CHECKLIST).alias("checklist"),
        first_text(v.DERIVED_FROM).alias("parent"),
    )


HOST_CHAIN_FETCH_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT accession, tax_id, {sql.first_text(v.CHECKLIST)} AS checklist,
           {sql.first_text(v.DERIVED_FROM)} AS parent
    FROM sample_archive WHERE http_status = 200
), asked AS (
    SELECT if(role = 'symbiont', {sql.first_text(v.SYMBIONT_OF)}, {sql.first_text(v.DERIVED_FROM)})
           AS accession, role, []::VARCHAR[] AS visited
    FROM ({CLASSIFIED_SQL}) WHERE role IN ('symbiont', 'metagenome')
    UNION ALL
    SELECT parent, role, list_append(visited, accession) FROM asked JOIN nodes USING (accession)
    WHERE role = 'metagenome' AND checklist <> 'ERC000053' AND NOT list_contains(visited, accession)
)
SELECT accession, depth, coalesce(http_status, 404) AS http_status, nodes.tax_id, checklist, parent
FROM (SELECT accession, min(len(visited)) + 1 AS depth FROM asked GROUP BY accession)
LEFT JOIN sample_archive USING (accession) LEFT JOIN nodes USING (accession)
WHERE accession IS NOT NULL
"""
