"""Queries that aggregate the exported samples by species."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.operators import documents, hosts, species
from taxonloom.operators.groups import (
    concat_lists_in_order,
    collect_ordered_lists,
    presort_large_groups,
)
from taxonloom.operators.names import with_common_name
from taxonloom.operators.samples import enrich_members
from taxonloom.operators.taxonomy import ancestor_at
from taxonloom.plans import rollup
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.samples import (
    MEMBER_RECORDS_SQL,
    SAMPLES_WITH_HOST_SQL,
    load_classified_samples,
)
from taxonloom.queries.taxonomy import TAXON_RANKS_SQL, load_lineages
from taxonloom.schemas import record
from taxonloom.sinks.dataset import publish
from taxonloom.sources.documents import document_summaries, read_document_parts
from taxonloom.sources.landing import Landing
from taxonloom.workspace import materialize, scratch_path


def build_exported_rollup(spark: SparkSession, data_dir: str) -> rollup.Rollup:
    """Build the species rollup of the exported samples."""
    landing = Landing(spark, data_dir)
    return rollup.Rollup(landing.read("samples"), landing)


def build_specimen_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build species summaries from specimens only, skipping host lookups."""
    specimens = hosts.specimens_as_hosts(load_classified_samples(spark, data_dir))
    return species.summarize_species(
        specimens, Landing(spark, data_dir).read("name_lookups")
    )


SPECIES_NAMES_SQL = f"""
SELECT tax_id, organism, common_name
FROM ({MEMBER_RECORDS_SQL}) m JOIN samples USING (line_id) WHERE role = 'specimen'
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY m.accession, line_id) = 1
"""


def sample_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sample's rollup destination, to check that none is dropped or double-counted."""
    classified = load_classified_samples(spark, data_dir)
    host_index = hosts.build_host_index(Landing(spark, data_dir).read("sample_archive"))
    taxa = hosts.specimens_as_hosts(classified).select("tax_id").distinct()
    return species.with_destination(
        hosts.attach_hosts(classified, host_index),
        species.with_lineage(taxa, load_lineages(spark, data_dir)),
    ).select("line_id", "accession", "host_tax_id", "destination")


SAMPLE_ACCOUNTING_SQL = f"""
WITH placed AS ({SAMPLES_WITH_HOST_SQL})
SELECT line_id, accession, host_tax_id,
       CASE WHEN role = 'rejected' THEN 'rejected'
            WHEN role = 'error' THEN 'checklist_errors'
            WHEN placed.outcome = 'missing_link' THEN role || 's_errors'
            WHEN placed.outcome <> 'resolved' THEN 'unresolved_host'
            WHEN host_tax_id NOT IN (SELECT tax_id FROM placed WHERE role = 'specimen')
            THEN 'no_host_specimen'
            WHEN ranks.outcome = 'unreadable' THEN 'unreadable_taxonomy'
            WHEN ranks.outcome = 'ok' THEN 'document'
            ELSE 'phylogenetic_errors' END AS destination
FROM placed LEFT JOIN ({TAXON_RANKS_SQL}) ranks ON ranks.tax_id = host_tax_id
"""


def species_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each host taxon's members by role, with their runs and assemblies."""
    landing = Landing(spark, data_dir)
    sample_ids = load_classified_samples(spark, data_dir).selectExpr(
        *(
            "turn",
            "accession",
            "tax_id",
            "role",
            "link",
            "organism",
            "n_runs",
            "n_assemblies",
        ),
        "experiments.run_accession AS runs",
        "assemblies.accession AS assemblies",
    )
    samples_with_hosts = hosts.attach_hosts(
        sample_ids, hosts.build_host_index(landing.read("sample_archive"))
    )
    keyed_by_host = samples_with_hosts.withColumn("tax_id", F.col("host_tax_id"))
    members = materialize(keyed_by_host.filter(F.isnotnull("tax_id")))
    member_counts = species.count_members(members)
    publish(
        scratch_path(spark, "members"),
        rollup.hostless_member_output(members, member_counts),
    )

    list_columns = documents.role_lists(
        records=F.array("accession"), runs=F.col("runs"), assemblies=F.col("assemblies")
    )
    member_lists = members.select("tax_id", "turn", *list_columns)
    keys = ["tax_id"]
    presorted = presort_large_groups(
        member_lists, keys, documents.count_member_entries(members, keys)
    )
    return (
        with_common_name(member_counts, landing.read("name_lookups"))
        .select("tax_id", "organism", "common_name")
        .join(concat_lists_in_order(presorted, keys), keys)
    )


_ROLE_LISTS_SQL = ", ".join(
    f"coalesce(flatten(list({entries} ORDER BY accession, line_id) FILTER (role = '{role}')), [])"
    f" AS {prefix}{name}"
    for role, prefix in v.ROLE_PREFIXES.items()
    for name, entries in {
        "records": "[accession]",
        "runs": "[e.run_accession FOR e IN experiments]",
        "assemblies": "[e.accession FOR e IN p.assemblies]",
    }.items()
)

SPECIES_MEMBERS_SQL = f"""
SELECT n.tax_id, organism, common_name, {_ROLE_LISTS_SQL}
FROM ({SPECIES_NAMES_SQL}) n JOIN ({SAMPLES_WITH_HOST_SQL}) p ON host_tax_id = n.tax_id
GROUP BY n.tax_id, organism, common_name
"""


def species_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each member's runs by host taxon, one row per run regardless of taxon size."""
    host_index = hosts.build_host_index(Landing(spark, data_dir).read("sample_archive"))
    sequenced = load_classified_samples(spark, data_dir).filter(F.col("n_runs") > 0)
    return species.member_runs(hosts.attach_hosts(sequenced, host_index))


SPECIES_RUNS_SQL = f"""
SELECT host_tax_id, role, line_id, accession, position, run.*
FROM (SELECT *, generate_subscripts(experiments, 1) - 1 AS position, unnest(experiments) AS run
      FROM ({SAMPLES_WITH_HOST_SQL}) WHERE host_tax_id IS NOT NULL)
"""


def phylogenetic_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the error table of species with no lineage, which are excluded from the documents."""
    summaries = build_specimen_summaries(spark, data_dir).select(
        "tax_id", "organism", "looked_up_name"
    )
    lineage_outcomes = load_lineages(spark, data_dir).drop("ancestors")
    missing_lineage = species.with_lineage(summaries, lineage_outcomes).filter(
        ~species.has_lineage()
    )
    outputs = rollup.taxonomy_outputs(materialize(missing_lineage))
    return publish(scratch_path(spark, "taxonomy"), *outputs).read(
        "phylogenetic_errors"
    )


PHYLOGENETIC_ERRORS_SQL = f"""
SELECT tax_id::VARCHAR AS tax_id, organism AS scientific_name, common_name
FROM ({SPECIES_NAMES_SQL}) LEFT JOIN ({TAXON_RANKS_SQL}) USING (tax_id)
WHERE coalesce(outcome, 'no_lineage') = 'no_lineage'
"""


def portal_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the curated portal overrides to each species, including explicit nulls."""
    return build_specimen_summaries(spark, data_dir).select(
        "tax_id",
        "organism",
        "common_name",
        "common_name_source",
        "show_tolqc",
        "nbnatlas",
        "annotation",
        "genome_notes",
        "goat_info",
        "n_annotations",
        "n_genome_notes",
    )


PORTAL_OVERLAY_SQL = f"""
SELECT tax_id, organism,
       CASE coalesce(json_type(body, 'commonName'), 'absent') WHEN 'absent' THEN common_name
            WHEN 'VARCHAR' THEN body ->> 'commonName' END AS common_name,
       CASE coalesce(json_type(body, 'commonNameSource'), 'absent') WHEN 'absent' THEN 'NCBI_taxon'
            WHEN 'VARCHAR' THEN body ->> 'commonNameSource' END AS common_name_source,
       CASE coalesce(json_type(body, 'show_tolqc'), 'absent') WHEN 'absent' THEN false
            WHEN 'BOOLEAN' THEN (body ->> 'show_tolqc') = 'true' END AS show_tolqc,
       if(json_type(body, 'nbnatlas') = 'VARCHAR', body ->> 'nbnatlas', NULL) AS nbnatlas,
       if(n_annotations > 0, json_normalize(body -> 'annotation'), NULL) AS annotation,
       if(n_genome_notes > 0, json_normalize(body -> 'genome_notes'), '[]') AS genome_notes,
       nullif(coalesce(json_normalize(body -> 'goat_info'), '{{}}'), 'null') AS goat_info,
       n_annotations, n_genome_notes
FROM (SELECT *, {sql.try_parse_json("portal_body", "OBJECT")} AS body,
             coalesce(json_array_length(body, 'annotation'), 0) AS n_annotations,
             coalesce(json_array_length(body, 'genome_notes'), 0) AS n_genome_notes
      FROM ({SPECIES_NAMES_SQL}) LEFT JOIN name_lookups USING (organism))
"""


def build_tracking_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build species summaries, skipping metagenomes and their host chains (no effect on status)."""
    landing = Landing(spark, data_dir)
    host_index = hosts.build_symbiont_host_index(landing.read("sample_archive"))
    samples_with_hosts = hosts.attach_hosts(
        load_classified_samples(spark, data_dir), host_index
    )
    return species.summarize_species(samples_with_hosts, landing.read("name_lookups"))


def species_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sequencing progress per species: current status, six stages and symbiont statuses."""
    return build_tracking_summaries(spark, data_dir).select(
        "tax_id",
        "current_status",
        *species.STAGE_COLUMNS,
        "tracking_system",
        *species.SYMBIONT_STATUSES,
    )


SPECIES_SUMMARIES_SQL = f"""
SELECT m.* REPLACE (p.common_name AS common_name), annotation,
       CASE WHEN annotation IS NOT NULL THEN 'Annotation Complete'
            WHEN len(assemblies) > 0 THEN 'Assemblies - Submitted'
            WHEN len(runs) > 0 THEN 'Raw Data - Submitted'
            ELSE 'Submitted to BioSamples' END AS current_status
FROM ({SPECIES_MEMBERS_SQL}) m JOIN ({PORTAL_OVERLAY_SQL}) p USING (tax_id)
"""

SPECIES_TRACKING_SQL = f"""
SELECT tax_id, current_status, 'Done' AS biosamples,
       if(len(runs) > 0, 'Done', 'Waiting') AS mapped_reads,
       if(len(assemblies) > 0, 'Done', 'Waiting') AS assemblies_status,
       mapped_reads AS raw_data, 'Waiting' AS annotation_status,
       if(annotation IS NOT NULL, 'Done', 'Waiting') AS annotation_complete,
       [('biosamples', biosamples, 1), ('mapped_reads', mapped_reads, 2),
        ('assemblies', assemblies_status, 3), ('raw_data', raw_data, 4),
        ('annotation', annotation_status, 5), ('annotation_complete', annotation_complete, 6)
       ]::STRUCT(name VARCHAR, status VARCHAR, rank INTEGER)[] AS tracking_system,
       if(len(symbionts_records) > 0, 'Submitted to BioSamples', NULL)
           AS symbionts_biosamples_status,
       if(len(symbionts_assemblies) > 0, 'Assemblies Submitted', NULL)
           AS symbionts_assemblies_status
FROM ({SPECIES_SUMMARIES_SQL})
"""

DOCUMENTED_SPECIES_SQL = f"""
SELECT * FROM ({SPECIES_SUMMARIES_SQL}) JOIN ({TAXON_RANKS_SQL}) USING (tax_id) WHERE outcome = 'ok'
"""


def species_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and counts of each species with a lineage, without building documents."""
    return (
        build_exported_rollup(spark, data_dir)
        .species.filter(species.has_lineage())
        .select(
            "tax_id",
            "organism",
            "common_name",
            "current_status",
            *(
                ancestor_at(rank)["scientific_name"].alias(rank)
                for rank in ("kingdom", "family")
            ),
            "n_specimens",
            "n_symbionts",
            "n_metagenomes",
            "n_runs",
            "n_assemblies",
        )
    )


SPECIES_OVERVIEW_SQL = f"""
SELECT tax_id, organism, common_name, current_status,
       taxonomies[1].scientific_name AS kingdom, taxonomies[5].scientific_name AS family,
       len(records) AS n_specimens, len(symbionts_records) AS n_symbionts,
       len(metagenomes_records) AS n_metagenomes, len(runs) AS n_runs,
       len(assemblies) AS n_assemblies
FROM ({DOCUMENTED_SPECIES_SQL})
"""


def species_geo_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each species' distinct individuals (ToLIDs) and one location entry per specimen."""
    specimens = hosts.specimens_as_hosts(load_classified_samples(spark, data_dir))
    members = enrich_members(specimens, Landing(spark, data_dir).read("name_lookups"))
    geo_entry_schema = record(
        "organism",
        "accession",
        "common_name",
        "sex",
        "organism_part",
        "lat",
        "lng",
        "locality",
    )
    geo_entries = F.array(documents.geo_map_entry().cast(geo_entry_schema)).alias(
        "org_geo_list"
    )
    locations = materialize(
        members.select("tax_id", "turn", geo_entries, "role", "tolid")
    )
    geo_lists = collect_ordered_lists(locations.drop("role", "tolid"), ["tax_id"])
    return documents.collect_tolids(locations, ["tax_id"]).join(geo_lists, "tax_id")


SPECIES_GEO_LISTS_SQL = f"""
SELECT tax_id, list_sort(list(DISTINCT tolid), 'ASC', 'NULLS FIRST') AS tolid,
       list(struct_pack(organism, accession := m.accession, common_name, sex, organism_part, lat,
                        lng := lon, locality) ORDER BY m.accession, line_id) AS org_geo_list
FROM ({MEMBER_RECORDS_SQL}) m JOIN samples USING (line_id) WHERE role = 'specimen' GROUP BY tax_id
"""


def species_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the full 32-field JSON document for each host species."""
    output_dir = scratch_path(spark, "documents")
    release = publish(
        output_dir, build_exported_rollup(spark, data_dir).document_output()
    )
    return document_summaries(release.read(rollup.DOCUMENTS)).selectExpr(
        "tax_id",
        "organism",
        "common_name",
        "current_status",
        "n_specimens AS n_records",
        "n_runs",
        "document",
    )


def species_document_parts(
    spark: SparkSession, data_dir: str, max_entries: int = 50
) -> DataFrame:
    """Export each document in ordered parts, for consumers that can't load large documents."""
    output_dir = scratch_path(spark, "document-parts")
    release = publish(
        output_dir,
        build_exported_rollup(spark, data_dir).document_parts_output(max_entries),
    )
    return read_document_parts(spark, release.path(rollup.DOCUMENT_PARTS))
