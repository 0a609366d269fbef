"""Build species documents: a species' summary plus all its members, runs and assemblies.

List entries are serialized to JSON before the shuffle, so the task that assembles a document only
concatenates strings. A *fragment* is a row with one member's entries for a subset of the lists.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.execution import sort_merge_join
from taxonloom.functions.structs import named_struct, select_struct_fields
from taxonloom.operators.groups import split_into_parts, collect_sorted_sets
from taxonloom.operators.samples import has_role
from taxonloom.operators.species import STAGE_COLUMNS, SYMBIONT_STATUSES
from taxonloom.operators.taxonomy import with_taxonomies

_ROLE_LISTS = ("records", "experiment", "assemblies")
_MEMBER_LISTS = (
    *(prefix + name for prefix in v.ROLE_PREFIXES.values() for name in _ROLE_LISTS),
    "orgGeoList",
)
DOCUMENT_LISTS = (*_MEMBER_LISTS, "tolid")
_SUMMARY_FIELDS = (
    "tax_id",
    "organism",
    "commonName",
    "commonNameSource",
    "currentStatus",
    "taxonomies",
    *SYMBIONT_STATUSES,
    *STAGE_COLUMNS,
    "trackingSystem",
    "specGeoList",
    "annotation",
    "genome_notes",
    "goat_info",
    "show_tolqc",
    "nbnatlas",
)
DOCUMENT_FIELDS = (*_SUMMARY_FIELDS, *DOCUMENT_LISTS)


def role_lists(**list_cols: Column) -> list[Column]:
    """Return a prefixed column per role and list, null unless the row has that role."""
    return [
        F.when(has_role(role), entries).alias(prefix + name)
        for role, prefix in v.ROLE_PREFIXES.items()
        for name, entries in list_cols.items()
    ]


def count_member_entries(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each member's entries, for use as weights in ``groups.presort_large_groups``."""
    return members.selectExpr(*keys, "turn", "1 + n_runs + n_assemblies AS weight")


def member_record() -> Column:
    """Build the document record struct for a row of ``samples.enrich_members``."""
    return F.expr(
        """struct(accession, struct(organism AS text, ontology_term AS ontologyTerm) AS organism,
                  common_name AS commonName, sex, organism_part AS organismPart, tolid, lat, lon,
                  locality, tracking_status AS trackingSystem)"""
    )


def geo_map_entry() -> Column:
    """Build the portal map entry for an enriched specimen, with or without coordinates."""
    return F.expr("""struct(organism, accession, common_name AS commonName, sex,
                  organism_part AS organismPart, lat, lon AS lng, locality)""")


def collect_tolids(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect distinct specimen ``tolid`` values per group, with one null first if any is missing."""
    return collect_sorted_sets(members.filter(has_role(v.SPECIMEN)), keys, "tolid")


def build_document_fragments(
    members: DataFrame, host_data: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Serialize enriched ``members`` and their ``hosts.data_by_host`` rows to JSON list entries."""
    geo_list = F.when(has_role(v.SPECIMEN), F.array(_to_json(geo_map_entry()))).alias(
        "orgGeoList"
    )
    record_lists = role_lists(records=F.array(_to_json(member_record())))
    data_lists = role_lists(
        experiment=F.transform("experiments", _to_json),
        assemblies=F.transform("assemblies", _to_json),
    )
    return members.select(*keys, "turn", *record_lists, geo_list).unionByName(
        host_data.select(*keys, "turn", *data_lists), allowMissingColumns=True
    )


def build_documents(
    merged_lists: DataFrame, members: DataFrame, species: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build one JSON ``document`` per species from the merged ``build_document_fragments`` output.

    A document that exceeds Spark's 2 GB row limit fails the job. Use ``build_document_parts`` to
    avoid this limit.
    """
    tolids = collect_tolids(members, keys).withColumn(
        "tolid", F.transform("tolid", _to_json_string)
    )
    summaries = sort_merge_join(_build_summaries(species, keys), tolids, keys)
    document = _document_json({name: F.col(name) for name in DOCUMENT_LISTS})
    return sort_merge_join(merged_lists, summaries, keys).select(*keys, document)


def build_document_parts(
    fragments: DataFrame,
    members: DataFrame,
    species: DataFrame,
    keys: Sequence[str],
    max_entries: int,
) -> DataFrame:
    """Build each document as ``n_parts`` smaller documents with a zero-based ``part`` index.

    The entries of all ``DOCUMENT_LISTS``, in order, are split into chunks of ``max_entries``. Each
    part has every document field, but its lists contain only the entries in its own chunk.
    """
    indexed_lists = (
        named_struct(list=F.lit(i), entries=name)
        for i, name in enumerate(_MEMBER_LISTS)
    )
    member_entries = fragments.select(*keys, "turn", F.inline(F.array(*indexed_lists)))
    tolids = members.filter(has_role(v.SPECIMEN)).select(*keys, "tolid").distinct()
    tolid_entries = tolids.withColumns(
        {
            "list": F.lit(len(_MEMBER_LISTS)),
            "entries": F.array(_to_json_string(F.col("tolid"))),
        }
    )
    non_empty = member_entries.unionByName(
        tolid_entries, allowMissingColumns=True
    ).filter("size(entries) > 0")
    parts = (
        split_into_parts(non_empty, keys, ["list", "tolid", "turn"], max_entries)
        .groupBy(*keys, "part", "n_parts")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "list", "entry"))).alias(
                "entries"
            )
        )
    )
    list_cols = {
        name: F.expr(f"filter(entries, e -> e.list = {i}).entry")
        for i, name in enumerate(DOCUMENT_LISTS)
    }
    parts_with_summary = sort_merge_join(parts, _build_summaries(species, keys), keys)
    return parts_with_summary.select(
        *keys, "part", "n_parts", _document_json(list_cols)
    )


def _build_summaries(species: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize each species' fields, excluding the document lists, to a JSON ``summary``."""
    ancestors = select_struct_fields(
        "taxonomies",
        scientificName="scientific_name",
        commonName="common_name",
        tax_id="ancestor_id",
    )
    formatted = with_taxonomies(species).withColumns(
        {
            "commonName": F.col("common_name"),
            "commonNameSource": F.col("common_name_source"),
            "currentStatus": F.col("current_status"),
            "taxonomies": F.map_from_arrays("taxonomies.taxon_rank", ancestors),
            "trackingSystem": F.col("tracking_system"),
            "specGeoList": F.array().cast("array<string>"),
            **{
                name: F.parse_json(name)
                for name in ("annotation", "genome_notes", "goat_info")
            },
        }
    )
    return formatted.select(
        *keys, _to_json(F.struct(*_SUMMARY_FIELDS)).alias("summary")
    )


def _document_json(list_cols: Mapping[str, Column]) -> Column:
    list_fields = chain.from_iterable(
        (F.lit(f',"{name}":['), F.array_join(entries, ","), F.lit("]"))
        for name, entries in list_cols.items()
    )
    summary_prefix = F.left("summary", F.length("summary") - 1)
    return F.concat(summary_prefix, *list_fields, F.lit("}")).alias("document")


def _to_json(record: Column) -> Column:
    return F.coalesce(F.to_json(record, {"ignoreNullFields": "false"}), F.lit("null"))


def _to_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))
