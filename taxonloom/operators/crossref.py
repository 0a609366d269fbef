"""Cross-reference a species' assemblies with their studies and those studies' analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import join_group_aggregates
from taxonloom.functions.lists import coalesce_empty
from taxonloom.functions.structs import named_struct
from taxonloom.functions.text import null_if_empty
from taxonloom.operators.groups import collect_ordered_lists
from taxonloom.schemas import PORTAL_ASSEMBLY_LISTS, STRING
from taxonloom.sources.parsing import with_xml_element
from taxonloom.workspace import materialize

_STUDY_PATH = "ASSEMBLY/STUDY_REF/IDENTIFIERS/PRIMARY_ID"
_RECORD_KEYS = ["page_id", "position"]
_ENTRY_COLUMNS = ["entry_position", "accession", "study"]


def explode_assembly_entries(species: DataFrame) -> DataFrame:
    """Explode each portal record's lists into rows of assembly_list, entry_position, accession."""
    assembly_lists = F.array(
        *(
            named_struct(assembly_list=F.lit(name), accessions=f"{name}.accession")
            for name in PORTAL_ASSEMBLY_LISTS
        )
    )
    return species.select(*_RECORD_KEYS, "organism", F.inline(assembly_lists)).select(
        *_RECORD_KEYS,
        "organism",
        "assembly_list",
        F.posexplode("accessions").alias("entry_position", "accession"),
    )


def with_study(entries: DataFrame, record_xml: DataFrame) -> DataFrame:
    """Add ``study`` from each assembly's XML, parsing only records referenced by ``entries``."""
    referenced_xml = record_xml.join(
        entries.select("accession").distinct(), "accession"
    )
    studies = with_xml_element(referenced_xml, _STUDY_PATH, STRING).select(
        "accession", null_if_empty("element").alias("study")
    )
    return join_group_aggregates(entries, studies, ["accession"], "left")


def collect_study_analyses(entries: DataFrame, analyses: DataFrame) -> DataFrame:
    """Collect sorted ``analyses`` ids for each ``study`` in ``entries``, across all its samples."""
    analysis_ids = materialize(
        analyses.selectExpr("study_accession AS study", "analysis_accession AS turn")
        .dropna()
        .distinct()
        .join(entries.select("study"), "study", "semi")
    )
    return collect_ordered_lists(
        analysis_ids.withColumn("analyses", F.array("turn")), ["study"]
    )


def nest_entries(
    species: DataFrame,
    entries: DataFrame,
    study_analyses: DataFrame,
    last_only: bool = False,
) -> DataFrame:
    """Rebuild each portal record's three lists, adding the ids from ``collect_study_analyses``.

    A study's ids are shuffled once per record, however many entries reference that study. With
    ``last_only``, each list keeps only its last entry, for consumers that expect one per kind.
    """

    def collect_entries(list_name: str) -> Column:
        entry = F.when(F.col("assembly_list") == list_name, F.struct(*_ENTRY_COLUMNS))
        if last_only:
            return F.array_compact(F.array(F.max(entry)))
        return F.sort_array(F.collect_list(entry))

    def with_analyses(entry: Column) -> Column:
        analysis_ids = coalesce_empty(F.col("by_study")[entry["study"]])
        return named_struct(
            accession=entry["accession"], study=entry["study"], analyses=analysis_ids
        )

    record_analyses = join_group_aggregates(
        entries.select(*_RECORD_KEYS, "study").distinct(), study_analyses, ["study"]
    )
    analyses_by_study = F.collect_list(
        F.when(F.isnotnull("analyses"), F.struct("study", "analyses"))
    )
    nested = (
        entries.unionByName(record_analyses, allowMissingColumns=True)
        .groupBy(_RECORD_KEYS)
        .agg(
            F.map_from_entries(analyses_by_study).alias("by_study"),
            *(collect_entries(name).alias(name) for name in PORTAL_ASSEMBLY_LISTS),
        )
    )
    enriched_lists = [
        coalesce_empty(F.transform(name, with_analyses)).alias(name)
        for name in PORTAL_ASSEMBLY_LISTS
    ]
    records = species.select(*_RECORD_KEYS, F.col("organism").alias("organism_name"))
    return records.join(nested, _RECORD_KEYS, "left").select(
        *records.columns, *enriched_lists
    )
