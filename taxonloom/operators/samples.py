"""Classify samples and build per-sample records and tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.functions.attributes import (
    attribute_entries,
    attribute_texts,
    collapsed_attributes,
    collapsed_entry,
    first_text,
    joined_terms,
    joined_texts,
)
from taxonloom.functions.lists import n_entries, coalesce_empty
from taxonloom.functions.text import to_sql_literals
from taxonloom.operators.names import with_common_name
from taxonloom.schemas import RECORD_KINDS, SPECIMENS

# Maps member record columns to the attributes whose concatenated text values they hold.
MEMBER_ATTRIBUTES = {
    "organism": v.ORGANISM,
    "sex": v.SEX,
    "organism_part": v.ORGANISM_PART,
    "tolid": v.TOLID,
    "lat": v.LATITUDE,
    "lon": v.LONGITUDE,
    "locality": v.LOCALITY,
}
# Classified sample columns required by the roll-up, excluding runs and assemblies.
CLASSIFIED_COLUMNS = (
    *("line_id", "accession", "tax_id", "checklist", "role", "link", "turn"),
    *(*MEMBER_ATTRIBUTES, "organism_entries", "n_runs", "n_assemblies"),
)


def has_role(*roles: str) -> Column:
    """Check whether a classified sample has one of the given roles."""
    return F.expr(f"role IN ({to_sql_literals(*roles)})")


def order_by_line() -> Column:
    """Return the sort key for members with line numbers: accession, then line number."""
    return F.struct("accession", "line_id")


def order_by_organism() -> Column:
    """Return the sort key for members from files: accession, organism (nulls last), text hash."""
    return F.struct(
        "accession", F.isnull("organism").alias("unnamed"), "organism", "line_id"
    )


def assign_roles(
    samples: DataFrame, checklists: v.Checklists = v.DEFAULT_CHECKLISTS
) -> DataFrame:
    """Add each sample's ``checklist``, its ``role`` and the ``link`` used to resolve its host.

    A sample with a host checklist is a symbiont if its first symbiont flag is 'Y', an error if
    that flag has no text, and a specimen otherwise. Samples missing an accession or taxon are
    rejected.
    """
    checklist = first_text(v.CHECKLIST)
    symbiont_flags = attribute_texts(v.SYMBIONT_FLAG)
    first_flag = F.get(symbiont_flags, 0)
    has_host_checklist = checklist.isin(*checklists.host)
    host_role = (
        F.when(first_flag == "Y", v.SYMBIONT)
        .when(first_flag.isNull() & (F.size(symbiont_flags) > 0), v.ERROR)
        .otherwise(v.SPECIMEN)
    )
    role = (
        F.when(F.isnull("accession") | F.isnull("tax_id"), v.REJECTED)
        .when(has_host_checklist, host_role)
        .when(checklist.isin(*checklists.metagenome), v.METAGENOME)
        .otherwise(v.ERROR)
    )
    symbiont_of = first_text(v.SYMBIONT_OF)
    derived_from = first_text(v.DERIVED_FROM)
    link = F.when(has_host_checklist, symbiont_of).otherwise(derived_from)
    return samples.withColumns({"checklist": checklist, "role": role, "link": link})


def classify(
    samples: DataFrame,
    checklists: v.Checklists = v.DEFAULT_CHECKLISTS,
    order: Callable[[], Column] = order_by_line,
) -> DataFrame:
    """Add the remaining ``CLASSIFIED_COLUMNS``, using ``order`` to build the ``turn`` sort key.

    Spark prunes nested fields only directly above a scan. Extracting them here lets downstream
    joins and unions omit the attribute map and the runs unless they need them.
    """
    enriched = assign_roles(samples, checklists).withColumns(
        {
            **{
                column: joined_texts(name) for column, name in MEMBER_ATTRIBUTES.items()
            },
            "organism_entries": attribute_entries(v.ORGANISM),
            "n_runs": n_entries("experiments.run_accession"),
            "n_assemblies": n_entries("assemblies.accession"),
        }
    )
    return enriched.withColumn("turn", order())


def split_by_role(classified: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per role; every sample is in exactly one of them."""
    return {role: classified.filter(has_role(role)) for role in v.ROLES}


def sample_status() -> Column:
    """Return the submission status of a classified sample.

    Runs take precedence over assemblies, unlike in the species status.
    """
    return (
        F.when(F.col("n_runs") > 0, v.RAW_DATA_SUBMITTED)
        .when(F.col("n_assemblies") > 0, v.ASSEMBLIES_SUBMITTED)
        .otherwise(v.SUBMITTED)
    )


def checklist_error_rows(
    classified: DataFrame,
    checklists: v.Checklists = v.DEFAULT_CHECKLISTS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the samples that failed classification, with any unrecognised checklist."""
    unrecognised = F.when(
        ~F.col("checklist").isin(*checklists.host), F.col("checklist")
    )
    return classified.filter(has_role(v.ERROR)).select(
        *scope,
        F.col("accession").alias("biosample_id"),
        F.coalesce(unrecognised, F.lit(v.CHECKLIST_NOT_FOUND)).alias("checklist"),
    )


def attribute_rows(samples: DataFrame) -> DataFrame:
    """Explode the attribute map into one row per sample and attribute.

    The output columns are accession, field_name, field_value, unit and ontology_term.
    """
    return (
        samples.select("accession", F.explode("characteristics"))
        .filter(F.isnotnull("value"))
        .select("accession", collapsed_entry("key", "value").alias("attribute"))
        .select("accession", "attribute.*")
    )


def specimen_rows(classified: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Project specimens to the ``schemas.SPECIMENS`` schema, leaving the data arrays empty."""
    data_fields = [SPECIMENS[kind.sample_list] for kind in RECORD_KINDS]
    return classified.filter(has_role(v.SPECIMEN)).select(
        *scope,
        F.col("accession").alias("biosample_id"),
        sample_status().alias("tracking_status"),
        collapsed_attributes().alias("characteristics"),
        *(F.array().cast(field.dataType).alias(field.name) for field in data_fields),
        coalesce_empty("relationships").alias("relationships"),
    )


def enrich_members(
    classified: DataFrame,
    name_lookups: DataFrame,
    organism_terms: Callable[[str], Column] = joined_terms,
) -> DataFrame:
    """Filter classified samples to members and add ontology_term, common_name and tracking_status.

    For consumers that expect the organism's units in ontology_term, pass ``joined_units`` as
    ``organism_terms``.
    """
    terms = F.when(F.isnotnull("organism"), organism_terms("organism_entries"))
    members = with_common_name(
        classified.filter(has_role(*v.MEMBER_ROLES)), name_lookups
    )
    return members.withColumns(
        {"ontology_term": terms, "tracking_status": sample_status()}
    )
