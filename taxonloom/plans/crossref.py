"""Build the cross-reference from portal species to the analyses linked to their assemblies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom.operators.crossref import (
    explode_assembly_entries,
    nest_entries,
    collect_study_analyses,
    with_study,
)
from taxonloom.operators.validation import quarantine
from taxonloom.sinks.dataset import QUARANTINE, Output, publish
from taxonloom.sources.pages import parse_portal_pages, portal_species, unusable_pages
from taxonloom.sources.releases import Release
from taxonloom.workspace import materialize

CROSSREF = "assembly_crossref"


def run_crossref(
    api_pages: DataFrame,
    record_xml: DataFrame,
    analyses: DataFrame,
    folder: str,
    last_only: bool = False,
) -> Release:
    """Overwrite the JSON cross-reference; quarantine invalid pages and assemblies with no study."""
    parsed_df = materialize(parse_portal_pages(api_pages))
    species_df = portal_species(parsed_df)
    entries_df = materialize(
        with_study(explode_assembly_entries(species_df), record_xml)
    )
    missing_study_df = quarantine(
        entries_df.filter(F.isnull("study")),
        stage="assemblies",
        key="accession",
        reason=F.lit("no_study"),
        payload=F.col("organism"),
    )
    nested_df = nest_entries(
        species_df, entries_df, collect_study_analyses(entries_df, analyses), last_only
    )
    return publish(
        folder,
        Output(CROSSREF, nested_df, "json"),
        Output(
            f"{CROSSREF}_{QUARANTINE}",
            unusable_pages(parsed_df).unionByName(missing_study_df),
        ),
    )
