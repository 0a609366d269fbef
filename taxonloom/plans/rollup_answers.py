"""Prefetch all remote service responses that a roll-up needs, so that it can run offline."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.execution import run_concurrently
from taxonloom.operators import species
from taxonloom.operators.hosts import specimens_as_hosts
from taxonloom.operators.samples import classify, has_role, order_by_organism
from taxonloom.operators.taxonomy import parse_lineages
from taxonloom.plans.host_chains import (
    ARCHIVE,
    ARCHIVE_COLUMNS,
    with_archive_columns,
    follow_links,
)
from taxonloom.plans.lookup_table import build_lookup_table
from taxonloom.sinks.dataset import Output, publish
from taxonloom.sources.callers import RETRIES_EXHAUSTED_STATUS, RequestPolicy
from taxonloom.sources.landing import HTTP_OK
from taxonloom.sources.lookup_services import LookupService
from taxonloom.sources.releases import Release
from taxonloom.sources.sample_lines import (
    filter_accepted_samples,
    parse_sample_lines,
    read_sample_lines,
)
from taxonloom.workspace import materialize

REQUESTS = "requests"


class RollupServices(NamedTuple):
    """Lookup services for samples (by accession), taxa (by decimal ID) and organism names."""

    sample: LookupService
    taxonomy: LookupService
    name: LookupService
    portal: LookupService


def land_rollup_responses(
    spark: SparkSession,
    input_path: str,
    services: RollupServices,
    folder: str,
    policies: Mapping[str, RequestPolicy] | None = None,
    checklists: v.Checklists = v.DEFAULT_CHECKLISTS,
    line_format: str = "bare",
) -> Release:
    """Fetch the lookup data needed to roll up the JSON Lines files at ``input_path``.

    Atomically publishes ``sample_archive``, ``taxon_xml`` and ``name_lookups``, which make
    ``folder`` a landing zone for that roll-up, along with ``requests``, the outcome per service and
    key. ``policies`` is keyed by service name. Raw responses are cached under ``answers``, so a
    restart or a run on additional files requests only new keys.

    The services are queried concurrently, except for the portal. It waits for the taxonomy lookup
    because it is queried only for species that have a lineage.
    """
    policies = dict.fromkeys(services._fields, RequestPolicy()) | dict(policies or {})
    if unknown_services := set(policies).difference(services._fields):
        raise ValueError(
            f"there are policies for unknown services: {sorted(unknown_services)}"
        )
    parsed_df = parse_sample_lines(read_sample_lines(spark, input_path, line_format))
    members_df = materialize(
        classify(filter_accepted_samples(parsed_df), checklists, order_by_organism)
        .filter(has_role(*v.MEMBER_ROLES))
        .select("tax_id", "role", "link", "turn", "organism", "n_runs", "n_assemblies")
    )

    def query_service(service_name: str, keys_df: DataFrame) -> DataFrame:
        keys_df = materialize(
            keys_df.select(keys_df[0].cast("string").alias("request_key")).distinct()
        )
        path = f"{folder}/answers/{service_name}"
        cached_df = build_lookup_table(
            keys_df, getattr(services, service_name), path, policies[service_name]
        )
        return cached_df.join(keys_df, "request_key", "semi")

    def fetch_samples() -> dict[str, DataFrame]:
        path = f"{folder}/answers/sample"
        responses_df = follow_links(
            members_df, services.sample, path, checklists, policies["sample"]
        )
        return {"sample": responses_df.withColumn("request_key", F.col("accession"))}

    def fetch_names() -> dict[str, DataFrame]:
        return {
            "name": query_service(
                "name", members_df.select("organism").filter(F.col("organism") != "")
            )
        }

    def fetch_species() -> dict[str, DataFrame]:
        taxa_df = species.count_members(specimens_as_hosts(members_df))
        taxonomy_df = query_service("taxonomy", taxa_df.select("tax_id"))
        enriched_df = species.with_lineage(
            taxa_df, parse_lineages(_taxon_xml(taxonomy_df))
        )
        with_lineage_df = enriched_df.filter(species.has_lineage())
        return {
            "taxonomy": taxonomy_df,
            "portal": query_service("portal", with_lineage_df.select("organism")),
        }

    results = run_concurrently(spark, [fetch_samples, fetch_names, fetch_species])
    return publish(
        folder,
        *_build_outputs(
            {name: df for result in results for name, df in result.items()}
        ),
    )


def _build_outputs(responses: Mapping[str, DataFrame]) -> list[Output]:
    matches_df = _response_bodies(responses["name"])
    portal_df = _response_bodies(responses["portal"])
    name_lookups_df = matches_df.toDF("organism", "match_body").join(
        portal_df.toDF("organism", "portal_body"), "organism", "full"
    )
    request_dfs = (
        df.select(
            F.lit(service_name).alias("service"), "request_key", "status", "attempts"
        )
        for service_name, df in responses.items()
    )
    return [
        Output(
            ARCHIVE, with_archive_columns(responses["sample"]).select(ARCHIVE_COLUMNS)
        ),
        Output("taxon_xml", _taxon_xml(responses["taxonomy"])),
        Output("name_lookups", name_lookups_df),
        Output(REQUESTS, reduce(DataFrame.union, request_dfs)),
    ]


def _taxon_xml(responses_df: DataFrame) -> DataFrame:
    return _response_bodies(responses_df).selectExpr(
        "bigint(request_key) AS tax_id", "body AS xml"
    )


def _response_bodies(responses_df: DataFrame) -> DataFrame:
    """Return the body of each successful response.

    Keys that exhausted their retries are kept with a null body to distinguish them from unknown keys.
    """
    return responses_df.filter(
        F.col("status").isin(HTTP_OK, RETRIES_EXHAUSTED_STATUS)
    ).select(
        "request_key", F.when(F.col("status") == HTTP_OK, F.col("body")).alias("body")
    )
