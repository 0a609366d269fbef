"""Build one summary row per host species: name, counts, curated fields and sequencing progress.

Summaries use only counts and minimums, which are partially aggregated before the shuffle. No
member lists are collected, so even a taxon with a third of all samples does not cause skew.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.execution import join_group_aggregates, sort_merge_join
from taxonloom.operators.hosts import LINK_ATTRIBUTES
from taxonloom.operators.names import with_portal_fields
from taxonloom.operators.samples import has_role


class Stage(NamedTuple):
    """A tracking stage: its name in the stage list, status column and SQL completion predicate."""

    name: str
    column: str
    is_done: str


# The stages that the portal shows, in rank order.
STAGES = (
    Stage("biosamples", "biosamples", "true"),
    Stage("mapped_reads", "mapped_reads", "n_runs > 0"),
    Stage("assemblies", "assemblies_status", "n_assemblies > 0"),
    Stage("raw_data", "raw_data", "n_runs > 0"),
    Stage("annotation", "annotation_status", "false"),
    Stage("annotation_complete", "annotation_complete", "annotation IS NOT NULL"),
)
STAGE_COLUMNS = tuple(stage.column for stage in STAGES)
SYMBIONT_STATUSES = ("symbionts_biosamples_status", "symbionts_assemblies_status")


def count_members(
    samples_with_hosts: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of ``hosts.attach_hosts`` to one row per host taxon with a specimen.

    Returns ``tax_id``, the first specimen's ``organism`` and per-role counts of members
    (n_specimens, ...), runs (n_runs, n_symbionts_runs, ...) and assemblies.
    """
    count_exprs = {}
    for role, prefix in v.ROLE_PREFIXES.items():
        count_exprs[f"n_{role}s"] = f"count_if(role = '{role}')"
        count_exprs[f"n_{prefix}runs"] = f"sum(if(role = '{role}', n_runs, 0))"
        count_exprs[f"n_{prefix}assemblies"] = (
            f"sum(if(role = '{role}', n_assemblies, 0))"
        )
    return (
        samples_with_hosts.filter(F.isnotnull("host_tax_id"))
        .groupBy(*scope, F.col("host_tax_id").alias("tax_id"))
        .agg(
            F.min_by("organism", F.when(has_role(v.SPECIMEN), F.col("turn"))).alias(
                "organism"
            ),
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        )
        .filter("n_specimens > 0")
    )


def member_runs(samples_with_hosts: DataFrame) -> DataFrame:
    """Return one row per run of each sample with a host taxon (flattened document run lists)."""
    member_columns = ["host_tax_id", "role", "line_id", "accession"]
    return (
        samples_with_hosts.filter(F.isnotnull("host_tax_id"))
        .select(*member_columns, F.posexplode("experiments").alias("position", "run"))
        .select(*member_columns, "position", "run.*")
    )


def data_status(prefix: str = "") -> Column:
    """Derive a role's submission status from its counts. Assemblies take precedence over runs."""
    return F.expr(f"""CASE WHEN n_{prefix}assemblies > 0 THEN '{v.ASSEMBLIES_SUBMITTED}'
                 WHEN n_{prefix}runs > 0 THEN '{v.RAW_DATA_SUBMITTED}'
                 ELSE '{v.SUBMITTED}' END""")


def with_tracking(species: DataFrame) -> DataFrame:
    """Add current_status, the ``STAGES`` columns, tracking_system and the symbiont statuses."""
    stage_statuses = {
        stage.column: F.expr(f"if({stage.is_done}, 'Done', 'Waiting')")
        for stage in STAGES
    }
    stage_structs_sql = ", ".join(
        f"struct('{stage.name}' AS name, {stage.column} AS status, {rank} AS rank)"
        for rank, stage in enumerate(STAGES, start=1)
    )
    status = F.when(F.isnotnull("annotation"), v.ANNOTATION_COMPLETE).otherwise(
        data_status()
    )
    return species.withColumns(stage_statuses).withColumns(
        {
            "current_status": status,
            "tracking_system": F.expr(f"array({stage_structs_sql})"),
            "symbionts_biosamples_status": F.when(
                F.col("n_symbionts") > 0, v.SUBMITTED
            ),
            "symbionts_assemblies_status": F.when(
                F.col("n_symbionts_assemblies") > 0, v.SYMBIONT_ASSEMBLIES_SUBMITTED
            ),
        }
    )


def summarize_species(
    samples_with_hosts: DataFrame, name_lookups: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Enrich the ``count_members`` output with common name, portal fields and tracking columns."""
    return with_tracking(
        with_portal_fields(count_members(samples_with_hosts, scope), name_lookups)
    )


def with_lineage(species: DataFrame, lineages: DataFrame) -> DataFrame:
    """Add ``lineage_outcome`` and ``ancestors``. Unmatched taxa get the outcome 'no_lineage'."""
    joined = sort_merge_join(species, lineages, ["tax_id"], "left")
    return joined.fillna({"lineage_outcome": v.NO_LINEAGE})


def has_lineage() -> Column:
    """Check whether a species has a valid lineage, which is required to build its document."""
    return F.col("lineage_outcome") == v.LINEAGE_OK


def phylogenetic_error_rows(species: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return error rows for species without a lineage, ignoring the portal's name overrides."""
    return species.filter(F.col("lineage_outcome") == v.NO_LINEAGE).select(
        *scope,
        F.col("tax_id").cast("string"),
        F.col("organism").alias("scientific_name"),
        F.col("looked_up_name").alias("common_name"),
    )


def with_destination(
    samples_with_hosts: DataFrame, species: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``destination``, the single roll-up output that each sample is routed to.

    ``species`` has a row with the ``lineage_outcome`` of each ``tax_id`` that has a specimen.
    """
    host_taxa = species.select(
        *scope, F.col("tax_id").alias("host_tax_id"), "lineage_outcome"
    )
    lineage_outcome = F.col("lineage_outcome")
    destination = F.when(has_role(v.REJECTED), "rejected").when(
        has_role(v.ERROR), "checklist_errors"
    )
    for role in LINK_ATTRIBUTES:
        is_missing_link = has_role(role) & (F.col("host_outcome") == v.MISSING_LINK)
        destination = destination.when(
            is_missing_link, f"{v.ROLE_PREFIXES[role]}errors"
        )
    destination = (
        destination.when(F.isnull("host_tax_id"), "unresolved_host")
        .when(lineage_outcome.isNull(), "no_host_specimen")
        .when(lineage_outcome == v.UNREADABLE, "unreadable_taxonomy")
        .when(lineage_outcome == v.NO_LINEAGE, "phylogenetic_errors")
        .otherwise("document")
    )
    joined = join_group_aggregates(
        samples_with_hosts, host_taxa, [*scope, "host_tax_id"], "left"
    )
    return joined.withColumn("destination", destination)
