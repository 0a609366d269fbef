"""Sequencing progress metrics over time and by taxonomic group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.execution import join_group_aggregates
from taxonloom.functions.lists import coalesce_zero, total
from taxonloom.functions.text import iso_date, utc_date
from taxonloom.operators.groups import earliest_per_group
from taxonloom.operators.species import has_lineage
from taxonloom.operators.taxonomy import ancestor_at, lineage_rows
from taxonloom.workspace import materialize

CLADE_RANKS = ("kingdom", "phylum", "class", "order")
STATUS_COUNTS = {
    "n_submitted": v.SUBMITTED,
    "n_raw_data": v.RAW_DATA_SUBMITTED,
    "n_assembled": v.ASSEMBLIES_SUBMITTED,
    "n_annotated": v.ANNOTATION_COMPLETE,
}
MILESTONES = {
    "sampled": "first_sample",
    "sequenced": "first_run",
    "assembled": "first_assembly",
}


def compute_lead_times(
    archive: DataFrame, runs: DataFrame, assemblies: DataFrame
) -> DataFrame:
    """Return each taxon's first sample, run and assembly dates, and the days between them.

    Runs and assemblies are attributed to the taxon of their sample.
    """
    sample_key = F.col("sample_accession").alias("accession")
    first_runs = runs.groupBy(sample_key).agg(F.min("first_public").alias("sequenced"))
    first_assembly_date = F.min(iso_date("last_updated"))
    first_assemblies = assemblies.groupBy(sample_key).agg(
        first_assembly_date.alias("assembled")
    )
    return (
        archive.filter(F.isnotnull("tax_id"))
        .select("accession", "tax_id", utc_date("released_at").alias("sampled"))
        .join(first_runs, "accession", "left")
        .join(first_assemblies, "accession", "left")
        .groupBy("tax_id")
        .agg(
            *(
                F.min(milestone).alias(column)
                for milestone, column in MILESTONES.items()
            )
        )
        .withColumn("days_to_run", F.datediff("first_run", "first_sample"))
        .withColumn("days_to_assembly", F.datediff("first_assembly", "first_run"))
    )


def compute_monthly_totals(lead_times: DataFrame) -> DataFrame:
    """Count new and cumulative taxa per milestone for every month, from ``compute_lead_times``."""
    events = lead_times.unpivot([], list(MILESTONES.values()), "column", "day").dropna()
    monthly_counts = events.groupBy(F.trunc("day", "month").alias("month")).agg(
        *(
            F.count_if(F.col("column") == column).alias(name)
            for name, column in MILESTONES.items()
        )
    )
    # An unpartitioned window is safe here because there is at most one row per month.
    month_window = Window.orderBy("month")
    fill_until = F.coalesce(
        F.add_months(F.lead("month").over(month_window), -1), "month"
    )
    running_totals = monthly_counts.withColumn("until", fill_until).withColumns(
        {f"total_{name}": F.sum(name).over(month_window) for name in MILESTONES}
    )
    months = F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))
    has_events = F.col("month_start") == F.col("month")
    return running_totals.withColumn("month_start", F.explode(months)).select(
        "month_start",
        *(
            coalesce_zero(F.when(has_events, F.col(name))).alias(f"new_{name}")
            for name in MILESTONES
        ),
        *(f"total_{name}" for name in MILESTONES),
    )


def compute_clade_totals(species: DataFrame) -> DataFrame:
    """Count species that have a lineage by status, with rollup subtotals over ``CLADE_RANKS``."""
    rank_columns = {
        f"{rank}_name": ancestor_at(rank)["scientific_name"] for rank in CLADE_RANKS
    }
    status = F.col("current_status")
    totals = (
        species.filter(has_lineage())
        .withColumns(rank_columns)
        .rollup(*rank_columns)
        .agg(
            F.count("*").alias("n_species"),
            F.sum("n_specimens").alias("n_specimens"),
            *(
                F.count_if(status == label).alias(name)
                for name, label in STATUS_COUNTS.items()
            ),
            F.count_if(F.col("n_symbionts") > 0).alias("n_with_symbionts"),
        )
    )
    return totals.select(
        F.size(F.array_compact(F.array(*rank_columns))).alias("depth"), "*"
    )


def build_tree_nodes(lineages: DataFrame, archive: DataFrame) -> DataFrame:
    """Return one row per ancestor ID with its name, parent, and descendant taxon and sample counts.

    If lineages conflict, the lowest taxon ID takes precedence; ``n_parents`` exposes conflicts.
    """
    sample_counts = archive.groupBy("tax_id").agg(F.count("*").alias("samples"))
    valid_ancestors = F.filter(
        "ancestors", lambda ancestor: ancestor["ancestor_id"] != ""
    )
    is_first_occurrence = F.array_position("ids", F.col("node.ancestor_id")) > F.col(
        "position"
    )
    lineage_nodes = (
        lineages.select("tax_id", valid_ancestors.alias("up"))
        .join(sample_counts, "tax_id", "left")
        .select("*", F.col("up.ancestor_id").alias("ids"))
        .select(
            "tax_id", "samples", "ids", F.posexplode("up").alias("position", "node")
        )
        .select(
            F.col("node.ancestor_id").alias("node_id"),
            "node.taxon_rank",
            "node.scientific_name",
            F.get("ids", F.col("position") + 1).alias("parent_id"),
            "tax_id",
            "position",
            "samples",
            is_first_occurrence.alias("is_new"),
        )
    )
    nodes = earliest_per_group(
        lineage_nodes,
        ["node_id"],
        ["tax_id", "position"],
        n_parents=F.count_distinct("parent_id"),
        n_taxa=F.count_if("is_new"),
        n_samples=total(F.when(F.col("is_new"), F.col("samples"))),
    )
    return nodes.drop("tax_id", "position", "samples", "is_new")


def find_assembled_relatives(species: DataFrame, lineages: DataFrame) -> DataFrame:
    """Find the nearest ancestor with assembled descendants for each species with no assembly.

    Assembled species are pre-aggregated by ancestor to avoid a species-to-species join.
    """
    flagged_species = species.select(
        "tax_id", (F.col("n_assemblies") > 0).alias("is_assembled")
    )
    flagged_species = materialize(flagged_species.join(lineages, "tax_id", "left"))
    ancestry = lineage_rows(flagged_species).filter(F.col("ancestor_id") != "")
    is_assembled = F.col("is_assembled")
    assembled_clades = (
        ancestry.filter(is_assembled)
        .groupBy("ancestor_id")
        .agg(
            F.count_distinct("tax_id").alias("n_relatives"),
            F.min("tax_id").alias("relative_tax_id"),
        )
    )
    unassembled = ancestry.filter(~is_assembled).select(
        "tax_id", "ancestor_id", "taxon_rank", "position"
    )
    candidates = join_group_aggregates(unassembled, assembled_clades, ["ancestor_id"])
    return (
        flagged_species.filter(~is_assembled)
        .select("tax_id")
        .join(
            earliest_per_group(candidates, ["tax_id"], ["position"]), "tax_id", "left"
        )
        .fillna({"n_relatives": 0})
    )
