"""Genome assembly reports: latest versions, sequencing run totals and unassembled taxa."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonloom.execution import join_group_aggregates
from taxonloom.functions.lists import total
from taxonloom.functions.text import iso_date, whole_number
from taxonloom.operators.groups import latest_per_group

# Library strategies reported separately in the backlog, keyed by output column name.
BACKLOG_STRATEGIES = {"wgs_bases": "WGS", "hic_bases": "Hi-C", "rna_bases": "RNA-Seq"}


def get_latest_assemblies(assemblies: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each assembly's highest version, with typed columns and its sample's ``tax_id``."""
    typed = assemblies.filter(F.col("accession") != "").select(
        "accession",
        whole_number("version", max_digits=9).alias("version"),
        iso_date("last_updated").alias("last_updated"),
        "sample_accession",
        "study_id",
    )
    sample_taxa = archive.select(F.col("accession").alias("sample_accession"), "tax_id")
    return (
        latest_per_group(typed, ["accession"], order=typed.columns[1:])
        .join(sample_taxa, "sample_accession", "left")
        .select(*typed.columns, "tax_id")
    )


def with_is_latest(assemblies: DataFrame) -> DataFrame:
    """Flag each taxon's most recently updated assembly, breaking ties by lowest accession."""
    sort_key = F.struct(
        F.isnull("last_updated"), -F.unix_date("last_updated"), "accession"
    )
    latest = assemblies.groupBy("tax_id").agg(
        F.min_by("accession", sort_key).alias("newest")
    )
    return join_group_aggregates(assemblies, latest, ["tax_id"], "left").select(
        *assemblies.columns,
        F.col("accession").eqNullSafe(F.col("newest")).alias("is_newest"),
    )


def find_unassembled_taxa(runs: DataFrame, assemblies: DataFrame) -> DataFrame:
    """Return taxa that have whole-genome reads but no assembly, with base counts per strategy."""
    strategy = F.col("library_strategy")
    bases = F.col("base_count")
    is_other = strategy.isNull() | ~strategy.isin(*BACKLOG_STRATEGIES.values())
    is_wgs = strategy == BACKLOG_STRATEGIES["wgs_bases"]
    return (
        runs.filter(F.isnotnull("tax_id") & (bases > 0))
        .groupBy("tax_id")
        .agg(
            F.count("*").alias("n_runs"),
            *(
                total(F.when(strategy == name, bases)).alias(column)
                for column, name in BACKLOG_STRATEGIES.items()
            ),
            total(F.when(is_other, bases)).alias("other_bases"),
            F.min(F.when(is_wgs, F.col("first_public"))).alias("waiting_since"),
        )
        .filter(F.col("wgs_bases") > 0)
        .join(assemblies.select("tax_id").distinct(), "tax_id", "anti")
    )


def aggregate_runs_as_of_assembly(assemblies: DataFrame, runs: DataFrame) -> DataFrame:
    """For each assembly, aggregate its taxon's runs that were public as of the assembly date.

    Runs and assembly dates are pre-aggregated to one row per taxon and day before computing running
    totals. This avoids joining assemblies to individual runs and limits each window partition to
    the number of distinct dates.
    """
    daily_keys = ["tax_id", "last_updated"]
    releases = runs.select(
        "tax_id",
        F.col("first_public").alias("last_updated"),
        "run_accession",
        "base_count",
    )
    daily_totals = (
        releases.unionByName(assemblies.select(daily_keys), allowMissingColumns=True)
        .dropna(subset=daily_keys)
        .groupBy(daily_keys)
        .agg(
            F.count("run_accession").alias("n_runs"),
            total("base_count").alias("bases"),
            F.max("run_accession").alias("run"),
        )
    )
    cumulative_window = Window.partitionBy("tax_id").orderBy("last_updated")
    run_date = F.when(F.isnotnull("run"), F.col("last_updated"))
    running_totals = daily_totals.select(
        *daily_keys,
        F.sum("n_runs").over(cumulative_window).alias("n_runs"),
        F.sum("bases").over(cumulative_window).alias("total_bases"),
        F.last("run", ignorenulls=True).over(cumulative_window).alias("latest_run"),
        F.max(run_date).over(cumulative_window).alias("latest_run_date"),
    )
    return (
        assemblies.join(running_totals, daily_keys, "left")
        .select("accession", *running_totals.columns)
        .fillna(0, ["n_runs", "total_bases"])
    )
