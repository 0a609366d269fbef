"""Rank candidate symbionts for hosts by their prevalence in related, screened hosts.

Each clade-symbiont pair is scored by the Wilson lower bound of the symbiont's prevalence among the
clade's screened hosts: high in a genus with several carriers, low for an isolated observation. A
host's score for a symbiont is the maximum along its lineage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import join_group_aggregates
from taxonloom.functions.lists import coalesce_empty
from taxonloom.operators.groups import first_n_per_group, latest_per_group
from taxonloom.workspace import materialize

# Root clade containing every host, and the only clade for hosts without a lineage.
ALL_HOSTS = "all"

_Z_SCORE = 1.645


def host_clades(hosts: DataFrame, lineages: DataFrame) -> DataFrame:
    """Return one row per ``host_tax_id`` and ``clade_id`` that the host belongs to."""
    ancestors = F.filter("ancestors.ancestor_id", lambda ancestor_id: ancestor_id != "")
    clades = F.array_distinct(F.array_append(coalesce_empty(ancestors), ALL_HOSTS))
    return hosts.join(lineages, F.col("host_tax_id") == F.col("tax_id"), "left").select(
        *hosts.columns, F.explode(clades).alias("clade_id")
    )


def clade_prevalence(pairs: DataFrame, screened_clades: DataFrame) -> DataFrame:
    """Compute ``n_carriers``, ``n_screened`` and the prevalence ``score`` per clade and symbiont."""
    screened_counts = screened_clades.groupBy("clade_id").agg(
        F.count("*").alias("n_screened")
    )
    carrier_counts = (
        pairs.join(screened_clades, "host_tax_id")
        .groupBy("clade_id", "symbiont_tax_id")
        .agg(F.count("*").alias("n_carriers"))
    )
    score = _wilson_lower_bound(F.col("n_carriers"), F.col("n_screened"))
    return join_group_aggregates(
        carrier_counts, screened_counts, ["clade_id"]
    ).withColumn("score", score)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _Z_SCORE * F.sqrt(successes * (1 - successes / trials) + _Z_SCORE**2 / 4)
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)


def suggest_symbionts(
    hosts: DataFrame, pairs: DataFrame, lineages: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` symbionts, with their evidence, for each host absent from ``pairs``.

    A host's score is a maximum over its clades, so its top ``n`` are all among the top ``n`` of
    those clades. Joining hosts to only these candidates therefore still gives an exact ranking.
    """
    all_hosts = (
        hosts.select("host_tax_id", F.lit(False).alias("is_screened"))
        .union(pairs.select("host_tax_id", F.lit(True)))
        .groupBy("host_tax_id")
        .agg(F.max("is_screened").alias("is_screened"))
    )
    clades = materialize(host_clades(all_hosts, lineages))
    rank_order = [F.desc("score"), "symbiont_tax_id"]
    prevalence = clade_prevalence(pairs, clades.filter("is_screened"))
    top_per_clade = first_n_per_group(prevalence, ["clade_id"], rank_order, n).drop(
        "place"
    )
    candidates = join_group_aggregates(
        clades.filter("NOT is_screened"), top_per_clade, ["clade_id"]
    )
    best_scores = latest_per_group(
        candidates, ["host_tax_id", "symbiont_tax_id"], ["score", "clade_id"]
    )
    return first_n_per_group(best_scores, ["host_tax_id"], rank_order, n).select(
        "host_tax_id",
        "place",
        "symbiont_tax_id",
        "score",
        "clade_id",
        "n_carriers",
        "n_screened",
    )
