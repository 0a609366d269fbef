"""Community detection in the host-symbiont network using Barber's bipartite modularity.

With one side's modules held fixed, each node on the other side can be assigned its best module
independently (Barber 2007), so the optimization alternates between sides. This alone leaves
communities fragmented, so modules that are each other's best merge candidate are also merged (Liu
and Murata 2010). Each step takes a few joins and aggregations and never decreases the modularity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import join_group_aggregates
from taxonloom.functions.lists import coalesce_zero
from taxonloom.functions.structs import named_struct
from taxonloom.operators.groups import latest_per_group
from taxonloom.workspace import materialize, materialize_with_metric

SIDES = ("host", "symbiont")


def find_modules(pairs: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign a module to each taxon in the distinct (host_tax_id, symbiont_tax_id) ``pairs``.

    Returns one row per ``side`` ('host' or 'symbiont') and ``tax_id``: its ``module`` (identified
    by the symbiont taxon that seeded it), its n_partners and n_partners_inside the module, the
    module's n_hosts and n_symbionts, and the overall ``modularity``. Iteration stops when the
    modularity improves by less than ``min_gain``.
    """
    edges = pairs.select("host_tax_id", "symbiont_tax_id").toDF(*SIDES)
    for side in SIDES:
        degrees = edges.groupBy(side).agg(F.count("*").alias(f"{side}_degree"))
        edges = join_group_aggregates(edges, degrees, [side])
    edges, n_edges = materialize_with_metric(edges, F.greatest(F.count("*"), F.lit(1)))
    seeds = edges.selectExpr(
        "symbiont", "symbiont_degree AS degree", "symbiont AS module"
    )
    seeds = materialize(seeds.distinct())

    previous_modularity = -1.0
    while True:
        hosts = materialize(_find_best_modules(edges, "host", seeds, n_edges))
        symbionts, total_excess = materialize_with_metric(
            _find_best_modules(edges, "symbiont", hosts, n_edges), F.sum("excess")
        )
        labelled_edges = edges.join(
            hosts.selectExpr("host", "module AS host_module"), "host"
        ).join(
            symbionts.selectExpr("symbiont", "module AS symbiont_module"), "symbiont"
        )
        modularity = (total_excess or 0.0) / n_edges
        if modularity - previous_modularity < min_gain:
            return _with_module_sizes(labelled_edges).withColumn(
                "modularity", F.lit(modularity)
            )
        previous_modularity = modularity
        seeds = materialize(
            symbionts.join(
                _find_module_merges(labelled_edges, hosts, symbionts, n_edges),
                "module",
                "left",
            )
            .withColumn("module", F.coalesce("partner", "module"))
            .drop("partner")
        )


def _compute_module_volumes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("module").agg(F.sum("degree").cast("double").alias("volume"))


def _find_best_modules(
    edges: DataFrame, side: str, neighbours: DataFrame, n_edges: int
) -> DataFrame:
    """For each node on ``side``, pick the module with the largest ``excess`` over expected edges."""
    excess = F.col("count") - F.col("degree") * F.col("volume") / n_edges
    (other_side,) = set(SIDES) - {side}
    degree = F.col(f"{side}_degree").alias("degree")
    edge_counts = (
        edges.join(neighbours, other_side).groupBy(side, degree, "module").count()
    )
    candidates = join_group_aggregates(
        edge_counts, _compute_module_volumes(neighbours), ["module"]
    ).withColumn("excess", excess)
    return latest_per_group(
        candidates.drop("count", "volume"), [side], ["excess", "module"]
    )


def _find_module_merges(
    labelled_edges: DataFrame, hosts: DataFrame, symbionts: DataFrame, n_edges: int
) -> DataFrame:
    """Return the (``module``, ``partner``) pairs that are each other's highest-gain merge."""
    volumes = (
        _compute_module_volumes(hosts)
        .toDF("module", "hosts")
        .join(_compute_module_volumes(symbionts), "module", "full")
        .select("module", coalesce_zero("hosts"), coalesce_zero("volume"))
    )
    module_cols = ("host_module", "symbiont_module")
    expected_edges = F.expr("hosts_a * guests_b + hosts_b * guests_a") / n_edges
    candidates = (
        labelled_edges.groupBy(
            F.least(*module_cols).alias("a"), F.greatest(*module_cols).alias("b")
        )
        .count()
        .join(volumes.toDF("a", "hosts_a", "guests_a"), "a")
        .join(volumes.toDF("b", "hosts_b", "guests_b"), "b")
        .withColumn("gain", F.col("count") - expected_edges)
        .filter("a < b AND gain > 0")
        .selectExpr(
            "explode(array(a, b)) AS chooser", "gain", "b AS module", "a AS partner"
        )
    )
    best_merges = latest_per_group(
        candidates, ["chooser"], ["gain", "module", "partner"]
    )
    return (
        best_merges.groupBy("module", "partner")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def _with_module_sizes(labelled_edges: DataFrame) -> DataFrame:
    endpoints = [
        named_struct(side=F.lit(side), tax_id=side, module=f"{side}_module")
        for side in SIDES
    ]
    is_inside = (F.col("host_module") == F.col("symbiont_module")).alias("is_inside")
    members = materialize(
        labelled_edges.select(is_inside, F.inline(F.array(*endpoints)))
        .groupBy("side", "tax_id", "module")
        .agg(
            F.count("*").alias("n_partners"),
            F.count_if("is_inside").alias("n_partners_inside"),
        )
    )
    module_sizes = members.groupBy("module").agg(
        *(F.count_if(F.col("side") == side).alias(f"n_{side}s") for side in SIDES)
    )
    return join_group_aggregates(members, module_sizes, ["module"]).select(
        *members.columns, "n_hosts", "n_symbionts"
    )
