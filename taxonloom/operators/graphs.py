"""Traverse graphs of any depth in a logarithmic number of joins.

Each iteration self-joins the paths found so far (pointer jumping), keeps only ids and is
materialized in the shared folder. Paths are never stored as lists, and there is no depth limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom.workspace import materialize, materialize_with_metric

_JUMPS_PER_PASS = 3


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Follow every chain of ``edges`` (one non-null ``parent`` per ``node``) to its root.

    Returns ``node``, ``end`` (the first id on its chain that has no parent) and ``hops``. The last
    two are null for a node that is on a cycle or leads into one. ``edges`` is read several times.
    """
    paths = edges.selectExpr("node", "parent AS at", "1L AS hops", "false AS ended")
    stride = 1
    while True:
        jump_table = paths.toDF("at", "onward_at", "onward_hops", "onward_ended")
        for _ in range(_JUMPS_PER_PASS):
            paths = _jump_pointers(paths, jump_table)
        stride *= _JUMPS_PER_PASS + 1
        paths, max_hops = materialize_with_metric(
            paths, F.expr("max(if(ended, hops, 0))")
        )
        # Every chain shorter than the stride is resolved. A longer one would contain a chain of
        # exactly stride - 1 hops, so if there is none, all unresolved paths lead into cycles.
        if (max_hops or 0) < stride - 1:
            break
    return paths.selectExpr(
        "node", "if(ended, at, NULL) AS `end`", "if(ended, int(hops), NULL) AS hops"
    )


def _jump_pointers(paths: DataFrame, jump_table: DataFrame) -> DataFrame:
    return paths.join(jump_table, "at", "left").selectExpr(
        "node",
        "coalesce(onward_at, at) AS at",
        "hops + coalesce(onward_hops, 0) AS hops",
        "coalesce(onward_ended, true) AS ended",
    )


def all_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of ``parent`` edges (node, ancestor, hops), minus self-loops."""
    candidates = edges.select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("hops")
    )
    depth = 1
    while True:
        non_self_paths = candidates.filter(F.col("node") != F.col("ancestor"))
        paths, max_hops = materialize_with_metric(non_self_paths, F.max("hops"))
        if (max_hops or 0) < depth:
            return paths
        # Extend only from each node's farthest ancestor, so no path is built twice.
        frontier = paths.filter(F.col("hops") == depth).selectExpr(
            "node", "ancestor AS via"
        )
        extended = frontier.join(paths.withColumnRenamed("node", "via"), "via").select(
            "node", "ancestor", (F.col("hops") + depth).alias("hops")
        )
        candidates = (
            paths.union(extended)
            .groupBy("node", "ancestor")
            .agg(F.min("hops").alias("hops"))
        )
        depth *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (two columns) with their component's minimum id.

    Returns ``node`` and ``component`` for every node except each component's minimum. Each
    iteration links nodes to their smallest neighbour and contracts the resulting trees to their
    roots, which at least halves the node count every two iterations. The neighbours of a
    high-degree node are never collected in one place.
    """
    edges, n_edges = _deduplicate_edges(edges.toDF("high", "low"))
    merged = edges.limit(0).toDF("node", "parent")
    while n_edges:
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots = find_chain_roots(materialize(parents)).select("node", "end")
        merged = merged.union(roots)
        for endpoint in ("high", "low"):
            edges = edges.join(roots.toDF(endpoint, "root"), endpoint, "left")
            edges = edges.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        edges, n_edges = _deduplicate_edges(edges)
    return find_chain_roots(merged).select("node", F.col("end").alias("component"))


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter(F.col("high") != F.col("low")).select(
        F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")
    )
    return materialize_with_metric(canonical_edges.distinct(), F.count("*"))
