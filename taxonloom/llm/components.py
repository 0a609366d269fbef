"""Connected components for graphs made mostly of stars and cliques, like near-duplicate graphs.

Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each iteration labels every node
with the first of itself and its neighbours in a random order, then merges nodes that share a label.
Stars and cliques collapse immediately, and any other graph shrinks by a constant factor.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import register_pickle_by_value
from taxonloom.workspace import materialize, materialize_with_metric

MAX_EDGES_PER_TASK = 200_000


def label_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, iteration: int = 0
) -> DataFrame:
    """Label each ``node`` in a (``node``, ``other``) edge list with its ``component``.

    A component is identified by one of its nodes. The graph is contracted until at most
    ``max_edges_per_task`` edges remain, then a single task runs union-find on them. The neighbours
    of a high-degree node are never collected. ``edges`` is read twice.
    """
    endpoints = F.array("node", "other")
    neighbours = edges.select(
        F.explode(endpoints).alias("end"), endpoints.alias("both")
    ).select(F.col("end").alias("node"), F.explode("both").alias("name"))
    rank = F.xxhash64("name", *map(F.lit, range(iteration)))
    labels = materialize(
        neighbours.groupBy("node").agg(F.min_by("name", rank).alias("component"))
    )
    remaining, n_remaining = materialize_with_metric(
        contract_edges(edges, labels), F.count("*")
    )
    if not n_remaining:
        return labels
    if n_remaining > max_edges_per_task:
        return relabel_nodes(
            labels, label_components(remaining, max_edges_per_task, iteration + 1)
        )
    register_pickle_by_value()
    components = remaining.coalesce(1).mapInArrow(
        _union_find, "node long, component long"
    )
    return relabel_nodes(labels, materialize(components))


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Map endpoints to their ``components``, if any, and drop self-loops and duplicate edges."""
    for endpoint in ("node", "other"):
        edges = relabel_nodes(edges, components, endpoint)
    return orient_edges(edges.filter(F.col("node") != F.col("other"))).distinct()


def relabel_nodes(
    df: DataFrame, components: DataFrame, column: str = "component"
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    joined = df.join(
        components.select("node", "component").toDF(column, "label"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("label", column)).select(df.columns)


def orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge so that the larger endpoint comes first."""
    return edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    yield pa.record_batch(
        {"node": list(parents), "component": list(map(find_root, parents))}
    )
