"""Exact top-k search by inner product, with a ball tree per shard (Ram and Gray, 2012)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import register_pickle_by_value
from taxonloom.operators.groups import first_n_per_group
from taxonloom.workspace import materialize, materialize_with_metric

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_WAVE_GROWTH = 16
_ROUNDING_TOLERANCE = 1e-9
_EXACT_IN_DOUBLES, _EXACT_IN_LONGS = 2**52, 2**62


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    Left out are rows without an id, and vectors that are null or hold a null or non-finite
    component. A scaled component that doesn't fit 64 bits fails the job.
    """

    def rounded(x: Column) -> Column:
        scaled = x.cast("double") * scale
        too_large = F.raise_error("a scaled component doesn't fit 64 bits")
        return F.when(F.abs(scaled) >= float(_HIGHEST), too_large).otherwise(
            F.floor(scaled)
        )

    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return embeddings.filter(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", rounded).alias("vector")
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    leaf_rows: int = 256,
) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both inputs are results of ``quantize``. A task searches one shard of about ``shard_rows``
    vectors for one block of about ``block_rows`` queries. Shards are searched in growing waves,
    and each wave starts from the kth scores that the earlier ones reached.

    Ties go to the smaller id, and no query finds a row with its own id. Vectors that repeat an id
    are candidates each; queries that repeat an id count once, by their greatest vector. A score
    that the search has to compute and that doesn't fit 64 bits fails the job. Other columns are
    ignored, and no rows give no rows.

    A shorter vector counts as padded with zeros. A task holds all its rows at the width that both
    a query and a vector reach, so lower the sizes if a few of each are very long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    numbered = vectors.select(
        "vec_id", "vector", F.monotonically_increasing_id().alias("serial")
    )
    vectors, n_vectors = materialize_with_metric(numbered, F.count("*"))
    asked = queries.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.max("vector").alias("vector")
    )
    queries, n_queries = materialize_with_metric(asked, F.count("*"))
    n_shards = max(1, math.ceil(n_vectors / shard_rows))
    n_blocks = max(1, math.ceil(n_queries / block_rows))
    vectors = vectors.select(
        "vec_id", "vector", _hash_bucket("serial", n_shards).alias("shard")
    )
    queries = queries.withColumn("block", _hash_bucket("query_id", n_blocks))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, leaf_rows)

    def search_wave(shards: range, floored: DataFrame) -> DataFrame:
        stored = vectors.filter(F.col("shard").between(shards[0], shards[-1]))
        left, right = (
            side.repartition(len(shards) * n_blocks, "shard", "block").groupBy(
                "shard", "block"
            )
            for side in (
                stored.withColumn("block", _explode_range(range(n_blocks))),
                floored.withColumn("shard", _explode_range(shards)),
            )
        )
        return left.cogroup(right).applyInArrow(
            search, "query_id long, vec_id long, score long"
        )

    def ranked(hits: DataFrame) -> DataFrame:
        return first_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)

    register_pickle_by_value()
    wave = range(1)
    best = ranked(search_wave(wave, queries.withColumn("floor", F.lit(_LOWEST))))
    while wave := range(wave.stop, min(n_shards, wave.stop * _WAVE_GROWTH)):
        best = materialize(best)
        floors = best.filter(F.col("place") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        found = search_wave(wave, queries.join(floors, "query_id", "left"))
        best = ranked(best.drop("place").unionByName(found))
    return best.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _hash_bucket(column: str, n_parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_parts)).cast("int")


def _explode_range(numbers: range) -> Column:
    return F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1])))


@dataclass(frozen=True)
class Ball:
    """A node of a ball tree: the points in ``rows`` lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple["Ball", ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> "Ball":
        """Build the tree, halving each ball along the line between two far-apart points."""
        own = points[rows].astype(float)
        centre = own.mean(axis=0)
        distances = np.linalg.norm(own - centre, axis=1)
        halves = ()
        if len(rows) > leaf_rows:
            pole = own[distances.argmax()]
            opposite = own[np.linalg.norm(own - pole, axis=1).argmax()]
            ordered = rows[np.argsort(own @ (pole - opposite))]
            halves = tuple(
                cls.around(points, h, leaf_rows) for h in np.array_split(ordered, 2)
            )
        allowance = _ROUNDING_TOLERANCE * (distances.max() + np.linalg.norm(centre))
        return cls(centre, distances.max() + allowance, rows, halves)


class TreeSearch:
    """Branch and bound for many queries at once. ``floors`` are their kth scores so far."""

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int
    ):
        self.queries = queries
        self.query_ids = query_ids
        self.floors = floors.copy()
        self.k = k
        self.directions = queries.astype(float)
        self.norms = np.linalg.norm(self.directions, axis=1)
        self.scores = np.full((len(queries), k), _LOWEST)
        self.ids = np.full((len(queries), k), _HIGHEST)
        self.n_scored = 0

    def run(self, points: np.ndarray, ids: np.ndarray, leaf_rows: int) -> None:
        """Search the points. Each query enters the half with the higher upper bound first."""
        root = Ball.around(points, np.arange(len(points)), leaf_rows)
        everyone = np.arange(len(self.queries))
        pending = [(root, everyone, self._bounds(root, everyone))]
        while pending:
            ball, active, bounds = pending.pop()
            active = active[bounds >= self.floors[active]]
            if not len(active):
                continue
            if not ball.halves:
                self._score(active, points[ball.rows], ids[ball.rows])
                continue
            left, right = ball.halves
            left_bounds = self._bounds(left, active)
            right_bounds = self._bounds(right, active)
            left_first = left_bounds >= right_bounds
            pending.append((left, active[~left_first], left_bounds[~left_first]))
            pending.append((right, active, right_bounds))
            pending.append((left, active[left_first], left_bounds[left_first]))

    def _bounds(self, ball: Ball, active: np.ndarray) -> np.ndarray:
        return self.directions[active] @ ball.centre + self.norms[active] * ball.radius

    def _score(self, active: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        scores = self._products(active, points, ids)
        self.n_scored += scores.size
        reaching = np.flatnonzero(
            scores >= self.floors[active, None].astype(scores.dtype)
        )
        owners = active[reaching // len(points)]
        ids = ids[reaching % len(points)]
        is_other = self.query_ids[owners] != ids
        scores = scores.ravel()[reaching[is_other]].astype(np.int64)
        self._keep_best(owners[is_other], scores, ids[is_other])

    def _products(
        self, active: np.ndarray, points: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Exact inner products. Doubles are far faster, and are used where no sum can be rounded.

        No partial sum exceeds the product of the two vectors' norms.
        """
        doubles = points.astype(float)
        greatest = self.norms[active].max() * np.linalg.norm(doubles, axis=1).max()
        if greatest < _EXACT_IN_DOUBLES:
            return self.directions[active] @ doubles.T
        if greatest < _EXACT_IN_LONGS:
            return self.queries[active] @ points.T
        scores = self.queries[active].astype(object) @ points.astype(object).T
        scores[self.query_ids[active, None] == ids] = 0
        if abs(scores).max() > _HIGHEST:
            raise OverflowError("an inner product doesn't fit 64 bits")
        return scores.astype(np.int64)

    def _keep_best(
        self, owners: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the best ``k`` of the queries that are their ``owners``."""
        improved = np.unique(owners)
        owners = np.append(np.repeat(improved, self.k), owners)
        scores = np.append(self.scores[improved], scores)
        ids = np.append(self.ids[improved], ids)
        order = np.lexsort((ids, ~scores, owners))
        best = order[owners[order].searchsorted(improved)[:, None] + np.arange(self.k)]
        self.scores[improved], self.ids[improved] = scores[best], ids[best]
        self.floors[improved] = np.maximum(
            self.floors[improved], self.scores[improved, -1]
        )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    lengths = [
        pc.list_value_length(side["vector"]).to_numpy() for side in (shard, block)
    ]
    width = int(min(own.max(initial=1) for own in lengths))
    points, queries = (np.zeros((len(own), width), np.int64) for own in lengths)
    for matrix, own, side in zip((points, queries), lengths, (shard, block)):
        components = pc.list_flatten(pc.list_slice(side["vector"], 0, width))
        matrix[np.arange(width) < own[:, None]] = components.to_numpy()

    query_ids = block["query_id"].to_numpy()
    search = TreeSearch(
        queries, query_ids, block["floor"].fill_null(_LOWEST).to_numpy(), k
    )
    if len(points):
        search.run(points, shard["vec_id"].to_numpy(), leaf_rows)
    hits = (search.scores > _LOWEST) & (search.scores >= search.floors[:, None])
    owners = query_ids[hits.nonzero()[0]]
    return pa.table(
        {"query_id": owners, "vec_id": search.ids[hits], "score": search.scores[hits]}
    )
