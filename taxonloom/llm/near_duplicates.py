"""Near-duplicate detection by MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each text gets m small groups of minhashes (half keys), and every pair of half keys is the key of
one hash table. This gives m(m - 1)/2 tables for the cost of hashing m half keys.

Buckets are never expanded into all pairs. Identical shingle sets are deduplicated first. Each
bucket member is then compared with one pivot, which connects a cluster of near-duplicates in linear
time. Only members still in different components are screened pairwise, in tiles. If there are many,
as with texts from one template, a prefix filter first removes those that cannot match. Every match
is verified on the full shingle sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import join_group_aggregates
from taxonloom.functions.lists import coalesce_zero
from taxonloom.llm.components import (
    contract_edges,
    label_components,
    orient_edges,
    relabel_nodes,
)
from taxonloom.llm.shingles import SCREEN_FIELDS, SimilarityConfig
from taxonloom.llm.tables import broadcast_if_small, row_key
from taxonloom.operators.groups import first_n_per_group
from taxonloom.workspace import materialize, materialize_with_metric

TILE_ROWS = 256

_SCATTERED_TILES, _HUBS_PER_BUCKET = 16, 4
_SCREENINGS_PER_SHUFFLED_ROW = 50.0


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals ``doc_id``. A text that is null or has no words matches nothing. Rows that share an id
    are each clustered by their own text. A null id is kept only if its component has no other id.
    Texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    return _classify_documents(documents, similarity, tile_rows).drop("key")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    classified = _classify_documents(documents, similarity, TILE_ROWS)
    duplicate_keys = broadcast_if_small(
        classified.groupBy("key", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    keyed = documents.select(F.struct("*").alias("row"), _document_key())
    deduplicated = keyed.join(
        duplicate_keys.filter("kept"), "key", "semi"
    ).dropDuplicates(["key"])
    return (
        keyed.join(duplicate_keys, "key", "anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _document_key() -> Column:
    return row_key("doc_id", "text").alias("key")


def _classify_documents(
    documents: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    texts = documents.select(_document_key(), "text")
    sketches = materialize(
        texts.select("key", similarity.sketch("text").alias("sketch")).select(
            "key", "sketch.*", F.monotonically_increasing_id().alias("node")
        )
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    distinct_sets = materialize(
        non_empty.groupBy("fingerprint").agg(F.min("node").alias("node"))
    )
    components = _find_components(
        non_empty.join(distinct_sets, "node", "semi"), texts, similarity, tile_rows
    )

    labelled = non_empty.select("fingerprint", "key", "n_shingles").join(
        _with_component(distinct_sets, components), "fingerprint"
    )
    labelled = materialize(labelled.select("key", "n_shingles", "component"))
    min_ids = labelled.groupBy("component").agg(F.min("key.id").alias("component_id"))
    clustered = join_group_aggregates(labelled, min_ids, ["component"]).drop(
        "component"
    )
    empty_docs = sketches.filter(F.col("n_shingles") == 0).select(
        "key", "n_shingles", F.col("key.id").alias("component_id")
    )
    doc_id = F.col("key.id")
    return clustered.unionByName(empty_docs).select(
        doc_id.alias("doc_id"),
        "*",
        doc_id.eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return ``node`` and ``component`` for at least the distinct shingle sets with a match."""
    colliding = materialize(_with_shared_halves(sketches))
    members = colliding.select("node", _explode_buckets())
    pivots = (
        members.groupBy("bucket")
        .agg(
            F.min_by("node", F.xxhash64("node")).alias("other"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") > 1)
    )
    pivot_pairs = join_group_aggregates(members, pivots, ["bucket"]).filter(
        F.col("node") != F.col("other")
    )
    screens = colliding.select("node", "screen")
    screened_pairs = materialize(
        pivot_pairs.select("node", "other")
        .distinct()
        .join(screens, "node")
        .join(screens.toDF("other", "other_screen"), "other")
        .withColumn(
            "may_link", similarity.may_link(F.col("screen"), F.col("other_screen"))
        )
        .select("node", "other", "may_link")
    )
    texts = _fetch_pair_texts(screened_pairs, colliding, texts)
    edges = _verify_pairs(screened_pairs.filter("may_link"), texts, similarity)
    labelled = materialize(_with_component(colliding, label_components(edges)))
    buckets, max_unmerged = _find_multi_component_buckets(labelled, tile_rows)
    candidates = (
        _filter_candidate_nodes(labelled, buckets, texts, similarity)
        if max_unmerged > tile_rows
        else None
    )

    def merge_components(
        placed: DataFrame, buckets: DataFrame, visits: Column
    ) -> DataFrame:
        eligible = (
            placed if candidates is None else placed.join(candidates, "node", "semi")
        )
        cross_pairs = _pairs_across(eligible, buckets, visits, similarity)
        new_pairs = cross_pairs.join(
            orient_edges(screened_pairs), ["node", "other"], "anti"
        )
        component_edges = contract_edges(
            _verify_pairs(new_pairs, texts, similarity), placed
        )
        component_edges, n_edges = materialize_with_metric(
            component_edges, F.count("*")
        )
        return (
            relabel_nodes(placed, label_components(component_edges))
            if n_edges
            else placed
        )

    if max_unmerged > _SCATTERED_TILES * tile_rows:
        skewed_buckets = buckets.filter(F.col("n_apart") > _SCATTERED_TILES * tile_rows)
        skewed_buckets = skewed_buckets.join(
            _find_hubs(labelled, screened_pairs, edges), "bucket"
        )
        labelled = materialize(
            merge_components(
                labelled, skewed_buckets, F.array_contains("hubs", F.col("node"))
            )
        )
        buckets, _ = _find_multi_component_buckets(labelled, tile_rows)
    return merge_components(labelled, buckets, F.col("component") != F.col("largest"))


def _filter_candidate_nodes(
    placed: DataFrame,
    buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each ``node`` in the buckets that shares enough shingles with other components there.

    This is a prefix filter: any other node has no shared shingle in its rarest-first prefix, so it
    cannot match across components.
    """
    members = placed.select("node", "component", _explode_buckets(with_halves=True))
    members = (
        members.join(buckets, "bucket", "semi").select("node", "component").distinct()
    )
    hashed = members.join(texts, "node").withColumn("hashes", similarity.hashes("text"))
    shingles = materialize(hashed.drop("text")).selectExpr(
        "node", "component", "size(hashes) AS size", "explode(hashes) AS shingle"
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared = (
        shingles.groupBy("shingle").agg(is_shared).filter("is_shared").select("shingle")
    )
    shared_counts = (
        join_group_aggregates(shingles, shared, ["shingle"], "semi")
        .groupBy("node", "size")
        .count()
    )
    return materialize(
        shared_counts.filter(f"100 * count >= {similarity.min_percent}L * size")
    )


def _find_hubs(
    placed: DataFrame, screened_pairs: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each bucket's ``hubs``: the top few members that matched most of their pivots.

    If many variants match an original but not each other, the original is one of the hubs.
    """
    outcomes = screened_pairs.join(
        edges.withColumn("linked", F.lit(True)), ["node", "other"], "left"
    )
    match_rate = (F.count("linked") + 1) / (F.count("*") + 2)
    candidates = (
        outcomes.groupBy("node")
        .agg(match_rate.alias("closeness"))
        .filter("closeness > 0.5")
    )
    members = placed.join(candidates, "node").select(
        "node", "closeness", _explode_buckets(with_halves=True)
    )
    hubs = first_n_per_group(
        members, ["bucket"], [F.desc("closeness"), "node"], _HUBS_PER_BUCKET
    )
    return hubs.groupBy("bucket").agg(F.collect_list("node").alias("hubs"))


def _with_shared_halves(sketches: DataFrame) -> DataFrame:
    """Keep the half keys shared with another sketch. Only pairs of those can collide in a table."""
    half_keys = sketches.select("node", F.explode("halves").alias("half"))
    shared = half_keys.groupBy("half").count().filter(F.col("count") > 1).select("half")
    candidates = (
        join_group_aggregates(half_keys, shared, ["half"], "semi")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("half")).alias("halves"))
        .filter(F.size("halves") > 1)
    )
    screens = sketches.select("node", "key", F.struct(*SCREEN_FIELDS).alias("screen"))
    return candidates.join(screens, "node")


def _explode_buckets(with_halves: bool = False) -> Column:
    """Emit one row per table: the hash of two half keys as ``bucket``, the lower one as ``half``.

    ``with_halves`` also emits a bucket per half key, containing the members of all its tables.
    """

    def build_buckets(half_key: Column, i: Column) -> Column:
        higher_keys = F.slice("halves", i + 2, F.size("halves"))
        keys = F.transform(higher_keys, lambda other: F.xxhash64(half_key, other))
        keys = F.array_append(keys, half_key) if with_halves else keys
        return F.transform(
            keys, lambda key: F.struct(half_key.alias("half"), key.alias("bucket"))
        )

    return F.inline(F.flatten(F.transform("halves", build_buckets)))


def _find_multi_component_buckets(
    placed: DataFrame, tile_rows: int
) -> tuple[DataFrame, int]:
    """Return the multi-component buckets and the maximum number of unmerged members in any one.

    A cluster's buckets contain mostly the same members across tables. Where it is cheaper, they are
    replaced by the single bucket of their lower half key.
    """
    size = F.sum("count")
    largest_size = F.max("count")
    buckets, max_unmerged = materialize_with_metric(
        placed.select("component", _explode_buckets(with_halves=True))
        .groupBy("half", "bucket", "component")
        .count()
        .groupBy("half", "bucket")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil(size / tile_rows).alias("n_tiles"),
            (size * (size - largest_size + _SCREENINGS_PER_SHUFFLED_ROW)).alias("work"),
            (size - largest_size).alias("n_apart"),
            # Skip buckets of two: one member is the pivot, so the pair was already compared.
            ((F.count("*") > 1) & (size > 2)).alias("is_open"),
        )
        .filter("is_open"),
        coalesce_zero(F.max("n_apart")),
    )
    is_half_key = F.col("bucket") == F.col("half")
    cost = F.col("work")
    savings = buckets.groupBy("half").agg(
        F.sum(F.when(is_half_key, -cost).otherwise(cost)).alias("saved")
    )
    return (
        join_group_aggregates(buckets, savings, ["half"]).filter(
            is_half_key == (F.col("saved") > 0)
        ),
        max_unmerged,
    )


def _pairs_across(
    placed: DataFrame, buckets: DataFrame, visits: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-component pairs in the buckets that collide in a table and pass screening.

    Each bucket is hash-partitioned into tiles, and only members that satisfy ``visits`` probe every
    tile. A pair that collides in several tables is emitted only for the table of its two lowest
    shared half keys.
    """
    members = materialize(
        placed.select("node", "component", _explode_buckets(with_halves=True))
        .join(buckets.drop("half"), "bucket")
        .select("node", "component", "bucket", "n_tiles", visits.alias("visits"))
        .join(placed.select("node", "screen", "halves"), "node")
    )
    tiled_members = members.select(
        "bucket",
        F.pmod(F.xxhash64("node"), "n_tiles").alias("tile"),
        F.struct("node", "component", "screen", "halves", "visits").alias("resident"),
    )
    probes = members.filter("visits").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    other_component = F.col("resident.component")
    shared = F.array_intersect("halves", "resident.halves")
    first_buckets = (F.get(shared, 0), F.xxhash64(F.slice(shared, 1, 2)))
    is_first_collision = F.col("bucket").isin(*first_buckets) & (F.size(shared) > 1)
    passes_screen = similarity.may_link(F.col("screen"), F.col("resident.screen"))
    pairs = (
        probes.join(tiled_members, ["bucket", "tile"])
        .filter(other_component != F.col("component"))
        .filter(~F.col("resident.visits") | (other_component < F.col("component")))
        .filter(F.when(passes_screen, is_first_collision))
    )
    return orient_edges(pairs.select("node", F.col("resident.node").alias("other")))


def _fetch_pair_texts(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch the ``text`` of each ``node`` in a pair. This is the second and final corpus scan."""
    endpoints = pairs.select(F.explode(F.array("node", "other")).alias("node"))
    lookup_keys = broadcast_if_small(
        nodes.select("node", "key").join(endpoints, "node", "semi")
    )
    return materialize(
        texts.join(lookup_keys, "key").select("node", "text").dropDuplicates(["node"])
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""
    return materialize(
        pairs.join(texts, "node")
        .join(texts.toDF("other", "other_text"), "other")
        .filter(similarity.links("text", "other_text"))
        .select("node", "other")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return relabel_nodes(nodes.withColumn("component", F.col("node")), components)
