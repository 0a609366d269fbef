"""Build a prefix trie of conversations and count the words saved by prefix sharing.

Conversations are sorted as sequences of turn digests, so each node's members form a contiguous
range. ``trie_blocks`` derives those ranges from the longest common prefixes of adjacent rows, one
sorted block per task. Nodes that touch a block boundary are merged from partial aggregates, so a
prefix shared by most conversations does not cause skew.

Very long conversations don't cause skew either. They are split into *segments* of bounded length,
each starting with a digest of all preceding turns, and the segments are sorted as if they were
separate conversations.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonloom.execution import register_pickle_by_value
from taxonloom.functions.lists import coalesce_zero
from taxonloom.llm.tables import broadcast_if_small, word_count
from taxonloom.llm.trie_blocks import (
    COUNT_COLUMNS,
    PARTIAL_NODE_SCHEMA,
    build_partial_nodes,
)
from taxonloom.operators.groups import (
    range_partition_groups,
    with_preceding_sum,
    with_adjacent_value,
)
from taxonloom.workspace import materialize, materialize_with_metric

# Sorts after every digest, so a conversation sorts after those that extend it.
_END_SENTINEL = b"\xff" * 17


class PrefixTrie(NamedTuple):
    """A conversation trie with nodes keyed by ``depth`` in turns and smallest member ``conv_id``.

    ``nodes`` contains that key, ``parent_conv_id``, the member count (``n_convs``), the child
    count, the subtree's leaf count (``n_leaves``) and ``saved_tokens``: the words saved in the
    subtree by storing each turn once instead of once per member. ``endings`` lists the
    conversations that end at each node, as ascending ``ids`` in bounded chunks ordered by
    ``block``.
    """

    nodes: DataFrame
    endings: DataFrame

    def drop_contained(self, turns: DataFrame) -> DataFrame:
        """Filter the ``turns`` used to build the trie down to one conversation per leaf.

        A conversation is dropped if it is a strict prefix of another or a duplicate of one with a
        smaller ID, e.g. when a chat was logged again after each reply. Every distinct prefix is
        preserved. Retained conversations keep all their columns and duplicate rows, and rows with
        a null ID are also retained.
        """
        leaves = broadcast_if_small(
            self.nodes.filter("n_children = 0").select("conv_id")
        )
        rows = turns.select(F.col("conv_id").cast("long"), F.struct("*").alias("row"))
        retained_rows = rows.join(leaves, "conv_id", "semi").union(
            rows.filter(F.isnull("conv_id"))
        )
        return retained_rows.select("row.*")


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    segment_turns: int = 64,
    block_rows: int = 8192,
) -> PrefixTrie:
    """Build a conversation trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or
    text is treated as empty, and duplicate rows count as separate turns. Turns are compared by a
    128-bit digest of their role and full text, so text is shuffled only for tied turns.

    Every conversation is a member of the root, as is any additional ``conv_id`` in ``conv_ids``.
    Rows with a null ID and other columns are ignored. If there are no conversations, the trie has
    no nodes. ``segment_turns`` and ``block_rows`` limit the work per task and don't affect the
    result.
    """
    if min(segment_turns, block_rows) < 1:
        raise ValueError("segment_turns and block_rows must be at least 1")

    def build_block_nodes(block: pa.Table) -> pa.Table:
        return build_partial_nodes(block.sort_by("place"), segment_turns)

    register_pickle_by_value()
    segments = _build_segments(_number_turns(turns, conv_ids), segment_turns)
    blocks = _sort_segments(segments, segment_turns).withColumn(
        "block", F.expr(f"place DIV {block_rows}")
    )
    return _assemble_trie(
        materialize(
            blocks.groupBy("block").applyInArrow(build_block_nodes, PARTIAL_NODE_SCHEMA)
        )
    )


def _number_turns(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Compute each turn's ``digest``, ``n_words`` and one-based ``depth``, and add root rows."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashed_turns = turns.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"),
        F.struct("turn").alias("turn"),
        F.md5(F.concat_ws(":", F.octet_length(role), role, text)).alias("digest"),
        word_count(text).alias("n_words"),
        F.struct(role, text).alias("content"),
    )
    digests = materialize(hashed_turns.drop("content"))
    turn_key = ["conv_id", "turn"]
    ids = digests.select("conv_id")
    if conv_ids is not None:
        ids = ids.union(conv_ids.select(F.col("conv_id").cast("long")).dropna())
    roots = ids.distinct().withColumns({"digest": F.lit(""), "n_words": F.lit(0)})

    digests_differ = (F.min("digest") != F.max("digest")).alias("differ")
    tied_keys, n_tied = materialize_with_metric(
        digests.groupBy(turn_key).agg(digests_differ).filter("differ"), F.count("*")
    )
    sort_cols = ["turn"]
    if n_tied:
        tied_turns = hashed_turns.join(broadcast_if_small(tied_keys), turn_key, "semi")
        digests = tied_turns.unionByName(
            digests.join(tied_keys, turn_key, "anti"), allowMissingColumns=True
        )
        sort_cols.append("content")
    partitioned = range_partition_groups(
        digests.unionByName(roots, allowMissingColumns=True), ["conv_id"], sort_cols
    )
    return with_preceding_sum(partitioned, ["conv_id"], sort_cols, F.lit(1), "depth")


def _build_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations into segments with a start depth ``top``, ``nodes`` and ``words``.

    A segment owns the ``segment_turns`` nodes below ``top``. It also includes their parent (the
    node at ``top``) and their child (the next node). Each node is a digest of its entire prefix.
    """
    segment_indices = F.expr(
        f"sequence(greatest(depth - 2, 0) DIV {segment_turns}, depth DIV {segment_turns})"
    )
    segments = (
        turns.withColumn("band", F.explode(segment_indices))
        .groupBy("conv_id", (F.col("band") * segment_turns).alias("top"))
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", "digest", "n_words"))).alias(
                "turns"
            )
        )
        .withColumn("digests", F.col("turns.digest"))
    )
    conv_window = Window.partitionBy("conv_id").orderBy("top")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    hashes = (
        F.xxhash64(F.lit(seed), "top", F.slice("digests", 1, segment_turns))
        for seed in range(2)
    )
    prefix_hash = F.concat_ws(
        ":", "top", *(F.bit_xor(h).over(preceding_window) for h in hashes)
    )

    def hash_node(_: Column, i: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws(":", "stem", F.slice("digests", 1, i + 1))))

    return segments.withColumn("stem", prefix_hash).select(
        "conv_id",
        "top",
        F.transform("digests", hash_node).alias("nodes"),
        F.col("turns.n_words").alias("words"),
    )


def _sort_segments(segments: DataFrame, segment_turns: int) -> DataFrame:
    """Add each segment's sort position (``place``) and prefix length ``shared`` with the previous.

    Node counts cover the whole subtree, so two values are propagated up from deeper segments:
    whether the conversation is the first to end at a leaf (``opens_leaf``) and the number of words
    saved in those segments (``saved_below``).
    """
    sort_cols = ["key", "conv_id"]
    partitioned = range_partition_groups(
        segments.withColumn("key", F.array_append("nodes", _END_SENTINEL)),
        [],
        sort_cols,
    )
    with_previous = with_adjacent_value(partitioned, [], sort_cols, "nodes", "previous")
    node_matches = F.array_append(
        F.zip_with("nodes", "previous", lambda a, b: a.eqNullSafe(b)), False
    )
    ranked = with_preceding_sum(
        with_previous, [], sort_cols, F.lit(1), "place"
    ).withColumn(
        "shared", coalesce_zero(F.array_position(node_matches, False) - 1).cast("int")
    )

    n_nodes = F.size("nodes")
    n_shared = F.col("shared")
    is_terminal = (n_nodes <= segment_turns + 1) & ((n_nodes > 1) | (F.col("top") == 0))
    shared_word_counts = F.filter(
        "words", lambda _, i: i.between(1, segment_turns) & (i < n_shared)
    )
    saved_words = F.aggregate(shared_word_counts, F.expr("0L"), lambda acc, x: acc + x)
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("top"))
    return ranked.select(
        *("place", "conv_id", "top", "nodes", "words", "shared"),
        F.bool_or(is_terminal & (n_shared < n_nodes))
        .over(reverse_window)
        .alias("opens_leaf"),
        (F.sum(saved_words).over(reverse_window) - saved_words).alias("saved_below"),
    )


def _assemble_trie(partial_nodes: DataFrame) -> PrefixTrie:
    """Merge partial nodes at block boundaries and propagate their IDs to children and endings."""
    is_boundary = F.isnotnull("cut_node")
    min_aggs = (
        F.min(name).alias(name) for name in ("conv_id", "parent_conv_id", "cut_parent")
    )
    merged = materialize(
        partial_nodes.filter(is_boundary)
        .groupBy("cut_node", "depth", "is_own")
        .agg(*min_aggs, *(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )
    id_lookup = broadcast_if_small(merged.select("cut_node", "conv_id"))

    def resolve_ids(df: DataFrame, join_key: str, id_col: str) -> DataFrame:
        joined = df.join(id_lookup.toDF(join_key, "smallest"), join_key, "left")
        return joined.withColumn(id_col, F.coalesce("smallest", id_col))

    nodes = (
        partial_nodes.filter(~is_boundary)
        .select(merged.columns)
        .union(merged)
        .filter("is_own")
    )
    endings = partial_nodes.filter(F.size("ids") > 0)
    return PrefixTrie(
        resolve_ids(nodes, "cut_parent", "parent_conv_id")[
            "conv_id", "depth", "parent_conv_id", *COUNT_COLUMNS
        ],
        resolve_ids(endings, "cut_node", "conv_id")["conv_id", "depth", "block", "ids"],
    )
