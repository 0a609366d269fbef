"""Build the trie nodes for a block of sorted segments from its longest common prefix (LCP) array.

Two segments share a prefix if and only if all adjacent pairs between them do. The row range of each
prefix can therefore be found independently, by binary searching left and right in a sparse table of
LCP lengths. No trie traversal is needed, and a node's counts are sums over its row range.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxonloom.llm.batches import expand_ranges, lengths_to_offsets
from taxonloom.llm.range_minimum import SparseTable

COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PARTIAL_NODE_SCHEMA = f"""
    block long, conv_id long, depth long, parent_conv_id long, {" long, ".join(COUNT_COLUMNS)} long,
    is_own boolean, cut_node binary, cut_parent binary, ids array<long>
"""


def build_partial_nodes(block: pa.Table, segment_turns: int) -> pa.Table:
    """Return each node's partial aggregates for the block, and the ``ids`` of rows ending there.

    If a node's row range may cross a block boundary, its digest is stored in ``cut_node`` and in
    its children's ``cut_parent``. Nodes not owned by the segments are emitted only as such parents.
    """
    conv_ids, top_depths, lcp = (
        block[name].to_numpy() for name in ("conv_id", "top", "shared")
    )
    sizes = pc.list_value_length(block["nodes"]).to_numpy()
    offsets = lengths_to_offsets(sizes)
    # Each candidate is a prefix: the first ``lengths[i]`` nodes of row ``rows[i]``.
    rows, lengths = expand_ranges(np.ones_like(sizes), sizes)

    lcp_table = SparseTable(lcp)
    starts = lcp_table.reach_left(rows + 1, lengths) - 1
    stops = lcp_table.reach_right(rows + 1, lengths)
    is_cut = (starts < 0) | (stops == len(block))
    dup_starts = starts + 1
    starts = np.maximum(starts, 0)
    min_conv_ids = SparseTable(conv_ids).minima(starts, stops)

    # Each node is represented by the candidate in its first row.
    representatives = offsets[starts] + lengths - 1
    new_children = np.flatnonzero(lengths > np.maximum(lcp[rows], 1))
    n_children = np.bincount(representatives[new_children - 1], minlength=len(rows))
    n_ending = np.bincount(representatives[offsets[1:] - 1], minlength=len(rows))

    cum_words = lengths_to_offsets(pc.list_flatten(block["words"]).to_numpy())
    lcp_words = (
        cum_words[offsets[:-1] + np.minimum(lcp, segment_turns + 1)]
        - cum_words[offsets[:-1]]
    )
    ancestor_words = cum_words[:-1] - cum_words[offsets[rows]]
    saved = _range_sums(lcp_words, dup_starts, stops) - ancestor_words * (
        stops - dup_starts
    )

    depths = top_depths[rows] + lengths - 1
    is_own = (depths == 0) | ((lengths > 1) & (lengths <= segment_turns + 1))
    node_idx = np.flatnonzero((rows == starts) & (is_own | (is_cut & (lengths == 1))))
    starts = starts[node_idx]
    stops = stops[node_idx]
    parents = node_idx - 1
    is_top = lengths[node_idx] == 1
    n_ending = (n_ending * is_own)[node_idx]
    digests = pc.list_flatten(block["nodes"])
    _, ending_rows = expand_ranges(stops - n_ending, n_ending)
    return pa.table(
        {
            "block": block["block"].take(starts),
            "conv_id": min_conv_ids[node_idx],
            "depth": depths[node_idx],
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_top),
            "n_convs": stops - starts,
            "n_children": n_children[node_idx],
            "n_leaves": _range_sums(block["opens_leaf"].to_numpy(), starts, stops),
            "saved_tokens": saved[node_idx]
            + _range_sums(block["saved_below"].to_numpy(), starts, stops),
            "is_own": is_own[node_idx],
            "cut_node": digests.take(pa.array(node_idx, mask=~is_cut[node_idx])),
            "cut_parent": digests.take(
                pa.array(parents, mask=is_top | ~is_cut[parents])
            ),
            "ids": pa.ListArray.from_arrays(
                lengths_to_offsets(n_ending).astype("i4"), conv_ids[ending_rows]
            ),
        }
    )


def _range_sums(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[stops] - prefix_sums[starts]
