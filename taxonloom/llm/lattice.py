"""Marginalise over all segmentations of words into pieces from a fixed vocabulary (Kudo, 2018)."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from taxonloom.llm.batches import expand_ranges, utf8_bytes

# With fewer words than this, a vectorised step is slower than looping over the edges.
_MIN_WORDS_PER_STEP = 12


class PieceTrie:
    """A byte trie that finds all occurrences of all pieces, vectorised over start positions."""

    def __init__(self, pieces: Sequence[bytes]):
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            terminal_nodes.append(node)
        self.n_pieces = len(pieces)
        self._edges = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple]:
        """Return the starts and ids of matches within ``max_lengths``, grouped by length from 1."""
        by_length = []
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            nodes = (
                self._edges.get_indexer(256 * nodes + data[starts + len(by_length)]) + 1
            )
            pieces = self._piece_at[nodes]
            by_length.append((starts[pieces >= 0], pieces[pieces >= 0]))
            is_active = (nodes > 0) & (max_lengths > len(by_length))
            starts = starts[is_active]
            nodes = nodes[is_active]
            max_lengths = max_lengths[is_active]
        return by_length


class Lattice:
    """A segmentation lattice for non-empty words: nodes are byte boundaries, edges are pieces.

    Edges are grouped into steps by start depth (offset within the word) and length. Edges in a step
    share no nodes, so each step is vectorised across all words. The remaining suffixes (*tails*) of
    the few longest words are then processed one edge at a time, with no limit on their length.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = utf8_bytes(words)
        lengths = np.diff(offsets)
        word_ids, depths = expand_ranges(np.zeros_like(lengths), lengths)
        max_lengths = lengths[word_ids] - depths
        self._n_pieces = trie.n_pieces
        self._first_gaps = offsets[:-1] + np.arange(len(lengths))
        self._last_gaps = self._first_gaps + lengths
        self._n_gaps = len(data) + len(lengths)

        tail_depth = np.sort(lengths)[:-_MIN_WORDS_PER_STEP].max(initial=0)
        depths = np.minimum(depths, tail_depth).astype(np.min_scalar_type(tail_depth))
        by_depth = np.argsort(depths, kind="stable")
        levels = [[] for _ in range(tail_depth + 1)]
        for length, (starts, pieces) in enumerate(
            trie.matches(data, by_depth, max_lengths[by_depth]), 1
        ):
            start_nodes = starts + word_ids[starts]
            bounds = depths[starts].searchsorted(np.arange(len(levels) + 1))
            for depth in np.flatnonzero(np.diff(bounds)):
                span = slice(bounds[depth], bounds[depth + 1])
                levels[depth].append(
                    (start_nodes[span], start_nodes[span] + length, pieces[span])
                )
        tail_edges = np.hstack([np.zeros((3, 0), np.int64), *levels.pop()])
        self._tails = tail_edges[:, np.argsort(tail_edges[0], kind="stable")]
        self._steps = [step for level in levels for step in level]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under one model, marginalised over segmentations."""
        return self._forward(log_probabilities)[self._last_gaps]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting the words by their ``frequencies``."""
        forward = self._forward(log_probabilities)
        backward = np.full(len(forward), -np.inf)
        backward[self._last_gaps] = np.log(frequencies) - forward[self._last_gaps]
        starts, ends, pieces = self._tails[:, ::-1]
        _propagate_log_probs(backward, ends, starts, log_probabilities[pieces])
        edge_counts = np.exp(
            forward[starts] + log_probabilities[pieces] + backward[ends]
        )
        counts = np.bincount(pieces, edge_counts, self._n_pieces).astype(float)
        for starts, ends, pieces in reversed(self._steps):
            suffix_scores = backward[ends] + log_probabilities[pieces]
            backward[starts] = np.logaddexp(backward[starts], suffix_scores)
            np.add.at(counts, pieces, np.exp(forward[starts] + suffix_scores))
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full(self._n_gaps, -np.inf)
        forward[self._first_gaps] = 0
        for starts, ends, pieces in self._steps:
            forward[ends] = np.logaddexp(
                forward[ends], forward[starts] + log_probabilities[pieces]
            )
        starts, ends, pieces = self._tails
        _propagate_log_probs(forward, starts, ends, log_probabilities[pieces])
        return forward


def _propagate_log_probs(
    node_log_probs: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    edge_log_probs: np.ndarray,
) -> None:
    """Propagate probability along each edge in order, updating the nodes in place in log space."""
    values = node_log_probs.data
    for source, target, log_prob in zip(
        sources.data, targets.data, edge_log_probs.data
    ):
        current = values[target]
        incoming = values[source] + log_prob
        values[target] = max(current, incoming) + math.log1p(
            math.exp(-abs(current - incoming))
        )
