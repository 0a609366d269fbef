"""Toxic spans and document scores from a linear-chain conditional random field."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonloom.llm.batches import (
    map_texts,
    lengths_to_offsets,
    reduce_segments,
    struct_array,
    iter_text_slices,
    utf8_bytes,
    to_valid_utf8,
)
from taxonloom.llm.fitting import fit_logistic, sigmoid
from taxonloom.llm.span_tagger import SpanTagger, Tokens
from taxonloom.workspace import materialize

THRESHOLD = 0.3

_PREDICTION_SCHEMA = (
    "struct<score: double, spans: array<struct<start: long, end: long, peak: double>>>"
)
_SLICE_BYTES = 2**19
# Minimum log-likelihood ratio for a cue: absolute, and relative to the strongest cue in its texts.
_MIN_EVIDENCE, _MIN_RELATIVE_EVIDENCE = 4.0, 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic weights that calibrate its marginals into a document score."""

    tagger: SpanTagger
    calibration: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and the toxic ``spans`` for each input row.

        A span is a run of tokens with a toxicity probability of at least 0.5. It has a ``start``
        and exclusive ``end`` in code points, and a ``peak`` probability. The result depends only
        on the full ``text``; a text that is null or has no tokens scores 0. Ids are passed
        through, so they may be null or duplicated. Extra columns are ignored, and empty input
        returns an empty result.
        """
        predictions = documents.select("doc_id", self._verdict().alias("verdict"))
        return predictions.select("doc_id", "verdict.*")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return documents.filter(self._verdict()["score"] < threshold)

    def _verdict(self) -> Column:
        return map_texts(
            self._judge, _PREDICTION_SCHEMA, "text", slice_bytes=_SLICE_BYTES
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(texts)
        marginals = self.tagger.probabilities(tokens)
        scores = sigmoid(_summarize_marginals(tokens, marginals) @ self.calibration)
        has_tokens = np.diff(tokens.words.bounds) > 0
        return struct_array(
            score=scores * has_tokens, spans=_extract_spans(texts, tokens, marginals)
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_bytes: int = 6 * 2**20,
) -> ToxicityModel:
    """Fit the model on a sample of the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Sampling is hash-based and takes at most ``max_documents`` distinct, untruncated texts and
    ``max_bytes`` per class. Token tags are derived from the document labels by ``tag_tokens``.
    Labels with a null id or value are ignored, an id with conflicting labels is treated as toxic,
    and null texts are skipped. If no token can be tagged, every text scores 0.
    """
    doc_labels = materialize(
        labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    model = _fit(
        _draw_sample(documents, doc_labels, max_documents, max_bytes), class_counts
    )
    pa.default_memory_pool().release_unused()
    return model


def _fit(sample: pa.Table, class_counts: Mapping[bool, int]) -> ToxicityModel:
    texts = sample["text"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    chunks = [Tokens.of(texts[part]) for part in iter_text_slices(texts, _SLICE_BYTES)]
    tags = tag_tokens(chunks, toxic) if chunks else []
    if not any(map(np.any, tags)):
        return ToxicityModel(SpanTagger.fit([]), np.array([-np.inf, 0, 0, 0]))

    # Weight each text by its class's inverse sampling rate, so scores reflect the true base rate.
    weights = (
        np.array([class_counts[label] for label in toxic])
        / np.bincount(toxic)[1 * toxic]
    )
    tagger = SpanTagger.fit(list(zip(chunks, tags)))
    features = np.vstack(
        [
            _summarize_marginals(tokens, tagger.probabilities(tokens))
            for tokens in chunks
        ]
    )
    return ToxicityModel(
        tagger, fit_logistic(features, toxic, weights / weights.mean(), 0.1)
    )


def tag_tokens(chunks: Sequence[Tokens], toxic: np.ndarray) -> list[np.ndarray]:
    """Derive token tags from document labels by tagging the cue tokens in ``toxic`` texts.

    A word form or prefix is a cue if the texts containing it are toxic far more often than
    expected by chance, unless it merely co-occurs with much stronger cues in those texts.
    """
    terms = pa.chunked_array(
        [array for t in chunks for array in (t.forms, t.prefixes())]
    )
    split_points = lengths_to_offsets([2 * len(tokens.forms) for tokens in chunks])[
        1:-1
    ]
    term_ids = pc.index_in(terms, terms.unique()).to_numpy()
    term_ids_by_chunk = [ids.reshape(2, -1) for ids in np.split(term_ids, split_points)]
    text_offsets = lengths_to_offsets(
        [len(tokens.words.bounds) - 1 for tokens in chunks]
    )
    text_term_pairs = []
    for tokens, term_ids, text_offset in zip(chunks, term_ids_by_chunk, text_offsets):
        # Count each distinct form once per text, and each prefix once per distinct form.
        text_ids = text_offset + tokens.words.owners()
        token_terms = term_ids[:, tokens.words.ids]
        _, first_idx = np.unique(text_ids << 32 | token_terms[0], return_index=True)
        text_term_pairs.append(
            np.int32(
                [np.tile(text_ids[first_idx], 2), token_terms[:, first_idx].ravel()]
            )
        )
    is_cue = _find_toxic_cues(*np.hstack(text_term_pairs), toxic)
    return [
        is_cue[term_ids].any(axis=0)[tokens.words.ids]
        & toxic[text_offset + tokens.words.owners()]
        for tokens, term_ids, text_offset in zip(
            chunks, term_ids_by_chunk, text_offsets
        )
    ]


def _find_toxic_cues(
    text_ids: np.ndarray, term_ids: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the terms that are cues, given (text id, term id) occurrence pairs."""
    term_counts = np.bincount(term_ids)
    base_rate = (toxic[text_ids].sum() + 1) / (len(text_ids) + 2)
    rate = np.clip(np.bincount(term_ids, toxic[text_ids]) / term_counts, 1e-9, 1 - 1e-9)
    divergence = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    evidence = term_counts * divergence * (rate > (1 + base_rate) / 2)
    max_evidence = np.full(len(toxic), _MIN_EVIDENCE)
    np.maximum.at(max_evidence, text_ids, evidence[term_ids])
    rel_evidence = (
        np.bincount(term_ids, evidence[term_ids] / max_evidence[text_ids]) / term_counts
    )
    return (evidence >= _MIN_EVIDENCE) & (rel_evidence >= _MIN_RELATIVE_EVIDENCE)


def _draw_sample(
    documents: DataFrame, doc_labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    def limit_per_class(df: DataFrame, order: Column | str) -> DataFrame:
        clean, toxic = (
            df.filter(F.col("toxic") == label).sort(order) for label in (False, True)
        )
        return clean.limit(max_documents).union(toxic.limit(max_documents))

    sampled_labels = limit_per_class(doc_labels, F.xxhash64("doc_id"))
    texts = materialize(
        documents.select("doc_id", to_valid_utf8("text").alias("text"))
        .filter(F.octet_length("text").between(1, max_bytes))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumns({"lot": F.xxhash64("text"), "n_bytes": F.octet_length("text")})
    )
    running_bytes = F.sum("n_bytes").over(Window.partitionBy("toxic").orderBy("lot"))
    candidates = limit_per_class(texts.drop("text"), "lot")
    within_budget = candidates.withColumn("used", running_bytes).filter(
        F.col("used") <= max_bytes
    )
    return (
        texts.join(F.broadcast(within_budget), "lot", "semi").toArrow().sort_by("lot")
    )


def _summarize_marginals(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, peak marginal, and mass and density of high marginals.

    Marginals are squared so that low probabilities don't accumulate over a long non-toxic text.
    """
    bounds = tokens.words.bounds
    peak = reduce_segments(np.maximum, marginals, bounds)
    mass = reduce_segments(np.add, marginals**2, bounds)
    density = 100 * mass / np.maximum(np.diff(bounds), 100)
    return np.column_stack(
        [np.ones(len(peak)), peak, np.log1p(mass), np.log1p(density)]
    )


def _extract_spans(texts: pa.Array, tokens: Tokens, marginals: np.ndarray) -> pa.Array:
    in_span = marginals >= 0.5
    continues = np.append(in_span & np.roll(in_span, 1) & tokens.continues(), False)
    first = np.flatnonzero(in_span & ~continues[:-1])
    last = np.flatnonzero(in_span & ~continues[1:])
    data, offsets = utf8_bytes(texts)
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    text_starts = offsets[tokens.words.bounds.searchsorted(first, "right") - 1]
    text_starts, starts, ends = (
        byte_offsets - continuation_bytes.searchsorted(byte_offsets)
        for byte_offsets in (
            text_starts,
            tokens.words.starts[first],
            tokens.words.ends[last],
        )
    )
    peaks = np.maximum.reduceat(marginals, first)
    spans = struct_array(start=starts - text_starts, end=ends - text_starts, peak=peaks)
    return pa.ListArray.from_arrays(first.searchsorted(tokens.words.bounds), spans)
