"""Language identification with unigram models over a fixed vocabulary of word pieces.

Each language has its own piece probabilities, estimated by expectation-maximisation (EM). A text's
likelihood is the sum over all its segmentations. No piece spans two words, so the sum factorises
by word, and the forward algorithm runs only once for each distinct word in a batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import register_pickle_by_value
from taxonloom.llm.batches import (
    map_texts,
    reduce_segments,
    split_words,
    struct_array,
    iter_text_slices,
    to_valid_utf8,
)
from taxonloom.llm.lattice import Lattice, PieceTrie
from taxonloom.workspace import materialize

UNDETERMINED = "und"

_TEXT_BYTES = 6 * 2**20
_LATTICE_BYTES = 2**18
# Smoothing weights for the cross-language mean and for the uniform distribution over pieces.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.001


@dataclass(frozen=True)
class LanguageModel:
    """A prior and a row of piece log-probabilities for each of the ``languages``."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its posterior as ``score`` for each input row.

        Predictions use only the full, lowercased ``text``. A text that is null or has no letters
        gets 'und' with score 0, as does every text if the model has no languages. Ties go to the
        first language by name. Ids are passed through, so they may be null or duplicated. Other
        columns are ignored, and empty input gives empty output.
        """
        schema = "struct<lang_pred: string, score: double>"
        prediction = map_texts(self._identify, schema, "text", slice_bytes=_TEXT_BYTES)
        return documents.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )

    def _identify(self, texts: pa.Array) -> pa.Array | list:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        words = split_words(pc.utf8_lower(texts))
        word_scores = np.zeros((len(self.languages), len(words.vocabulary)))
        for chunk, lattice in self._lattices(words.vocabulary):
            word_scores[:, chunk] = [
                lattice.log_likelihoods(row) for row in self.log_probabilities
            ]
        text_scores = np.array(
            [
                reduce_segments(np.add, row[words.ids], words.bounds)
                for row in word_scores
            ]
        )
        text_scores += self.log_priors[:, None]
        posteriors = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
        has_letter = [bool(regex.search(r"\p{L}", text)) for text in texts.to_pylist()]
        predictions = np.array(self.languages, object)[text_scores.argmax(axis=0)]
        return struct_array(
            lang_pred=np.where(has_letter, predictions, UNDETERMINED),
            score=posteriors * has_letter,
        )

    def reestimated(self, word_counts: DataFrame) -> "LanguageModel":
        """Return a new model after one EM step over rows of ``lang``, ``word`` and ``n_uses``."""

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros_like(self.log_probabilities)
            for batch in batches:
                for language in batch["lang"].unique():
                    group = batch.filter(pc.equal(batch["lang"], language))
                    row = self.languages.index(language.as_py())
                    frequencies = group["n_uses"].to_numpy()
                    log_probs = self.log_probabilities[row]
                    for chunk, lattice in self._lattices(group["word"]):
                        counts[row] += lattice.expected_counts(
                            log_probs, frequencies[chunk]
                        )
            flat_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": flat_indices, "count": counts.flat[flat_indices]}
            )

        partial_counts = word_counts.mapInArrow(run_e_step, "cell long, count double")
        # Collects at most one row per language and piece to the driver.
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros_like(self.log_probabilities)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        probs = counts / counts.sum(axis=1, keepdims=True)
        smoothed = (
            1 - _POOLED_SHARE - _UNIFORM_SHARE
        ) * probs + _POOLED_SHARE * probs.mean(axis=0)
        return replace(
            self, log_probabilities=np.log(smoothed + _UNIFORM_SHARE / probs.shape[1])
        )

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        prefixed_words = pc.utf8_replace_slice(words, 0, 0, " ")
        for chunk in iter_text_slices(prefixed_words, _LATTICE_BYTES):
            yield chunk, Lattice(prefixed_words[chunk], self.trie)


def train_language_model(
    documents: DataFrame, pieces: Sequence[bytes], n_steps: int = 3
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    ``pieces`` must include every single-byte value. The corpus is scanned once to count words, and
    the EM steps run on those counts. Languages with no words are omitted. A language's prior is its
    share of all words.
    """
    register_pickle_by_value()
    labelled = documents.filter(F.isnotnull("lang")).select(
        "lang", to_valid_utf8("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, word string, n_uses long"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "word")
        .agg(F.sum("n_uses").alias("n_uses"))
        .sortWithinPartitions("lang")
    )
    lang_totals = dict(sorted(word_counts.groupBy("lang").sum("n_uses").collect()))
    uniform = np.full((len(lang_totals), len(pieces)), -np.log(len(pieces)))
    model = LanguageModel(
        PieceTrie(pieces), tuple(lang_totals), np.log([*lang_totals.values()]), uniform
    )
    for _ in range(n_steps if lang_totals else 0):
        model = model.reestimated(word_counts)
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_slices(texts, _TEXT_BYTES):
                words = split_words(pc.utf8_lower(texts[chunk]))
                vocabulary = words.vocabulary.cast(pa.string())
                columns = [
                    pa.repeat(language, len(vocabulary)),
                    vocabulary,
                    np.bincount(words.ids),
                ]
                yield pa.record_batch(columns, ["lang", "word", "n_uses"])
