"""MinHash sketches and exact Jaccard comparison of word shingle sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from taxonloom.llm.batches import map_texts, split_words

SCREEN_FIELDS = ("n_shingles", "parity", "short_parity")

_SKETCH_SCHEMA = """struct<n_shingles: long, fingerprint: binary, halves: array<long>,
                    parity: array<long>, short_parity: array<long>>"""
_SHINGLE_BATCH_SIZE = 1024
_SHORT_WORDS = 4
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text becomes a set of distinct
    shingles of ``shingle_words`` words; a shorter text is a single shingle. Two sets match if their
    Jaccard similarity is at least ``min_percent``. The false negative rate is at most ``miss_rate``
    for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    hashes_per_half: int = 4
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 50 <= self.min_percent <= 100:
            raise ValueError("min_percent must be from 50 to 100")
        if min(self.shingle_words, self.hashes_per_half, self.miss_rate) <= 0:
            raise ValueError(
                "shingle_words, hashes_per_half and miss_rate must be positive"
            )

    @property
    def n_halves(self) -> int:
        """The minimum number of LSH half-keys that meets ``miss_rate`` when two must collide."""
        p = (self.min_percent / 100) ** self.hashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - p + m * p) * (1 - p) ** (m - 1) <= self.miss_rate
        )

    def sketch(self, text_col: str) -> Column:
        """Compute shingle count, 128-bit ``fingerprint``, LSH key ``halves`` and parity bitmaps."""
        return map_texts(self._sketches, _SKETCH_SCHEMA, text_col)

    def hashes(self, text_col: str) -> Column:
        """Return the distinct hashes of a text's shingles."""

        def hash_shingles(texts: pa.Array) -> list[np.ndarray]:
            return [hash_set.view(np.int64) for hash_set in self._hash_sets(texts)]

        return map_texts(hash_shingles, "array<long>", text_col)

    def may_link(self, a: Column, b: Column) -> Column:
        """Prefilter two sketches on ``SCREEN_FIELDS``; false only if they cannot match.

        Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on
        the size of the sets' symmetric difference. This also holds for bitmaps XOR-folded to the
        same length. The shortest bitmap is checked first because its comparison supports codegen.
        """
        m = a["n_shingles"]
        n = b["n_shingles"]
        x = a["parity"]
        y = b["parity"]
        percent = self.min_percent
        width = F.least(F.size(x), F.size(y))

        def add_distance(acc: Column, i: Column) -> Column:
            folded = F.coalesce(F.get(x, i + width), F.get(y, i + width), F.lit(0))
            return acc + F.bit_count(x[i].bitwiseXOR(y[i]).bitwiseXOR(folded))

        def is_close(hamming_distance: Column) -> Column:
            return (100 + percent) * hamming_distance <= (100 - percent) * (m + n)

        xors = (
            a["short_parity"][i].bitwiseXOR(b["short_parity"][i])
            for i in range(_SHORT_WORDS)
        )
        return (
            (100 * F.least(m, n) >= percent * F.greatest(m, n))
            & is_close(sum(map(F.bit_count, xors)))
            & is_close(
                F.aggregate(F.sequence(F.lit(0), width - 1), F.expr("0L"), add_distance)
            )
        )

    def links(self, text_col: str, other_col: str) -> Column:
        """Test for a match by exact Jaccard similarity. Fastest when sorted by ``other_col``."""
        return map_texts(self._links, "boolean", text_col, F.make_valid_utf8(other_col))

    def _links(self, texts: pa.Array, other_texts: pa.Array) -> list[bool]:
        matches = []
        cached_text = None
        other_shingles = set()
        for text, other_text in zip(texts.to_pylist(), other_texts.to_pylist()):
            if other_text != cached_text:
                cached_text = other_text
                other_shingles = self._shingle_set(other_text)
            shingles = self._shingle_set(text)
            intersection_size = len(shingles & other_shingles)
            union_size = len(shingles) + len(other_shingles) - intersection_size
            matches.append(100 * intersection_size >= self.min_percent * union_size > 0)
        return matches

    def _shingle_set(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def _hash_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        vocab = words.vocabulary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )[words.ids]
        return map(self._hash_set, np.split(hashes, words.bounds[1:-1]))

    def _hash_set(self, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for i in range(width):
            shingles = _mix_bits(shingles + word_hashes[i : i + len(shingles)])
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def _sketches(self, texts: pa.Array) -> list[tuple]:
        shape = (self.n_halves, self.hashes_per_half)
        multipliers = np.random.default_rng(self.seed).integers(
            2**64, size=shape, dtype=np.uint64
        )
        multipliers |= 1
        return [
            self._sketch(hash_set, multipliers) for hash_set in self._hash_sets(texts)
        ]

    def _sketch(self, shingles: np.ndarray, multipliers: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None, None, None
        batches = np.split(
            shingles, range(_SHINGLE_BATCH_SIZE, len(shingles), _SHINGLE_BATCH_SIZE)
        )
        minhashes = np.min(
            [(multipliers[..., None] * b).min(axis=-1) for b in batches], axis=0
        )
        half_keys = _mix_bits(minhashes).sum(axis=1).view(np.int64)
        n_bits = max(64 * _SHORT_WORDS, 2 << len(shingles).bit_length())
        flip_counts = np.bincount(
            shingles.view(np.int64) & (n_bits - 1), minlength=n_bits
        )
        parity = np.packbits(flip_counts & 1).view(np.int64)
        short_parity = np.bitwise_xor.reduce(parity.reshape(-1, _SHORT_WORDS))
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            half_keys,
            parity,
            short_parity,
        )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> 29)
