"""Token totals by source, language and tokenizer version, updated incrementally from deltas."""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom.execution import register_pickle_by_value
from taxonloom.files import exists, glob_paths
from taxonloom.llm.batches import to_valid_utf8
from taxonloom.llm.vocabularies import Vocabulary

_GROUP_KEYS = ("source", "lang", "tokenizer")
_MEASURES = ("n_documents", "n_tokens", "n_bytes")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long, n_bytes long"
_ENTRY_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"
_MAX_NAME_BYTES = 104


def token_count(text_col: str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text, returning 0 for null text."""

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = vocabulary.counter()
        for texts in batches:
            yield pa.array([counter(text.as_py()) for text in texts], pa.int64())

    register_pickle_by_value()
    return count_tokens(to_valid_utf8(text_col))


class _Commit(NamedTuple):
    batch_name: str
    path: str


@dataclass(frozen=True)
class TokenLedger:
    """A directory of commits, each storing signed per-document deltas and the resulting totals.

    A batch tokenizes only its own texts. Updates and deletes retract the stored entries, so old
    texts are never reread. Commits are atomic: totals are written last, and a commit is visible
    only once they are complete, so an interrupted commit has no effect. Assumes a single writer.

    Every ``snapshot_every`` commits, all entries are compacted into a snapshot sorted by id. Later
    commits read the snapshot instead of the commits that precede it.
    """

    spark: SparkSession
    folder: str
    snapshot_every: int = 16

    def commit(
        self,
        batch_id: str,
        vocabulary: Vocabulary,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch to one tokenizer version, or skip it and return False if already committed.

        ``upserts`` holds new or updated documents: ``doc_id``, ``text``, ``source`` and ``lang``.
        ``deletes`` needs a ``doc_id``. Stored entries for ids in either input are retracted, then
        the upserts are added. Deleting an unknown id is thus a no-op, and an id in both inputs is
        upserted. Rows with duplicate ids are each counted and later replaced together. Null is a
        valid id, source or language, and null text has no tokens. Other columns are ignored, and an
        empty batch only records its id.
        """
        commits = self._commits()
        batch_name = _encode_batch_id(batch_id)
        if any(commit.batch_name == batch_name for commit in commits):
            return False
        path = f"{self.folder}/{len(commits):012d}-{batch_name}-{uuid.uuid4().hex}"
        empty_df = self._read(_ENTRY_SCHEMA, [])
        entries = self._entries(commits)
        if commits and len(commits) % self.snapshot_every == 0:
            snapshot = _sum_entries(entries, "doc_id", *_GROUP_KEYS)
            entries = self._store(snapshot.sort("doc_id"), f"{path}/snapshot")

        upsert_counts = (
            empty_df if upserts is None else _count_document_tokens(upserts, vocabulary)
        )
        credits = self._store(upsert_counts, f"{path}/credits")
        deleted = empty_df if deletes is None else deletes
        changed_ids = credits.select("doc_id").union(deleted.select("doc_id"))
        # Push down the id range so Parquet can skip older entries (all of them if the ids are new).
        min_id, max_id = changed_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        retractions = (
            entries.filter(F.isnull("doc_id") | F.col("doc_id").between(min_id, max_id))
            .filter(F.col("tokenizer") == vocabulary.version)
            .join(
                changed_ids.toDF("touched"),
                F.col("doc_id").eqNullSafe(F.col("touched")),
                "semi",
            )
            .withColumns({name: -F.col(name) for name in _MEASURES})
        )
        debits = self._store(
            _sum_entries(retractions, "doc_id", *_GROUP_KEYS), f"{path}/debits"
        )
        deltas = credits.unionByName(debits).drop("doc_id")
        self._store(
            _sum_entries(self._totals(commits).unionByName(deltas), *_GROUP_KEYS),
            f"{path}/totals",
        )
        return True

    def totals(self) -> DataFrame:
        """Return document, token and byte counts per non-empty (source, lang, tokenizer) group."""
        return self._totals(self._commits())

    def document_counts(self) -> DataFrame:
        """Return the same measures as ``totals`` for each current document."""
        return _sum_entries(self._entries(self._commits()), "doc_id", *_GROUP_KEYS)

    def _totals(self, commits: list[_Commit]) -> DataFrame:
        return self._read(
            _TOTALS_SCHEMA, [f"{commit.path}/totals" for commit in commits[-1:]]
        )

    def _entries(self, commits: list[_Commit]) -> DataFrame:
        paths = []
        for _, path in reversed(commits):
            paths += [f"{path}/credits", f"{path}/debits"]
            if exists(self.spark, f"{path}/snapshot"):
                paths.append(f"{path}/snapshot")
                break
        return self._read(_ENTRY_SCHEMA, paths)

    def _commits(self) -> list[_Commit]:
        markers = sorted(glob_paths(self.spark, f"{self.folder}/*/totals/_SUCCESS"))
        paths = (marker.removesuffix("/totals/_SUCCESS") for marker in markers)
        return [_Commit(path.split("-")[-2], path) for path in paths]

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _encode_batch_id(batch_id: str) -> str:
    """Hex-encode a batch id for a directory name, falling back to a digest if it is too long."""
    data = batch_id.encode()
    return (
        data.hex()
        if len(data) <= _MAX_NAME_BYTES
        else f"h{hashlib.sha256(data).hexdigest()}"
    )


def _count_document_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(vocabulary.version).alias("tokenizer"),
        F.lit(1).cast("long").alias("n_documents"),
        token_count("text", vocabulary).alias("n_tokens"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def _sum_entries(entries: DataFrame, *group_keys: str) -> DataFrame:
    sums = entries.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    return sums.filter(F.col("n_documents") != 0)
