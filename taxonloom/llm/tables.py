"""Shared helpers for reading and transforming corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom.workspace import materialize_with_metric

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MAX_BROADCAST_BYTES = 16 * 2**20

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, which is excluded from all training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a compact join key whose content hash distinguishes rows with duplicate or null ids."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("content")
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most ``max_bytes``.

    Broadcasting avoids shuffling the side of the join that holds the texts. Results are unchanged.
    """
    table, n_bytes = materialize_with_metric(
        df, F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return F.broadcast(table) if (n_bytes or 0) <= max_bytes else table
