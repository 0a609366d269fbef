"""Readers for genome annotation files, which contain one JSON line per feature.

Every reader returns ``accession``, ``record_type``, ``info``, ``file_name`` and ``malformed``.
``malformed`` holds the raw line if it isn't a single JSON object, and is null otherwise. For lines
read from a file, ``file_name`` is the file's full URI.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom.schemas import ANNOTATION_LINE
from taxonloom.sources.landing import MAX_BYTES_PER_BATCH
from taxonloom.sources.parsing import with_json

FILE_PATTERN = "annotations*.jsonl"


def read_annotation_files(
    spark: SparkSession, folder: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Read and parse all files in ``folder`` whose names match ``pattern``."""
    return _parse(spark.read.text(f"{folder}/{pattern}"))


def stream_annotation_files(
    spark: SparkSession, folder: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Stream and parse the matching files as they arrive."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return _parse(reader.text(f"{folder}/{pattern}"))


def filter_annotation_lines(lines_df: DataFrame) -> DataFrame:
    """Filter the landed ``annotation_lines`` table to rows from files matching ``FILE_PATTERN``."""
    prefix, suffix = FILE_PATTERN.split("*")
    file_name = F.col("file_name")
    matching_df = lines_df.filter(
        file_name.startswith(prefix) & file_name.endswith(suffix)
    )
    return matching_df.withColumn("malformed", F.lit(None).cast("string"))


def _parse(raw_df: DataFrame) -> DataFrame:
    df = raw_df.selectExpr("value", "_metadata.file_path AS file_name").filter(
        F.col("value") != ""
    )
    return with_json(df, "line", "value", ANNOTATION_LINE).selectExpr(
        "line.*", "file_name", "if(line IS NULL, value, NULL) AS malformed"
    )
