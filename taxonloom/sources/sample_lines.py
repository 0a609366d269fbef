"""Read and parse samples delivered as JSON lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from taxonloom.functions.lists import n_entries
from taxonloom.functions.text import parse_iso_timestamp, whole_number
from taxonloom.operators.validation import quarantine
from taxonloom.schemas import (
    LANDED_TABLES,
    RECORD_KINDS,
    SAMPLE_LINE,
    optional,
    record,
    repeated,
)
from taxonloom.sources.parsing import read_text_lines, with_empty_partitions, with_json

ACCEPTED = "accepted"
LINE_FORMATS = ("bare", "enveloped")
RECORD_COUNTS = ("n_runs", "n_assemblies", "n_analyses")

_ATTRIBUTES = LANDED_TABLES["samples"]["characteristics"].dataType


def read_sample_lines(
    spark: SparkSession,
    path: str,
    line_format: str = "bare",
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Read JSON Lines files as ``line_id``, the raw ``line`` and the partition columns.

    A *bare* line contains only the sample. Its ID is a content hash, so it does not depend on how
    the files are split. An *enveloped* line is a JSON row of the landed ``sample_lines`` table: the
    raw sample text with its own ID, study and arrival time.
    """
    if line_format == "bare":
        raw_lines = read_text_lines(spark, path, partition_cols)
        return raw_lines.withColumn("line_id", F.xxhash64("value")).withColumnRenamed(
            "value", "line"
        )
    if line_format == "enveloped":
        # Pass a corrupt envelope through as the line, so it is quarantined with its raw text.
        schema = record(*LANDED_TABLES["sample_lines"], "damaged")
        envelopes = spark.read.json(path, schema, columnNameOfCorruptRecord="damaged")
        lines = envelopes.withColumn("line", F.coalesce("damaged", "line")).drop(
            "damaged"
        )
        return with_empty_partitions(lines, partition_cols)
    raise ValueError(f"line_format must be one of {LINE_FORMATS}, not {line_format!r}")


def sample_columns(sample: Column) -> dict[str, Column]:
    """Return the typed columns of a sample parsed as ``schemas.LISTED_SAMPLE``."""
    return {
        "accession": sample["accession"],
        "tax_id": _parse_taxon_id(sample["taxId"]),
        "updated_at": parse_iso_timestamp(sample["update"]),
        "characteristics": sample["characteristics"].cast(_ATTRIBUTES),
        "relationships": sample["relationships"],
    }


def _parse_taxon_id(value: Column) -> Column:
    json_type = F.schema_of_variant(value)
    return F.when(json_type == "BIGINT", value.try_cast("bigint")).when(
        json_type == "STRING", whole_number(value.cast("string"))
    )


def parse_sample_lines(lines: DataFrame) -> DataFrame:
    """Add the typed sample columns and an ``outcome`` to a batch or streaming DataFrame of lines.

    The outcome is 'malformed', 'no_accession', 'no_tax_id' or 'accepted'. ``line`` retains its raw
    text only for rejected lines.
    """
    sample = F.col("sample")
    passthrough_cols = [
        "project_name",
        "origin",
        *(kind.sample_list for kind in RECORD_KINDS),
    ]
    outcome = (
        F.when(sample.isNull(), "malformed")
        .when(F.isnull("accession"), "no_accession")
        .when(F.isnull("tax_id"), "no_tax_id")
        .otherwise(ACCEPTED)
    )
    return (
        with_json(lines, "sample", "line", SAMPLE_LINE)
        .withColumns(
            {
                **sample_columns(sample),
                **{name: sample[name] for name in passthrough_cols},
            }
        )
        .withColumns(
            {"outcome": outcome, "line": F.when(outcome != ACCEPTED, F.col("line"))}
        )
        .drop("sample")
    )


def filter_accepted_samples(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid sample."""
    return parsed.filter(F.col("outcome") == ACCEPTED).drop("outcome", "line")


def build_quarantine_rows(parsed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build quarantine rows for the parsed lines that failed validation."""
    rejected = parsed.filter(F.col("outcome") != ACCEPTED)
    return quarantine(
        rejected, "sample_lines", "line_id", F.col("outcome"), F.col("line"), scope
    )


def count_line_records(lines: DataFrame, *extra_fields: StructField) -> DataFrame:
    """Replace each ``value``, a line written by this library, with a summary omitting attributes.

    The summary has accession, tax_id, origin, project_name, ``extra_fields``, the record arrays
    pruned to their ID fields, and ``RECORD_COUNTS``.
    """
    array_fields = [
        repeated(kind.sample_list, record(kind.id_field)) for kind in RECORD_KINDS
    ]
    base_schema = record(
        "accession",
        optional("taxId", LongType()),
        "origin",
        "project_name",
        *extra_fields,
    )
    summary = F.from_json(
        "value", record(*base_schema, *array_fields), {"mode": "FAILFAST"}
    )
    counts = {
        name: n_entries(field.name).cast("long")
        for name, field in zip(RECORD_COUNTS, array_fields)
    }
    summaries = lines.select("*", F.inline(F.array(summary))).drop("value")
    return summaries.withColumns({"tax_id": F.col("taxId"), **counts})
