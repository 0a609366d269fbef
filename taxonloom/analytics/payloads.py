"""Profile raw JSON payloads for schema drift (added, removed or retyped fields) before loading."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType

from taxonloom.execution import (
    has_few_partitions,
    register_pickle_by_value,
    repartition_across_cores,
)
from taxonloom.schemas import optional, record

MALFORMED = "malformed"

# This object is keyed by attribute name, so its keys are data rather than schema fields.
_DYNAMIC_KEYS_PATH = ".characteristics"
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_METRIC_COLUMNS = ("n_values", "n_payloads", "first_seen", "last_seen")
_PROFILE_SCHEMA = record(
    "source",
    "path",
    "json_type",
    *(optional(name, LongType()) for name in _METRIC_COLUMNS),
)


def union_raw_payloads(sample_lines: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Union raw sample lines and API pages into ``source``, ``payload`` and ``seen_at`` columns."""
    lines = sample_lines.select(F.lit("sample_lines"), "line", "landed_at")
    pages = api_pages.select("kind", "body", "fetched_at")
    return lines.union(pages).toDF("source", "payload", "seen_at")


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Compute value and payload counts and first/last seen times per source, path and JSON type.

    Paths start at '$' and append '[]' for array elements and '.key' for object members. Duplicate
    keys keep the last value. A payload is reported as a 'malformed' root if it isn't exactly one
    standard JSON value or is nested too deeply to parse (thousands of levels).

    Spark has no expression for traversing arbitrarily nested values, so traversal runs in Python.
    Each batch is pre-aggregated, and only the partial aggregates are shuffled.
    """
    input_df = payloads.select(
        "source", F.make_valid_utf8("payload"), F.unix_micros("seen_at")
    )
    register_pickle_by_value()
    return (
        (
            repartition_across_cores(input_df)
            if has_few_partitions(input_df)
            else input_df
        )
        .mapInArrow(_profile_batches, _PROFILE_SCHEMA)
        .groupBy("source", "path", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_payloads").alias("n_payloads"),
            F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
            F.timestamp_micros(F.max("last_seen")).alias("last_seen"),
        )
    )


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        field_stats: dict[tuple, list] = {}
        for row in zip(*batch.columns):
            source, text, seen_at = (value.as_py() for value in row)
            for (path, json_type), n_values in _count_values(text).items():
                stats = field_stats.setdefault(
                    (source, path, json_type), [0, 0, seen_at, seen_at]
                )
                stats[0] += n_values
                stats[1] += 1
                stats[2:] = min(stats[2], seen_at), max(stats[3], seen_at)
        output_rows = (
            (source, _replace_lone_surrogates(path), json_type, *stats)
            for (source, path, json_type), stats in field_stats.items()
        )
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), to_arrow_schema(_PROFILE_SCHEMA)
        )


def _count_values(text: str | None) -> Counter[tuple[str, str]]:
    try:
        nodes = [
            (
                "$",
                json.loads(
                    text or "", parse_int=float, parse_constant=_reject_json_constant
                ),
            )
        ]
    except (ValueError, RecursionError):
        return Counter([("$", MALFORMED)])
    for path, value in nodes:
        if isinstance(value, list):
            nodes += [(f"{path}[]", element) for element in value]
        elif isinstance(value, dict):
            has_dynamic_keys = path.endswith(_DYNAMIC_KEYS_PATH)
            nodes += [
                (f"{path}.{'*' if has_dynamic_keys else key}", child)
                for key, child in value.items()
            ]
    return Counter([(path, _JSON_TYPES[type(value)]) for path, value in nodes])


def _replace_lone_surrogates(text: str) -> str:
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} isn't standard JSON")
