"""Strict JSON and XML parsing with Spark's built-in parsers.

Spark's permissive mode returns partial results for a corrupt document. These helpers return null
for the whole document instead, so a truncated response is never mistaken for a complete one.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from taxonloom.execution import with_column_evaluated_once
from taxonloom.files import glob_paths
from taxonloom.schemas import optional, record, repeated

_CORRUPT_RECORD_COLUMN = "_damaged"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_XML_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "ignoreSurroundingSpaces": "false",
}

_XML_IGNORED_MARKUP = r"<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>"
_XML_MISC = rf"(?:\s++|{_XML_IGNORED_MARKUP})*+"
_XML_QUOTED = "\"[^\"]*+\"|'[^']*+'"
_UP_TO_TAG = rf"(?:[^<]++|<!\[CDATA\[.*?\]\]>|{_XML_IGNORED_MARKUP})*+</?"
# Captures the prolog and the root's name, attributes and content. The root must end the document.
_DOCUMENT = (
    rf"(?s)\A﻿?({_XML_MISC})<([\p{{L}}_:][\p{{L}}\p{{M}}\p{{N}}_:.-]*+)"
    rf"((?:[^/>\"']++|{_XML_QUOTED})*+)(?:/>|>(.*)</\2\s*>){_XML_MISC}\z"
)


def read_text_lines(
    spark: SparkSession, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the non-empty lines under ``path`` as ``value``, along with the partition columns."""
    schema = record("value", *partition_cols)
    if partition_cols and not glob_paths(spark, f"{path}/{partition_cols[0]}=*"):
        return spark.createDataFrame([], schema)
    lines = spark.read.schema(schema).text(path)
    return with_empty_partitions(lines.filter(F.col("value") != ""), partition_cols)


def with_empty_partitions(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Restore empty partition values, which Spark reads back as null. True nulls never occur."""
    return df.fillna("", list(partition_cols))


def with_json(
    df: DataFrame, output_col: str, json_col: str, data_type: DataType
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``; null unless it is one JSON value of ``data_type``."""
    # Spark ignores anything after the first value. Wrapping the text in an envelope that ends with
    # its length exposes trailing content as a syntax error, a second element or a missing length.
    envelope = f"""concat('{{"items":[', {json_col}, '],"length":', octet_length({json_col}), '}}')"""
    schema = record(
        repeated("items", data_type),
        optional("length", LongType()),
        _CORRUPT_RECORD_COLUMN,
    )
    validated_value = F.expr(
        f"""CASE WHEN {output_col}.{_CORRUPT_RECORD_COLUMN} IS NULL AND {output_col}.length = octet_length({json_col})
                      AND size({output_col}.items) = 1 THEN get({output_col}.items, 0) END"""
    )
    parsed = with_column_evaluated_once(
        df, output_col, F.from_json(F.expr(envelope), schema, _JSON_OPTIONS)
    )
    return parsed.withColumn(output_col, validated_value)


def with_xml_element(df: DataFrame, path: str, data_type: DataType) -> DataFrame:
    """Parse column ``xml``, adding ``is_readable`` and the ``element`` at ``path`` under the root.

    Each path segment selects the first child with that exact name. ``element`` is null if a segment
    has no match or the XML is malformed. Whitespace is preserved and entities are decoded.
    """
    segments = path.split("/")
    for segment in reversed(segments):
        data_type = record(repeated(segment, data_type))
    schema = StructType([*data_type, optional(_CORRUPT_RECORD_COLUMN)])

    root = element = F.col("_root")
    for segment in segments:
        element = F.get(element[segment], 0)
    is_readable = root.isNotNull() & root[_CORRUPT_RECORD_COLUMN].isNull()
    # Spark stops parsing at the first tag that closes the root. Give the root a name no inner tag
    # can have, so that it either closes at the very end or the document is malformed.
    renamed_xml = F.regexp_replace(
        _escape_conflicting_names(data_type), _DOCUMENT, "$1<_root$3>$4</_root>"
    )
    document = F.when(F.col("xml").rlike(_DOCUMENT), renamed_xml)
    return (
        with_column_evaluated_once(
            df, "_root", F.from_xml(document, schema, _XML_OPTIONS)
        )
        .withColumns(
            {"is_readable": is_readable, "element": F.when(is_readable, element)}
        )
        .drop("_root")
    )


def _escape_conflicting_names(data_type: DataType) -> Column:
    """Add a suffix to each name in column ``xml`` that Spark could mistake for a schema field.

    Spark matches names case-insensitively and treats elements starting with '_' as attributes.
    Only names inside tags change: the pattern skips text content and resumes at the last match.
    """
    field_names = "|".join(sorted(set(map(re.escape, _iter_xml_names(data_type)))))
    name_char = r"[^\s=/>\"']"
    conflict = rf"(?:_{name_char}*+|(?!(?:{field_names})(?!{name_char}))(?iu:{field_names})(?!{name_char}))"
    skipped_token = rf"(?!{conflict}){name_char}++|[\s=/]++|{_XML_QUOTED}|>{_UP_TO_TAG}"
    pattern = rf"(?s)(?:\A{_UP_TO_TAG}|\G(?!\A))(?:{skipped_token})*+{conflict}"
    return F.regexp_replace("xml", pattern, "$0.other")


def _iter_xml_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_xml_names(data_type.elementType)
    if isinstance(data_type, StructType):
        for field in data_type:
            yield field.name.removeprefix("_")
            yield from _iter_xml_names(field.dataType)
