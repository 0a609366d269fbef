"""Transform annotation lines into rows of the annotations table without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import with_column_evaluated_once
from taxonloom.functions.feature_items import tokenize_items, get_item_value
from taxonloom.functions.structs import named_struct
from taxonloom.operators.validation import QUARANTINE_COLUMNS
from taxonloom.schemas import ANNOTATION_KEYS, ANNOTATION_LINE, ANNOTATIONS

_QUARANTINE_COLUMN_MAP = dict(zip(ANNOTATIONS.names, QUARANTINE_COLUMNS))


def is_loadable() -> Column:
    """Check that an annotation line is well-formed and has an assembly accession."""
    return F.isnull("malformed") & F.isnotnull("accession")


def annotation_rows(lines: DataFrame) -> DataFrame:
    """Parse the loadable lines into rows matching ``schemas.ANNOTATIONS``."""
    tokenized = with_column_evaluated_once(
        lines.filter(is_loadable()), "tokens", tokenize_items(F.col("info"))
    )
    return tokenized.select("accession", "record_type", *_item_values())


def rejected_annotation_lines(lines: DataFrame) -> DataFrame:
    """Return quarantine rows for the lines that aren't loadable, keyed by file name."""
    return (
        lines.filter(~is_loadable())
        .select(_quarantine_struct().alias("refusal"))
        .select("refusal.*")
    )


def annotation_outcomes(lines: DataFrame) -> DataFrame:
    """Parse all lines into ``schemas.ANNOTATIONS`` rows, flagging rejected ones as ``refused``.

    A rejected line stores its quarantine fields in the leading columns. Use
    ``unpack_rejected_lines`` to extract them.
    """
    tokenized = with_column_evaluated_once(
        lines, "tokens", tokenize_items(F.col("info"))
    )
    parsed = tokenized.select(
        "accession",
        "record_type",
        *_item_values(),
        F.when(~is_loadable(), _quarantine_struct()).alias("why")
    )
    is_rejected = F.isnotnull("why")
    packed_cols = {
        column: F.when(is_rejected, F.col("why")[field]).otherwise(F.col(column))
        for column, field in _QUARANTINE_COLUMN_MAP.items()
    }
    return parsed.withColumns({**packed_cols, "refused": is_rejected}).drop("why")


def unpack_rejected_lines(rejected: DataFrame) -> DataFrame:
    """Extract quarantine rows from the rejected rows of ``annotation_outcomes``."""
    return rejected.select(
        *(
            F.col(column).alias(field)
            for column, field in _QUARANTINE_COLUMN_MAP.items()
        )
    )


def _item_values() -> list[Column]:
    return [get_item_value("tokens", key).alias(key) for key in ANNOTATION_KEYS]


def _quarantine_struct() -> Column:
    return named_struct(
        stage=F.lit("annotations"),
        key="file_name",
        reason=F.when(F.isnotnull("malformed"), "malformed").otherwise("no_accession"),
        payload=F.coalesce("malformed", F.to_json(F.struct(*ANNOTATION_LINE.names))),
    )
