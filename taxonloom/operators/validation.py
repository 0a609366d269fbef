"""Validate rows against the required fields of a declared schema and quarantine invalid rows."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from taxonloom.execution import with_column_evaluated_once
from taxonloom.functions.text import to_sql_literals

QUARANTINE_COLUMNS = ("stage", "key", "reason", "payload")
FAILURE_COLUMNS = ("failed_paths", "n_failures", "error_message")

_ERROR_PREFIX = "missing required values: "


def quarantine(
    df: DataFrame,
    stage: str,
    key: str,
    reason: Column,
    payload: Column | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Project rows onto the shared quarantine schema: stage, key, reason and payload."""
    selected_df = df.select(*scope, key, reason, F.lit(payload))
    return selected_df.toDF(*scope, "key", "reason", "payload").selectExpr(
        *scope,
        f"{to_sql_literals(stage)} AS stage",
        "string(key)",
        "reason",
        "string(payload)",
    )


def check_required(df: DataFrame, schema: StructType) -> DataFrame:
    """Add ``FAILURE_COLUMNS``, which report nulls in required fields at any nesting depth.

    A null array element counts as missing all of its required fields. Null arrays, empty arrays
    and null optional structs are valid. ``error_message`` is null for valid rows.
    """
    null_counts_sql = ", ".join(
        f"struct({to_sql_literals(path)} AS path, {count_sql} AS n)"
        for path, count_sql in _build_null_checks(schema)
    )
    failures = F.expr(f"filter(array({null_counts_sql}), failure -> failure.n > 0)")
    paths = F.sort_array("_failures.path")
    message = F.when(
        F.size(paths) > 0, F.concat(F.lit(_ERROR_PREFIX), F.array_join(paths, ", "))
    )
    failure_cols = dict(
        zip(FAILURE_COLUMNS, (paths, F.expr(_array_sum_sql("_failures.n")), message))
    )
    return (
        with_column_evaluated_once(df, "_failures", failures)
        .withColumns(failure_cols)
        .drop("_failures")
    )


def enforce_schema(
    df: DataFrame, schema: StructType, scope: Sequence[str] = ()
) -> DataFrame:
    """Select the schema's columns, failing the job if any required value is null."""
    first_col, *other_cols = (f"`{name}`" for name in schema.names)
    when_clauses = " ".join(
        f"WHEN {count_sql} > 0 THEN raise_error({to_sql_literals(_ERROR_PREFIX + path)})"
        for path, count_sql in _build_null_checks(schema)
    )
    return df.selectExpr(
        *scope, f"CASE {when_clauses} ELSE {first_col} END AS {first_col}", *other_cols
    )


def _build_null_checks(schema: StructType) -> Iterator[tuple[str, str]]:
    """Yield each required field path with a SQL expression that counts its nulls per row."""
    for path in _required_paths(schema):
        yield ".".join(field.name for field in path), _null_count_sql(
            f"`{path[0].name}`", path
        )


def _required_paths(schema: StructType) -> Iterator[tuple[StructField, ...]]:
    for field in schema:
        if not field.nullable:
            yield (field,)
        data_type = field.dataType
        if isinstance(data_type, ArrayType):
            data_type = data_type.elementType
        if isinstance(data_type, StructType):
            yield from ((field, *path) for path in _required_paths(data_type))


def _null_count_sql(field_sql: str, path: Sequence[StructField]) -> str:
    """Build SQL counting nulls at the leaf of ``path``, whose first field is ``field_sql``."""
    field, *subpath = path
    if not subpath:
        return f"if({field_sql} IS NULL, 1L, 0L)"
    if isinstance(field.dataType, ArrayType):
        element_count_sql = _null_count_sql(f"entry.`{subpath[0].name}`", subpath)
        return _array_sum_sql(f"transform({field_sql}, entry -> {element_count_sql})")
    return f"if({field_sql} IS NULL, 0L, {_null_count_sql(f'{field_sql}.`{subpath[0].name}`', subpath)})"


def _array_sum_sql(array_sql: str) -> str:
    return f"coalesce(aggregate({array_sql}, 0L, (so_far, n) -> so_far + n), 0L)"
