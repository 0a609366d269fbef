"""Register a release's Parquet outputs in the Spark catalog so they can be queried with SQL.

Unpartitioned outputs become external tables; partitioned ones become views that union the current
edition of each partition. Both switch to a new release in a single statement, so queries always see
either the old or the new rows.
"""

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from taxonloom.files import to_qualified_uri, escape_glob
from taxonloom.functions.text import to_sql_literals
from taxonloom.sources.releases import Release

_INCOMING = "__incoming_edition"
_OUTGOING = "__outgoing_edition"


def register_tables(release: Release, database: str, names: Iterable[str]) -> None:
    """Create or update each named table in ``database`` to point to its output in ``release``."""
    spark = release.spark
    _execute(spark, "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", database)
    for name in names:
        table = f"{database}.{name}"
        _drop_temp_tables(spark, table)
        register = (
            _register_view if release.outputs[name].partition_by else _register_table
        )
        register(release, name, table)
        spark.catalog.refreshTable(table)


def _register_table(release: Release, name: str, table: str) -> None:
    spark = release.spark
    columns = release.outputs[name].columns
    location = to_sql_literals(unquote(to_qualified_uri(spark, release.path(name))))
    new_columns = _get_columns_to_add(spark, table, StructType.fromDDL(columns))
    if new_columns is None:
        _create_or_replace(
            spark,
            table,
            f"TABLE IDENTIFIER(?) ({columns}) USING parquet LOCATION {location}",
        )
        return
    if new_columns.fields:
        # Until the location is updated, queries return the old rows with nulls in the new columns.
        _execute(
            spark,
            f"ALTER TABLE IDENTIFIER(?) ADD COLUMNS ({new_columns.toDDL()})",
            table,
        )
    _execute(spark, f"ALTER TABLE IDENTIFIER(?) SET LOCATION {location}", table)


def _register_view(release: Release, name: str, view: str) -> None:
    spark = release.spark
    metadata = release.outputs[name]
    schema = StructType.fromDDL(metadata.columns)
    partition_col = _name(metadata.partition_by)
    columns = ", ".join(map(_name, schema.names))
    partition_queries = [
        f"SELECT {columns}, {to_sql_literals(value)} AS {partition_col} "
        f"FROM parquet.{_name(escape_glob(unquote(to_qualified_uri(spark, path))))}"
        for value, path in release.paths(name).items()
    ]
    empty_query = (
        f"SELECT row.*, '' AS {partition_col} "
        f"FROM (SELECT CAST(NULL AS STRUCT<{metadata.columns}>) AS row) WHERE false"
    )
    query = " UNION ALL ".join(partition_queries) or empty_query
    if _describe_table(spark, view).get("Type") == "VIEW":
        _execute(spark, f"ALTER VIEW IDENTIFIER(?) AS {query}", view)
    else:
        _create_or_replace(spark, view, f"VIEW IDENTIFIER(?) AS {query}")


def _create_or_replace(spark: SparkSession, table: str, definition: str) -> None:
    """Create a table or view, replacing any existing one with a different type or schema.

    The catalog has no atomic replace, so the new object is created first and swapped in by rename.
    A managed table owns its files, so it is kept under a unique backup name rather than dropped.
    """
    kind = _describe_table(spark, table).get("Type")
    if kind is None:
        _execute(spark, f"CREATE {definition}", table)
        return
    backup = (
        f"{table}_replaced_{uuid.uuid4().hex[:8]}"
        if kind == "MANAGED"
        else table + _OUTGOING
    )
    _execute(spark, f"CREATE {definition}", table + _INCOMING)
    try:
        _rename(spark, table, backup)
        _rename(spark, table + _INCOMING, table)
    finally:
        if not spark.catalog.tableExists(table):
            _rename(spark, backup, table)
    _drop_temp_tables(spark, table)


def _rename(spark: SparkSession, table: str, name: str) -> None:
    kind = "VIEW" if _describe_table(spark, table)["Type"] == "VIEW" else "TABLE"
    _execute(spark, f"ALTER {kind} IDENTIFIER(?) RENAME TO IDENTIFIER(?)", table, name)


def _drop_temp_tables(spark: SparkSession, table: str) -> None:
    """Drop the temporary tables or views used by ``_create_or_replace``. Neither owns any files."""
    for name in (table + _INCOMING, table + _OUTGOING):
        if kind := {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
            _describe_table(spark, name).get("Type")
        ):
            _execute(spark, f"DROP {kind} IDENTIFIER(?)", name)


def _get_columns_to_add(
    spark: SparkSession, table: str, schema: StructType
) -> StructType | None:
    """Return the columns to append so that an external Parquet table matches ``schema``.

    Return None if the table is missing, partitioned or of another type, or needs other changes.
    """
    details = _describe_table(spark, table)
    kind = details.get("Type"), details.get("Provider")
    if kind != ("EXTERNAL", "parquet") or "# Partition Information" in details:
        return None
    current_schema = spark.table(table).schema
    leading_columns = schema[: len(current_schema)]
    new_columns = schema[len(current_schema) :]
    return (
        new_columns
        if leading_columns.simpleString() == current_schema.simpleString()
        else None
    )


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    if not spark.catalog.tableExists(table):
        return {}
    return dict(
        row[:2] for row in spark.sql("DESC EXTENDED IDENTIFIER(?)", [table]).collect()
    )


def _name(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def _execute(spark: SparkSession, statement: str, *names: str) -> None:
    spark.sql(statement, list(names))
