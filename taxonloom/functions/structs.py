"""Functions for building struct columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxonloom.functions.text import as_column


def named_struct(**fields: Column | str) -> Column:
    """Build a struct with one field per keyword argument, given as a column or column name."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def select_struct_fields(array_col: str, *field_names: str, **aliases: str) -> Column:
    """Select a subset of fields from each struct in ``array_col``.

    ``field_names`` come first, followed by ``aliases``, given as ``new_name="source_field"``.
    """
    field_map = {name: name for name in field_names} | aliases
    fields_sql = ", ".join(
        f"entry.{source} AS {name}" for name, source in field_map.items()
    )
    return F.expr(f"transform({array_col}, entry -> struct({fields_sql}))")
