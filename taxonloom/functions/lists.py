"""Null-safe array and numeric functions that treat null as empty or zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_entries(col: Column | str) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return F.greatest(F.size(col), F.lit(0))


def coalesce_empty(col: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(col, F.array())


def coalesce_zero(col: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(col, F.lit(0))


def total(col: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(col))
