"""Operators for versioned records: upsert actions, table diffs and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom.operators.groups import (
    range_partition_groups,
    with_preceding_sum,
    with_adjacent_value,
)
from taxonloom.workspace import materialize

STALE = "stale"
UNTOUCHED = "untouched"
SAME = "same"
REMOVED = "removed"


def with_merge_action(
    changes_df: DataFrame, target_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add an ``action`` column: 'inserted', 'replaced' or 'stale'. Expects one change per key.

    A change is stale if its ``time_col`` is earlier than the target row's. Nulls sort first.
    """
    target_times_df = target_df.select(*keys, F.struct(time_col).alias("stored_time"))
    action = (
        F.when(F.isnull("stored_time"), "inserted")
        .when(F.struct(time_col) >= F.col("stored_time"), "replaced")
        .otherwise(STALE)
    )
    return changes_df.join(target_times_df, list(keys), "left").select(
        *changes_df.columns, action.alias("action")
    )


def compare_tables(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``old`` and ``new`` structs and the ``change`` type for each key in either table.

    The change type is 'added', 'removed', 'changed' or 'same'. Value comparison is null-safe.
    """
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), REMOVED)
        .when(F.col("old") == F.col("new"), SAME)
        .otherwise("changed")
    )
    return (
        old_df.select(*keys, values.alias("old"))
        .join(new_df.select(*keys, values.alias("new")), list(keys), "full")
        .withColumn("change", change_type)
    )


def build_validity_periods(
    versions_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Collapse consecutive versions with equal values into validity periods (SCD Type 2).

    Expects one row per key and ``time_col``. Returns the keys, ``period`` (1-based), the value
    columns, ``valid_from`` and ``valid_to``, which is null for a key's last period.
    """
    state = F.struct(
        *(name for name in versions_df.columns if name not in (*keys, time_col))
    )
    partitioned_df = range_partition_groups(
        versions_df.select(*keys, time_col, state.alias("state")), keys, [time_col]
    )
    period_starts_df = materialize(
        with_adjacent_value(partitioned_df, keys, [time_col], "state", "previous")
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .drop("previous")
    )
    numbered_df = with_preceding_sum(
        period_starts_df, keys, [time_col], F.lit(1), "n_earlier"
    )
    return with_adjacent_value(
        numbered_df, keys, [time_col], time_col, "valid_to", following=True
    ).select(
        *keys,
        (F.col("n_earlier") + 1).cast("int").alias("period"),
        "state.*",
        F.col(time_col).alias("valid_from"),
        "valid_to",
    )
