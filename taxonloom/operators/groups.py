"""Per-group operations that are robust to data skew.

A window partitioned by a key processes each group in a single task. These operations either reduce
rows before the shuffle or split a group into slices that are processed in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxonloom.execution import join_group_aggregates
from taxonloom.functions.lists import coalesce_zero
from taxonloom.workspace import materialize, materialize_with_metric

SLICE_ENTRIES = 8192

_MIN_CUTS, _MAX_BROADCAST_BYTES = 4, 32 * 2**20
# A group's lists must fit in one row of at most 2 GB, so 64 slices are enough for any group.
_SEARCH_STEPS = (32, 16, 8, 4, 2, 1)
_SLICE_COLUMN = "_slice"
_N_SALTS = 256


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each group's entire last row by ``order`` (nulls first), plus group aggregates."""
    return _pick_per_group(F.max_by, df, keys, order, aggregates)


def earliest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return each group's entire first row by ``order`` (nulls first), plus group aggregates."""
    return _pick_per_group(F.min_by, df, keys, order, aggregates)


def _pick_per_group(
    pick_by: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    selected_row = pick_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    grouped = df.groupBy(*keys).agg(
        selected_row, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return grouped.select(*keys, "_winner.*", *aggregates)


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order``, with a one-based row number ``place``."""

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("place", row_number).filter(F.col("place") <= n)

    # Spark limits each group before the shuffle only up to this threshold. Above it, use salting.
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_N_SALTS)))
    return take_top_n(df, *keys)


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into even slices for ``with_preceding_sum`` and ``with_adjacent_value``.

    The result is materialized because the range boundaries are sampled and must not be recomputed.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))


def with_preceding_sum(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the group's preceding rows, 0 for the first."""
    frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order).rowsBetween(*frame)
    )
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN).rowsBetween(*frame)
    with_carry = _with_carry(
        sliced, keys, F.sum(value), F.sum("_summary").over(slice_window)
    )
    preceding_sum = coalesce_zero(F.sum(value).over(row_window)) + coalesce_zero(
        "_carry"
    )
    return with_carry.withColumn(output_col, preceding_sum).drop("_carry")


def with_adjacent_value(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add ``output_col``: the per-group lag (lead if ``following``) of non-null ``value_col``."""
    offset_fn, boundary_fn = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    adjacent_in_slice = offset_fn(value_col).over(
        Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
    )
    boundary_value = boundary_fn(value_col, F.struct(*order))
    with_carry = _with_carry(
        sliced, keys, boundary_value, offset_fn("_summary").over(slice_window)
    )
    return with_carry.withColumn(
        output_col, F.coalesce(adjacent_in_slice, "_carry")
    ).drop("_carry")


def _with_carry(
    sliced: DataFrame, keys: Sequence[str], slice_agg: Column, carry: Column
) -> DataFrame:
    """Add ``_carry``: the value propagated to each slice from the other slices of its group."""
    carry_values = (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(slice_agg.alias("_summary"))
        .select(*keys, _SLICE_COLUMN, carry.alias("_carry"))
        .filter(F.isnotnull("_carry"))
    )
    # Safe to broadcast: each boundary splits at most one group, so there are fewer rows than slices.
    return sliced.join(F.broadcast(carry_values), [*keys, _SLICE_COLUMN], "left")


def exact_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute each group's exact median of ``value``, averaging the middle two for even counts.

    Avoids Spark's built-in ``median``, which collects all of a group's distinct values in one buffer.
    """
    value_counts = df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("n"))
    sliced = range_partition_groups(value_counts, keys, ["value"])
    midpoints = sliced.groupBy(*keys).agg((F.sum("n") / 2).alias("half"))
    ranked = with_preceding_sum(sliced, keys, ["value"], F.col("n"), "n_below")
    return (
        join_group_aggregates(ranked, midpoints, keys)
        .filter(F.col("half").between(F.col("n_below"), F.col("n_below") + F.col("n")))
        .groupBy(*keys)
        .agg(F.avg("value").alias(output_col))
    )


def collect_ordered_lists(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group, concatenating each list column of ``fragments`` in ``turn`` order.

    ``fragments`` is read several times, and each fragment is weighted as one entry.
    """
    weights = fragments.withColumn("weight", F.lit(1))
    return concat_lists_in_order(presort_large_groups(fragments, keys, weights), keys)


def collect_sorted_sets(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect each group's distinct ``value_col`` values into an ascending list, null first.

    Unlike ``collect_set``, this deduplicates a large group across all tasks and sorts it in slices.
    ``df`` is read several times.
    """
    distinct_values = df.select(*keys, F.col(value_col).alias("turn")).distinct()
    return collect_ordered_lists(
        distinct_values.withColumn(value_col, F.array("turn")), keys
    )


def concat_lists_in_order(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate each list column of a group's ``fragments`` in ``turn`` order, in a single task."""
    return fragments.groupBy(*keys).agg(*_concat_list_columns(fragments, keys))


def presort_large_groups(
    fragments: DataFrame,
    keys: Sequence[str],
    weights: DataFrame,
    slice_entries: int = SLICE_ENTRIES,
) -> DataFrame:
    """Merge each large group's fragments into a few sorted ones to make the final sort cheap.

    ``weights`` is a narrow proxy for the fragments: the keys, ``turn`` and the entry count as
    ``weight``. About one ``turn`` per ``slice_entries`` entries is sampled by hash, and up to 63
    quantiles of a group's sample become its slice boundaries. Each fragment is assigned a slice by
    binary search, and the slices are sorted in parallel. The choice of boundaries does not affect
    the result of ``concat_lists_in_order``.
    """
    is_sampled = F.pmod(F.xxhash64("turn"), F.lit(slice_entries)) < F.col("weight")
    stride = F.floor(F.size("turns") / (sum(_SEARCH_STEPS) + 1)) + 1
    boundaries, n_bytes = materialize_with_metric(
        weights.filter(is_sampled)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
        .filter(F.size("turns") >= _MIN_CUTS)
        .select(
            *keys, F.filter("turns", lambda _, i: (i + 1) % stride == 0).alias("cuts")
        ),
        F.sum(F.octet_length(F.to_json(F.struct("*")))),
    )
    if not n_bytes:
        return fragments
    if n_bytes <= _MAX_BROADCAST_BYTES:
        boundaries = F.broadcast(boundaries)
    # Spark pushes these two joins down to the scans, so each fragment is still built only once.
    small_groups, large_groups = (
        fragments.join(boundaries, list(keys), how) for how in ("anti", "semi")
    )
    sliced = large_groups.join(boundaries, list(keys)).withColumn(
        _SLICE_COLUMN, F.lit(0)
    )
    slice_index = F.col(_SLICE_COLUMN)
    for step in _SEARCH_STEPS:
        reaches_boundary = F.get("cuts", slice_index + step - 1) <= F.col("turn")
        sliced = sliced.withColumn(
            _SLICE_COLUMN,
            F.when(reaches_boundary, slice_index + step).otherwise(slice_index),
        )
    # Spark sorts rows far faster than array elements. The array sort then only verifies the order.
    sort_key_type = fragments.schema["turn"].dataType
    order = (
        [f"turn.{name}" for name in sort_key_type.names]
        if isinstance(sort_key_type, StructType)
        else ["turn"]
    )
    merged_slices = (
        sliced.drop("cuts")
        .repartition(*keys, _SLICE_COLUMN)
        .sortWithinPartitions(order)
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(F.min("turn").alias("turn"), *_concat_list_columns(fragments, keys))
    )
    return small_groups.unionByName(merged_slices.drop(_SLICE_COLUMN))


def _concat_list_columns(fragments: DataFrame, keys: Sequence[str]) -> list[Column]:
    def concat_column(name: str) -> Column:
        fragment = F.when(F.size(name) > 0, F.struct("turn", name))
        return F.flatten(F.sort_array(F.collect_list(fragment))[name]).alias(name)

    return [
        concat_column(name) for name in fragments.columns if name not in (*keys, "turn")
    ]


def split_into_parts(
    fragments: DataFrame, keys: Sequence[str], order: Sequence[str], max_entries: int
) -> DataFrame:
    """Explode ``entries`` to one row per ``entry`` and split groups of any size into parts.

    Entries are indexed by ``order`` as ``place``, then chunked into ``n_parts`` parts of at most
    ``max_entries``, with a zero-based ``part`` index. Keys must not be null.
    """
    if max_entries < 1:
        raise ValueError("a part must hold at least one entry")
    sliced = range_partition_groups(fragments, keys, order)
    n_entries = F.size("entries")
    n_parts = F.ceil(F.sum(n_entries) / max_entries).cast("int").alias("n_parts")
    with_offsets = with_preceding_sum(sliced, keys, order, n_entries, "_before")
    return (
        join_group_aggregates(with_offsets, sliced.groupBy(*keys).agg(n_parts), keys)
        .select("*", F.posexplode("entries").alias("_offset", "entry"))
        .withColumn("place", F.col("_before") + F.col("_offset"))
        .withColumn("part", F.floor(F.col("place") / max_entries).cast("int"))
        .drop("entries", "_before", "_offset", _SLICE_COLUMN)
    )
