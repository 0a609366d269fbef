"""Utilities that tune Spark's physical execution without changing query results."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_THREADS = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a projected column's expression into every filter on it. Wrapping the
    expression in a generator prevents this.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to their rows, allowing AQE skew join optimization.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but an aggregate
    is already partitioned by its keys. Passing the keys through a generator forces a new shuffle.
    """
    agg_cols = [name for name in agg_df.columns if name not in keys]
    return df.join(
        agg_df.select(F.inline(F.array(F.struct(*keys))), *agg_cols), list(keys), how
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, which can spill, for two tables that both grow with the input.

    Spark estimates sizes from compressed files and assumes that strings, arrays and maps are
    small. Without the hint, it could broadcast a gigabyte of rows estimated at a few megabytes.
    """
    return left.join(right.hint("merge"), list(keys), how)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism before a step with high fan-out or per-row cost.

    AQE sizes partitions by input bytes, so it would give such a step too few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def has_few_partitions(df: DataFrame) -> bool:
    """Check whether a scan has so few partitions that expensive parsing leaves most cores idle.

    Repetitive text compresses into a few small files. Large inputs already have enough splits.
    """
    return (
        df.rdd.getNumPartitions() * 2 < df.sparkSession.sparkContext.defaultParallelism
    )


@contextmanager
def unsorted_writes(spark: SparkSession, n_folders: int) -> Iterator[None]:
    """Temporarily let each task write to ``n_folders`` partition directories without sorting.

    By default, Spark first sorts a task's rows by the partition columns, which may spill. A task
    that reaches the concurrent writer limit falls back to sorting its remaining rows.
    """
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), n_folders + 1))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps in threads that inherit the caller's job group and scratch directory.

    Exceptions propagate only after all steps have finished.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
