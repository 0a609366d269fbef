"""Persist intermediate results to shared cluster storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from taxonloom.files import OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_folder().name


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="taxonloom-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{_scratch_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary folder that is deleted on exit."""
    folder = OwnFolder(spark, scratch_path(spark, "scratch"))
    token = _scratch_folder.set(folder.path)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the shared folder and reading it back.

    Besides truncating the lineage, this enables column pruning downstream and gives the planner
    accurate size statistics for choosing between a broadcast and a shuffle.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute the aggregate ``metric`` over it in the same job."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]
