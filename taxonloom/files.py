"""Path and small-file utilities for any file system Spark supports. Not used for table data."""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Spark's placeholder for a null or empty value in a partition directory name.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, on the file system the pattern specifies."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else ()
    return sorted(status.getPath().getName() for status in statuses)


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Convert a path to a fully qualified URI, for code that opens it without Spark."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def get_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``to_qualified_uri`` result to a PyArrow file system and path for use in a task."""
    scheme, colon, rest = uri.partition(":")
    return FileSystem.from_uri(_ARROW_SCHEMES.get(scheme, scheme) + colon + rest)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file, creating parent directories as needed."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to ``folder``, creating the directory if needed."""
    write_text(spark, f"{folder}/_SUCCESS")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system. ``target`` must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"{source} could not be renamed to {target}")


def build_partition_path(
    spark: SparkSession, columns: Sequence[str], values: Sequence[str]
) -> str:
    """Build the relative path that Spark writes to for the given partition values."""
    utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return "/".join(map(utils.getPartitionPathString, columns, values))


def list_partition_folders(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    """Map each partition value to its directory, for a table partitioned by ``column``."""
    return {
        unquote(name.partition("=")[2]).replace(
            _DEFAULT_PARTITION_NAME, ""
        ): f"{folder}/{name}"
        for name in list_folder(spark, folder)
        if name.startswith(f"{column}=")
    }


class OwnFolder:
    """A directory owned by this run. It must not exist yet, so it holds only this run's output.

    These are the only directories that the library deletes.
    """

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        self._spark, self.path = spark, path

    @classmethod
    def below(cls, spark: SparkSession, parent: str, label: str) -> "OwnFolder":
        """Return an instance with a unique path under ``parent``."""
        return cls(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the directory recursively."""
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(path, True)


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered JSON entries, each committed by writing an empty marker file next to it.

    Creating an empty file is atomic on every file system, even those that rename by copying, so
    an interrupted write never commits a partial entry. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def labels(self) -> list[str]:
        """Return the labels of the committed entries, oldest first."""
        names = list_folder(self.spark, self.folder)
        return [
            match[1]
            for name in names
            if (match := re.fullmatch(r"\d+-(.*)\.done", name))
        ]

    def entry(self, index: int) -> Any:
        """Read the entry at position ``index`` in ``labels``."""
        return json.loads(read_text(self.spark, f"{self.folder}/{index:09d}.json"))

    def append(self, index: int, label: str, entry: Any = None) -> None:
        """Commit an entry at ``index``, the number of entries the writer has already seen."""
        stem = f"{self.folder}/{index:09d}"
        if glob_paths(self.spark, f"{escape_glob(stem)}-*.done"):
            raise RuntimeError(
                f"another job has written to {self.folder} in the meantime"
            )
        write_text(self.spark, f"{stem}.json", json.dumps(entry, indent=1))
        write_text(self.spark, f"{stem}-{label}.done")


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
