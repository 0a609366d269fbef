"""Read versioned datasets: a folder of outputs plus numbered releases that track their files.

Each write of an output creates an *edition*, a folder that is immutable once published. A
*release* is a manifest listing a consistent set of editions. Reading all outputs through one
release gives snapshot isolation: readers never see a partial run or a mix of two runs.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxonloom.files import CommitLog, list_folder, exists, get_folder_size, escape_glob

EDITION_PREFIX = "edition-"


@dataclass(frozen=True)
class OutputMetadata:
    """Manifest metadata for one output.

    ``folders`` maps each value of the string column ``partition_by`` to a path relative to the
    dataset; an unpartitioned output has the single key ''. ``columns`` is the file schema as DDL,
    and ``sizes`` holds each folder's size in bytes at write time.
    """

    file_format: str
    columns: str
    partition_by: str | None
    folders: Mapping[str, str]
    sizes: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Release:
    """A snapshot of all outputs in a dataset, unaffected by later releases."""

    spark: SparkSession
    folder: str
    number: int
    outputs: Mapping[str, OutputMetadata]

    def paths(self, name: str) -> dict[str, str]:
        """Return an output's paths, keyed by partition value."""
        return {
            value: f"{self.folder}/{subpath}"
            for value, subpath in self.outputs[name].folders.items()
        }

    def path(self, name: str) -> str:
        """Return the path of an unpartitioned output."""
        if self.outputs[name].partition_by:
            raise ValueError(
                f"{name} has a folder for each {self.outputs[name].partition_by}"
            )
        return self.paths(name)[""]

    def require(self, names: Iterable[str]) -> None:
        """Raise if these outputs are missing folders or files, as reads could silently lose rows."""
        for name in names:
            for value, path in self.paths(name).items():
                if not exists(self.spark, path):
                    raise FileNotFoundError(f"release {self.number} has lost {path}")
                if get_folder_size(self.spark, path) < self.outputs[name].sizes.get(
                    value, 0
                ):
                    raise FileNotFoundError(
                        f"release {self.number} has lost a part of {path}"
                    )

    def read(self, name: str) -> DataFrame:
        """Read an output, with any partition column last. Text lines are in ``value``."""
        metadata = self.outputs[name]
        reader = self.spark.read.format(metadata.file_format).schema(metadata.columns)
        if not metadata.partition_by:
            return reader.load(escape_glob(self.path(name)))
        partitions = {
            value: reader.load(escape_glob(path))
            for value, path in self.paths(name).items()
        }
        if not partitions:
            partitions = {
                "": self.spark.createDataFrame([], StructType.fromDDL(metadata.columns))
            }
        dfs = (
            df.withColumn(metadata.partition_by, F.lit(value))
            for value, df in partitions.items()
        )
        return reduce(DataFrame.union, dfs)


@dataclass(frozen=True)
class Dataset:
    """A versioned dataset made up of the releases published in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def manifests(self) -> CommitLog:
        """The commit log of manifests, in publication order and labelled by release number."""
        return CommitLog(self.spark, f"{self.folder}/_releases")

    def numbers(self) -> list[int]:
        """Return the numbers of all fully published releases, in publication order."""
        return list(map(int, self.manifests.labels()))

    def release(self, number: int | None = None) -> Release:
        """Load a published release, defaulting to the current (highest-numbered) one."""
        numbers = self.numbers()
        if number is None and numbers:
            number = max(numbers)
        if number not in numbers:
            raise FileNotFoundError(
                f"{self.folder} has no such release; published are {numbers}"
            )
        outputs = self.manifests.entry(numbers.index(number))["outputs"]
        metadata = {name: OutputMetadata(**fields) for name, fields in outputs.items()}
        return Release(self.spark, self.folder, number, metadata)

    def edition_counts(self) -> dict[str, int]:
        """Return the number of published editions per output, across all releases."""
        n_releases = len(self.numbers())
        return self.manifests.entry(n_releases - 1)["editions"] if n_releases else {}

    def unused_editions(self, keep: int = 1) -> list[str]:
        """List the edition folders not referenced by the ``keep`` highest-numbered releases.

        The library never deletes them because they may still have active readers. Call this only
        while no job is publishing.
        """
        if keep < 1:
            raise ValueError("the current release has to be kept")
        retained_releases = list(map(self.release, sorted(self.numbers())[-keep:]))
        referenced_editions = {
            "/".join(folder.split("/")[:2])
            for release in retained_releases
            for metadata in release.outputs.values()
            for folder in metadata.folders.values()
        }
        return [
            f"{self.folder}/{name}/{edition}"
            for name in sorted(self.edition_counts())
            for edition in list_folder(self.spark, f"{self.folder}/{name}")
            if edition.startswith(EDITION_PREFIX)
            and f"{name}/{edition}" not in referenced_editions
        ]
