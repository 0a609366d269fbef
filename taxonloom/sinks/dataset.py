"""Publish a job's outputs atomically as one dataset release, read by ``sources.releases``.

Each output is written directly to a new edition (a versioned folder), and a single commit marker
publishes them all. The commit doesn't move, copy or rewrite data, so it suits object stores. If a
job is interrupted, readers see either the old or the new release in full. An output's editions are
numbered consecutively, so the next write reuses the folder that an interrupted one left incomplete.
"""

import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from taxonloom import files
from taxonloom.execution import run_concurrently, unsorted_writes
from taxonloom.sinks.catalog import register_tables
from taxonloom.sources.releases import EDITION_PREFIX, Dataset, Release, OutputMetadata

QUARANTINE = "quarantine"
REJECTED_FLAG = "refused"

# Called with a published release and its staged successor; raises to block publication.
Audit = Callable[[Release, Release], None]


@dataclass(frozen=True)
class Output:
    """A named DataFrame to write as 'parquet', 'json' or single-column 'text'."""

    name: str
    rows: DataFrame
    file_format: str = "parquet"


def publish(
    folder: str,
    *outputs: Output,
    partition_by: str | None = None,
    partitions: Collection[str] | None = None,
    database: str | None = None,
    number: int | None = None,
    audit: Audit | None = None,
) -> Release:
    """Write the outputs concurrently and publish them atomically as release ``number``.

    ``number`` defaults to the next release number; an already published release is left unchanged.
    Outputs with the same name are unioned, and the dataset's other outputs carry over. If
    ``partitions`` lists values of ``partition_by``, only those are overwritten, and any without new
    rows are removed. If ``database`` is set, each Parquet output except the quarantine is
    registered there as a table. If a previous release exists, ``audit`` compares the staged outputs
    against it before they become visible to readers.
    """
    dataset = Dataset(outputs[0].rows.sparkSession, folder)
    if number is not None and number in dataset.numbers():
        release = dataset.release(number)
    else:
        staged = _StagedRelease(dataset, number)
        writes = (
            partial(staged.write, output, partition_by, partitions)
            for output in _union_outputs(outputs)
        )
        run_concurrently(dataset.spark, writes)
        release = staged.publish(audit)
    if database:
        serve_tables(dataset, database, {output.name for output in outputs})
    return release


def publish_with_rejects(
    folder: str,
    table: Output,
    build_rejects_output: Callable[[DataFrame], Output],
    database: str | None = None,
) -> Release:
    """Publish a table and its rejected rows in a single pass, each with its own schema.

    The input has the table's columns plus the ``refused`` flag. Flagged rows are written to a
    temporary partition, and only that partition is read back for ``build_rejects_output``.
    """
    dataset = Dataset(table.rows.sparkSession, folder)
    staged = _StagedRelease(dataset)
    staged.write_routed(table, build_rejects_output)
    release = staged.publish()
    if database:
        serve_tables(dataset, database, staged.written)
    return release


def restore(dataset: Dataset, number: int, database: str | None = None) -> Release:
    """Roll back to release ``number`` by republishing its outputs as the next release.

    Only a manifest is written, and it is skipped if those outputs are already current. Intermediate
    releases stay readable. If ``database`` is set, its tables are pointed at the restored outputs.
    """
    target_release = dataset.release(number)
    target_release.require(target_release.outputs)
    if target_release.outputs != dataset.release().outputs:
        _StagedRelease(dataset, base=target_release).publish()
    if database:
        serve_tables(dataset, database)
    return dataset.release()


def serve_tables(
    dataset: Dataset,
    database: str,
    names: Collection[str] | None = None,
    number: int | None = None,
) -> None:
    """Register a release's Parquet outputs, or only those in ``names``, as tables in ``database``.

    Uses the current release unless ``number`` is given. Tables are updated one at a time, so
    queries that need a consistent snapshot should use a database pinned to a single release.
    Quarantine outputs aren't intended for analysts and are excluded.
    """
    release = dataset.release(number)
    tables = [
        name
        for name, metadata in sorted(release.outputs.items())
        if metadata.file_format == "parquet" and not name.endswith(QUARANTINE)
        if names is None or name in names
    ]
    release.require(tables)
    register_tables(release, database, tables)


class _StagedRelease:
    """An uncommitted release built on ``base``, by default the highest release below ``number``."""

    def __init__(
        self, dataset: Dataset, number: int | None = None, base: Release | None = None
    ):
        published_numbers = dataset.numbers()
        if number is None:
            number = max(published_numbers, default=0) + 1
        if number < 1:
            raise ValueError("releases are numbered from 1")
        if base is None and (
            previous_numbers := [n for n in published_numbers if n < number]
        ):
            base = dataset.release(max(previous_numbers))
        self._dataset = dataset
        self._spark = dataset.spark
        self._number = number
        self._turn = len(published_numbers)
        self._base = base
        self._carried = base.outputs if base else {}
        self._n_editions = dataset.edition_counts()
        self.written: dict[str, OutputMetadata] = {}

    def write(
        self,
        output: Output,
        partition_by: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Write a new edition of an output, or of the given ``partitions`` only."""
        edition_path = self._write_edition(output, partition_by)
        if not partition_by:
            self._record(output, {"": edition_path})
            return
        folders = files.list_partition_folders(self._spark, edition_path, partition_by)
        if partitions is not None:
            folders = {
                value: path for value, path in folders.items() if value in partitions
            }
        self._record(
            replace(output, rows=output.rows.drop(partition_by)), folders, partition_by
        )
        if partitions is not None and (previous := self._carried.get(output.name)):
            self.written[output.name] = _merge_partitions(
                previous, self.written[output.name], partitions
            )

    def write_routed(
        self, table: Output, build_rejects_output: Callable[[DataFrame], Output]
    ) -> None:
        """Write new editions of a table and of the output built from its rejected rows."""
        rejects_id = uuid.uuid4().hex
        data_df = table.rows.drop(REJECTED_FLAG)
        rejects_dir = files.OwnFolder(
            self._spark, f"{self._next_edition(table.name)}/rows={rejects_id}"
        )
        routed_df = table.rows.selectExpr(
            "*", f"if({REJECTED_FLAG}, '{rejects_id}', 'accepted') AS rows"
        )
        with unsorted_writes(self._spark, n_folders=2):
            edition_path = self._write_edition(
                Output(table.name, routed_df.drop(REJECTED_FLAG)), "rows"
            )

        accepted_path = f"{edition_path}/rows=accepted"
        rejected_df = data_df.limit(0)
        if not files.exists(self._spark, accepted_path):
            data_df.limit(0).write.parquet(accepted_path)
        self._record(Output(table.name, data_df), {"": accepted_path})
        if files.exists(self._spark, rejects_dir.path):
            rejected_df = self._spark.read.schema(data_df.schema).parquet(
                files.escape_glob(rejects_dir.path)
            )
        self.write(build_rejects_output(rejected_df))
        rejects_dir.discard()

    def publish(self, audit: Audit | None = None) -> Release:
        """Commit all staged outputs atomically, unless ``audit`` raises."""
        outputs = {**self._carried, **self.written}
        release = Release(self._spark, self._dataset.folder, self._number, outputs)
        if audit and self._base:
            audit(self._base, release)
        edition_counts = {
            name: self._n_editions.get(name, 0) + 1 for name in self.written
        }
        manifest = {
            "outputs": {
                name: asdict(metadata) for name, metadata in sorted(outputs.items())
            },
            "editions": self._n_editions | edition_counts,
        }
        self._dataset.manifests.append(self._turn, str(self._number), manifest)
        return release

    def _next_edition(self, name: str) -> str:
        number = self._n_editions.get(name, 0) + 1
        return f"{self._dataset.folder}/{name}/{EDITION_PREFIX}{number:06d}"

    def _write_edition(self, output: Output, partition_by: str | None) -> str:
        """Write the output's next edition. Only an interrupted attempt is ever overwritten."""
        edition_path = self._next_edition(output.name)
        start_marker = (
            f"{self._dataset.manifests.folder}/started/{self._relative(edition_path)}"
        )
        if not files.exists(self._spark, start_marker):
            if files.exists(self._spark, edition_path):
                raise FileExistsError(
                    f"{edition_path} wasn't started by a publication of this dataset"
                )
            files.write_text(self._spark, start_marker)
        output.rows.write.save(
            edition_path,
            format=output.file_format,
            mode="overwrite",
            partitionBy=partition_by,
            partitionOverwriteMode="static",
            ignoreNullFields=False,
        )
        return edition_path

    def _record(
        self, output: Output, folders: dict[str, str], partition_by: str | None = None
    ) -> None:
        df = output.rows.toDF("value") if output.file_format == "text" else output.rows
        relative_paths = {
            value: self._relative(path) for value, path in folders.items()
        }
        sizes = {
            value: files.get_folder_size(self._spark, path)
            for value, path in folders.items()
        }
        layout = output.file_format, df.schema.toNullable().toDDL(), partition_by
        self.written[output.name] = OutputMetadata(*layout, relative_paths, sizes)

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self._dataset.folder}/")


def _merge_partitions(
    previous: OutputMetadata, new: OutputMetadata, partitions: Collection[str]
) -> OutputMetadata:
    """Merge output metadata, taking ``partitions`` from ``new`` and the rest from ``previous``."""
    retained = {
        value: path
        for value, path in previous.folders.items()
        if value not in partitions
    }
    if retained and replace(previous, folders=new.folders, sizes=new.sizes) != new:
        raise ValueError(
            "an output's layout can only change when all its partitions are replaced"
        )
    sizes = {value: size for value, size in previous.sizes.items() if value in retained}
    return replace(
        new, folders={**retained, **new.folders}, sizes={**sizes, **new.sizes}
    )


def _union_outputs(outputs: Iterable[Output]) -> list[Output]:
    by_name: dict[str, Output] = {}
    for output in outputs:
        if existing := by_name.get(output.name):
            output = replace(output, rows=existing.rows.unionByName(output.rows))
        by_name[output.name] = output
    return list(by_name.values())
