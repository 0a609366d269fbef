"""Reshard documents to a new shard count or new capacities with minimal data movement.

A shard is a list of Parquet files, and a document's *slot* is its row position in the shard. A
minimum-cost flow determines how many bytes move between shards. Each source shard retains its
leading documents, and its tail is split into one block per transfer. Only the tail files are
rewritten, by the tasks that read them, so no text is shuffled. All other files are reused as is.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxonloom.files import CommitLog, escape_glob
from taxonloom.llm.transfers import Transfer, plan_transfers
from taxonloom.operators.groups import range_partition_groups, with_preceding_sum
from taxonloom.workspace import materialize

ROW_BYTES = 8

_BIN_BYTES = 2**20
_MAX_BROADCAST_BYTES = 256 * 2**20


def document_size_bytes(text: Column | str = "text") -> Column:
    """Return a document's size: the UTF-8 length of its text (0 if null) plus ``ROW_BYTES``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


class ShardFile(NamedTuple):
    """A file holding the rows of a ``shard`` in the slot range ``[first_slot, stop_slot)``."""

    uri: str
    shard: int
    first_slot: int
    stop_slot: int


class _Boundary(NamedTuple):
    """The boundary before the document at ``slot``, ``offset`` bytes into the shard."""

    slot: int
    offset: int


class _Block(NamedTuple):
    source: int
    target: int
    start: _Boundary
    stop: _Boundary


@dataclass(frozen=True)
class ShardSet:
    """Zero-indexed shards, with their ``sizes`` and the ``transfers`` that produced them.

    Rows are identified by position only, so ids may be null or duplicated, and duplicate texts can
    span multiple shards. All columns are preserved, whatever their names. Files are never modified
    or deleted, so earlier shard sets stay readable; a set depends on any earlier files it lists.
    """

    spark: SparkSession
    schema: StructType
    sizes: Sequence[int]
    files: Sequence[ShardFile]
    transfers: Sequence[Transfer] = ()

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "ShardSet":
        """Create one shard per non-empty file of an unpartitioned Parquet table, in name order."""
        table = spark.read.parquet(path)
        uri = table.metadataColumn("_metadata")["file_path"]
        size = F.sum(document_size_bytes())
        stats = sorted(table.groupBy(uri).agg(F.count("*"), size).collect())
        if (
            stats
            and spark.read.parquet(_uri_to_glob(stats[0][0])).columns != table.columns
        ):
            raise ValueError(f"the files of {path} lack some of its columns")
        files = [
            ShardFile(uri, shard, 0, n_rows)
            for shard, (uri, n_rows, _) in enumerate(stats)
        ]
        return cls(spark, table.schema, [size for *_, size in stats], files)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ShardSet":
        """Load the latest shard set that ``reshard`` committed to ``folder``."""
        layout_log = _get_layout_log(spark, folder)
        if not layout_log.labels():
            raise FileNotFoundError(f"no shards have been written to {folder}")
        schema, sizes, files, transfers = layout_log.entry(len(layout_log.labels()) - 1)
        files = [*map(ShardFile._make, files)]
        transfers = [*map(Transfer._make, transfers)]
        return cls(spark, StructType.fromJson(schema), sizes, files, transfers)

    def read(self) -> DataFrame:
        """Read rows as ``document`` structs with ``shard`` and a contiguous zero-based ``slot``."""
        return self._read(self.files)

    def read_shard(
        self, shard: int, start: int = 0, stop: int | None = None
    ) -> DataFrame:
        """Like ``read``, but for slots ``[start, stop)`` of one shard, by default to its end.

        Files outside the range are pruned, so a consumer can cheaply resume where it left off.
        Slots past the end of the shard return no rows.
        """
        if not 0 <= shard < len(self.sizes):
            raise IndexError(f"there is no shard {shard} among {len(self.sizes)}")
        files = [
            file
            for file in self.files
            if file.shard == shard and file.stop_slot > start
        ]
        if stop is None:
            stop = max((file.stop_slot for file in files), default=start)
        df = self._read([file for file in files if file.first_slot < stop])
        return df.filter(F.col("slot").between(start, stop - 1))

    def even_capacities(self, n_shards: int) -> list[int]:
        """Return capacities that split the total bytes evenly across ``n_shards``."""
        base_capacity, remainder = divmod(sum(self.sizes), n_shards)
        return [base_capacity + (shard < remainder) for shard in range(n_shards)]

    def reshard(
        self,
        capacities: Sequence[int],
        folder: str,
        sites: Mapping[int, str] | None = None,
    ) -> "ShardSet":
        """Build one shard per capacity using ``plan_transfers`` and commit the set to ``folder``.

        Documents are never split, so blocks end at the nearest document boundary (the earlier on a
        tie). With a single site, a shard deviates from its planned size by at most one document.
        Unaffected files keep their slots, and empty input yields empty shards. The new set is only
        committed after all its files are written, so an interrupted run is safe to retry.
        """
        layout_log = _get_layout_log(self.spark, folder)
        version = len(layout_log.labels())
        blocks = self._blocks(capacities, sites)
        cutoffs = {b.source: b.stop.slot for b in blocks if b.source == b.target}
        affected_files = {
            f for f in self.files if f.stop_slot > cutoffs.get(f.shard, math.inf)
        }
        files = [file for file in self.files if file not in affected_files]

        n_slots = defaultdict(int, {file.shard: file.stop_slot for file in files})
        for uri, shard, n_rows in self._rewrite(sorted(affected_files), blocks, folder):
            files.append(ShardFile(uri, shard, n_slots[shard], n_slots[shard] + n_rows))
            n_slots[shard] += n_rows
        sizes = defaultdict(int, enumerate(self.sizes))
        transfers = []
        for source, target, start, stop in blocks:
            if source != target and stop.offset > start.offset:
                transfers.append(Transfer(source, target, stop.offset - start.offset))
                sizes[source] -= transfers[-1].n_bytes
                sizes[target] += transfers[-1].n_bytes

        layout = ([sizes[shard] for shard in range(len(capacities))], files, transfers)
        layout_log.append(
            version, str(len(capacities)), (self.schema.jsonValue(), *layout)
        )
        return ShardSet(self.spark, self.schema, *layout)

    def _blocks(
        self, capacities: Sequence[int], sites: Mapping[int, str] | None
    ) -> list[_Block]:
        """Split each source shard into a retained prefix and one block per transfer.

        Prefixes are first rounded to document boundaries, each offsetting earlier rounding error,
        and the flow is then solved again. This stops errors from accumulating in the target shards.
        """
        transfers = plan_transfers(self.sizes, capacities, sites)
        if not transfers:
            return []
        retained_bytes = {source: self.sizes[source] for source, *_ in transfers}
        for source, _, n_bytes in transfers:
            retained_bytes[source] -= n_bytes
        offsets = self._offsets(
            [file for file in self.files if file.shard in retained_bytes]
        )

        bounds = _find_adjacent_boundaries(offsets, retained_bytes.items())
        ends = {}
        surplus = 0
        for shard, prefix_size in retained_bytes.items():
            ends[shard] = _find_nearest_boundary(
                bounds[shard, prefix_size], prefix_size - surplus
            )
            surplus += ends[shard].offset - prefix_size
        capacities = [
            ends[i].offset if i in ends else size for i, size in enumerate(capacities)
        ]
        capacities[transfers[-1].target] += max(0, -surplus)

        planned_offsets = {shard: end.offset for shard, end in ends.items()}
        split_targets = {}
        for source, target, n_bytes in plan_transfers(self.sizes, capacities, sites):
            planned_offsets[source] += n_bytes
            split_targets[source, planned_offsets[source]] = target
        bounds = _find_adjacent_boundaries(offsets, split_targets)
        blocks = [
            _Block(shard, shard, _Boundary(0, 0), end) for shard, end in ends.items()
        ]
        for (source, split), target in split_targets.items():
            start, ends[source] = ends[source], _find_nearest_boundary(
                bounds[source, split], split
            )
            blocks.append(_Block(source, target, start, ends[source]))
        return blocks

    def _offsets(self, files: Sequence[ShardFile]) -> DataFrame:
        """Return each document's ``shard``, ``slot``, ``size`` and byte ``offset`` in the shard."""
        size = document_size_bytes("document.text").alias("size")
        sizes = materialize(self._read(files).select("shard", "slot", size))
        ranged = range_partition_groups(sizes, ["shard"], ["slot"])
        return materialize(
            with_preceding_sum(ranged, ["shard"], ["slot"], F.col("size"), "offset")
        )

    def _rewrite(
        self, files: Sequence[ShardFile], blocks: Sequence[_Block], folder: str
    ) -> list[tuple[str, int, int]]:
        """Rewrite ``files`` into target shards; return each new file's URI, shard and row count."""
        if not files:
            return []
        # Use the average block length as the range join's bin size, so rows have few candidates.
        bin_size = math.ceil(
            sum(stop.slot - start.slot for *_, start, stop in blocks) / len(blocks)
        )
        routes = [
            (source, bin_index, start.slot, stop.slot - 1, target)
            for source, target, start, stop in blocks
            for bin_index in range(start.slot // bin_size, stop.slot // bin_size + 1)
        ]
        shard_col = f"shard_{uuid.uuid4().hex[:8]}"
        path = f"{folder}/blocks-{uuid.uuid4().hex}"
        (
            self._read(files)
            .withColumn("bin", F.expr(f"slot DIV {bin_size}"))
            .join(
                _create_lookup_df(self.spark, routes, "shard bin first last target"),
                ["shard", "bin"],
            )
            .filter(F.col("slot").between(F.col("first"), F.col("last")))
            .sortWithinPartitions("target", "shard", "slot")
            .select(F.col("target").alias(shard_col), "document.*")
            .write.parquet(path, partitionBy=shard_col)
        )
        written = self.spark.read.schema(f"{shard_col} INT, text STRING").parquet(
            escape_glob(path)
        )
        return sorted(
            written.groupBy("_metadata.file_path", shard_col).count().collect()
        )

    def _read(self, files: Sequence[ShardFile]) -> DataFrame:
        document = F.struct("*").alias("document")
        if not files:
            empty_df = self.spark.createDataFrame([], self.schema)
            return empty_df.select(F.expr("0 AS shard"), F.expr("0L AS slot"), document)
        df = self.spark.read.schema(self.schema).parquet(
            *(_uri_to_glob(f.uri) for f in files)
        )
        metadata = df.metadataColumn("_metadata")
        return (
            df.select(metadata["file_path"], metadata["row_index"], document)
            .toDF("uri", "row", "document")
            .join(
                _create_lookup_df(self.spark, files, " ".join(ShardFile._fields)), "uri"
            )
            .selectExpr("int(shard)", "first_slot + row AS slot", "document")
        )


def _find_adjacent_boundaries(
    offsets: DataFrame, split_points: Iterable[tuple[int, int]]
) -> dict[tuple[int, int], list[_Boundary]]:
    """Map each (shard, byte offset) to the boundaries of a document containing or adjoining it."""
    binned = [(shard, point, point // _BIN_BYTES) for shard, point in split_points]
    if not binned:
        return {}
    bins = F.expr(
        f"sequence(offset DIV {_BIN_BYTES}, (offset + size) DIV {_BIN_BYTES})"
    )
    matches = (
        offsets.withColumn("bin", F.explode(bins))
        .join(
            _create_lookup_df(offsets.sparkSession, binned, "shard point bin"),
            ["shard", "bin"],
        )
        .filter("point BETWEEN offset AND offset + size")
        .select("shard", "point", "slot", "offset", "size")
    )
    return {
        (shard, point): [_Boundary(slot, offset), _Boundary(slot + 1, offset + size)]
        for shard, point, slot, offset, size in matches.collect()
    }


def _find_nearest_boundary(boundaries: Sequence[_Boundary], offset: int) -> _Boundary:
    return min(boundaries, key=lambda boundary: abs(boundary.offset - offset))


def _create_lookup_df(
    spark: SparkSession, rows: Sequence[tuple], column_names: str
) -> DataFrame:
    """Create a lookup DataFrame of shard or file metadata, broadcast if it is small enough."""
    arrow_table = pa.table(list(map(list, zip(*rows))), column_names.split())
    df = spark.createDataFrame(arrow_table)
    return F.broadcast(df) if arrow_table.nbytes <= _MAX_BROADCAST_BYTES else df


def _get_layout_log(spark: SparkSession, folder: str) -> CommitLog:
    return CommitLog(spark, f"{folder}/_layouts")


def _uri_to_glob(uri: str) -> str:
    return escape_glob(unquote(uri))
