"""An append-only, hash-bucketed Parquet table that supports key lookups without a full scan."""

from dataclasses import dataclass
from functools import cached_property
from posixpath import basename

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from taxonloom.files import CommitLog, OwnFolder, escape_glob
from taxonloom.schemas import optional, record

N_BUCKETS = 2**15

# A set of buckets, encoded as an integer bitmap.
Buckets = int
ALL_BUCKETS: Buckets = 2**N_BUCKETS - 1
NO_BUCKETS: Buckets = 0

# Above this many buckets, nearly every Parquet page matches and a filter would prune nothing.
_MAX_FILTERED_BUCKETS = 256
# A batch either appends to the previous batches or replaces them.
_ADDITION, _BASE = "batch", "base"


@dataclass(frozen=True)
class BucketedTable:
    """A table stored as batches, each sorted by the hash bucket of the first column.

    A commit log records each batch with its bucket bitmap. Reads open only the batches containing a
    requested bucket, and Parquet prunes the pages of other buckets. Assumes a single writer.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    @property
    def n_batches(self) -> int:
        """The number of committed batches."""
        return len(self._batches)

    def append(self, rows: DataFrame) -> Buckets:
        """Commit ``rows`` as one batch and return its buckets. Empty input commits nothing."""
        return self._commit(rows, _ADDITION)

    def replace(self, rows: DataFrame) -> None:
        """Replace all previous batches with ``rows``, retaining their files for active readers."""
        previous_batches = list(self._batches)
        self._commit(rows, _BASE)
        self._batches.update(dict.fromkeys(previous_batches, NO_BUCKETS))

    def read(self, buckets: Buckets = ALL_BUCKETS) -> DataFrame:
        """Read the current snapshot of ``buckets``. Rows from other buckets may be included."""
        names = [
            name
            for name, batch_buckets in self._batches.items()
            if batch_buckets & buckets
        ]
        if not names:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(
            record(*self.schema, optional("_bucket", IntegerType()))
        )
        df = reader.parquet(*(escape_glob(f"{self.folder}/{name}") for name in names))
        if buckets.bit_count() <= _MAX_FILTERED_BUCKETS:
            # Use OR because Parquet prunes pages for a long IN list only by its min and max values.
            bucket_ids = (
                i for i, bit in enumerate(reversed(f"{buckets:b}")) if bit == "1"
            )
            df = df.filter(" OR ".join(f"_bucket = {i}" for i in bucket_ids))
        return df.drop("_bucket")

    def _commit(self, rows: DataFrame, batch_type: str) -> Buckets:
        bucket = F.pmod(F.xxhash64(rows[0]), F.lit(N_BUCKETS))
        batch = OwnFolder.below(self.spark, self.folder, batch_type)
        observation = Observation()
        (
            rows.withColumn("_bucket", bucket.cast("int"))
            .sortWithinPartitions("_bucket")
            .observe(
                observation, F.hex(F.bitmap_construct_agg("_bucket")).alias("bitmap")
            )
            .write.parquet(batch.path)
        )
        buckets = int.from_bytes(bytes.fromhex(observation.get["bitmap"]), "little")
        if buckets or batch_type == _BASE:
            self._journal.append(self.n_batches, basename(batch.path), hex(buckets))
            self._batches[basename(batch.path)] = buckets
        else:
            batch.discard()
        return buckets

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/_batches")

    @cached_property
    def _batches(self) -> dict[str, Buckets]:
        names = self._journal.labels()
        base_index = max(
            (i for i, name in enumerate(names) if name.startswith(_BASE)), default=0
        )
        return {
            name: int(self._journal.entry(i), 16) if i >= base_index else NO_BUCKETS
            for i, name in enumerate(names)
        }
