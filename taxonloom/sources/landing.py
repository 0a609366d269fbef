"""The landing zone: a folder with one Parquet table for each upstream feed."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom.schemas import LANDED_TABLES, RECORD_KINDS
from taxonloom.sources.releases import Dataset

HTTP_OK = 200
MAX_BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Landing:
    """Reads ``<folder>/<table>.parquet``, a file or a folder of files, with its declared schema.

    Tables that a job has published to the folder take precedence and are all read from one release.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return self._published.get(table, f"{self.folder}/{table}.parquet")

    @cached_property
    def _published(self) -> dict[str, str]:
        dataset = Dataset(self.spark, self.folder)
        if not dataset.numbers():
            return {}
        release = dataset.release()
        return {
            table: release.path(table)
            for table in LANDED_TABLES
            if table in release.outputs
        }

    def read(self, table: str) -> DataFrame:
        """Read one of the tables in ``schemas.LANDED_TABLES``."""
        return self.spark.read.schema(LANDED_TABLES[table]).parquet(self.path(table))

    def reports(self) -> dict[str, DataFrame]:
        """Return the run, assembly and analysis tables, keyed by record kind name."""
        return {kind.name: self.read(kind.table) for kind in RECORD_KINDS}

    def stream(
        self, table: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        # The streaming file source accepts a single file only if its path is a glob.
        return (
            self.spark.readStream.schema(LANDED_TABLES[table])
            .option("maxBytesPerTrigger", max_bytes_per_batch)
            .parquet(self.path(f"{{{table}}}"))
        )


def filter_readable_samples(archive_df: DataFrame) -> DataFrame:
    """Return the archive rows for which the sample service responded with HTTP 200."""
    return archive_df.filter(F.col("http_status") == HTTP_OK)
