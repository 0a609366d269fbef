"""Test input for checking that a job writes rows incrementally instead of buffering them all."""

import time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rows_awaiting_output(
    spark: SparkSession, output_dir: Path, n_rows: int
) -> DataFrame:
    """Return a single-partition DataFrame with ``id`` and ``accession`` columns.

    Evaluating the last row waits for a part file in ``output_dir`` and times out if none appears.
    """

    def generate_accession(row_id: int) -> str:
        deadline = time.monotonic() + 15
        while row_id == n_rows - 1 and not any(output_dir.rglob("part-*")):
            if time.monotonic() > deadline:
                raise TimeoutError("nothing was written before the last row was read")
            time.sleep(0.05)
        return f"A{row_id:020}"

    ids_df = spark.range(n_rows, numPartitions=1)
    return ids_df.withColumn(
        "accession", F.udf(generate_accession, useArrow=False)("id")
    )
