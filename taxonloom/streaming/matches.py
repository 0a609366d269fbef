"""Join sample lines to the run reports that arrive within a time window of them.

Spark's stream-stream join needs a watermark to bound its state, and drops late rows. This module
instead persists both inputs, partitioned by period. Each micro-batch is joined with stored rows
from the same and adjacent periods, so matches are found regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxonloom.files import list_partition_folders
from taxonloom.operators.pairs import salted_join
from taxonloom.sources.sample_lines import filter_accepted_samples, parse_sample_lines
from taxonloom.streaming.control import for_each_batch, start
from taxonloom.workspace import materialize

MATCH_WINDOW_HOURS = 720

_LINE_COLUMNS = ["line_id", "accession", "landed_at"]
_REPORT_COLUMNS = ["row_id", "run_accession", "fetched_at"]
_MICROS_PER_HOUR = 3_600_000_000


def join_within_window(
    lines: DataFrame, reports: DataFrame, window_hours: int
) -> DataFrame:
    """Join lines and reports on ``accession`` where they arrived at most ``window_hours`` apart.

    The period is part of the join key, so rows of a hot key are only compared with nearby periods.
    """
    window_micros = window_hours * _MICROS_PER_HOUR
    landed_micros = F.unix_micros("landed_at")
    fetched_micros = F.unix_micros("fetched_at")
    period = F.floor(landed_micros / window_micros)
    lines = lines.select(
        *_LINE_COLUMNS, F.explode(F.sequence(period - 1, period + 1)).alias("period")
    )
    reports = reports.select(
        "accession",
        *_REPORT_COLUMNS,
        F.floor(fetched_micros / window_micros).alias("period"),
    )
    return (
        salted_join(lines, reports, ["accession", "period"], "row_id")
        .filter(F.abs(landed_micros - fetched_micros) <= window_micros)
        .select(*_LINE_COLUMNS, *_REPORT_COLUMNS)
    )


def start_matching(
    lines: DataFrame,
    reports: DataFrame,
    folder: str,
    window_hours: int = MATCH_WINDOW_HOURS,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each match to ``matches`` in the first micro-batch where both sides have arrived."""
    samples = filter_accepted_samples(parse_sample_lines(lines)).select(_LINE_COLUMNS)
    keyed_reports = reports.select(
        F.col("sample_accession").alias("accession"), *_REPORT_COLUMNS
    )
    arrivals = samples.unionByName(
        keyed_reports.dropna(subset="accession"), allowMissingColumns=True
    )

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.withColumn("batch", F.lit(batch_id)))
        matches = join_within_window(
            _filter_lines(incoming), _filter_reports(incoming), window_hours
        )
        if batch_id > 0:
            previous = _read_adjacent_periods(incoming, folder).filter(
                F.col("batch") < batch_id
            )
            matches = matches.union(
                join_within_window(
                    _filter_lines(incoming), _filter_reports(previous), window_hours
                )
            )
            matches = matches.union(
                join_within_window(
                    _filter_lines(previous), _filter_reports(incoming), window_hours
                )
            )
        # Writes are idempotent: a replayed batch overwrites the same partitions.
        writer = incoming.hint("rebalance", "period").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{folder}/arrivals", mode="overwrite", partitionBy=["period", "batch"]
        )
        matches.write.parquet(f"{folder}/matches/batch={batch_id}", mode="overwrite")

    arrival_micros = F.unix_micros(F.coalesce("landed_at", "fetched_at"))
    with_period = arrivals.withColumn(
        "period", F.floor(arrival_micros / (window_hours * _MICROS_PER_HOUR))
    )
    return start(for_each_batch(with_period, match_batch), folder, interval)


def read_deliveries_with_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all matches so far, plus one row with null report columns per unmatched line."""
    matches = spark.read.parquet(f"{folder}/matches").drop("batch")
    lines = _filter_lines(
        spark.read.schema(matches.schema).parquet(f"{folder}/arrivals")
    ).select(_LINE_COLUMNS)
    unmatched = lines.join(matches.select("line_id").distinct(), "line_id", "anti")
    return matches.unionByName(unmatched, allowMissingColumns=True)


def _filter_lines(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(F.isnotnull("line_id"))


def _filter_reports(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(F.isnotnull("row_id"))


def _read_adjacent_periods(arrivals: DataFrame, folder: str) -> DataFrame:
    """Read stored arrivals for the same and adjacent periods without scanning other partitions."""
    spark = arrivals.sparkSession
    base_path = f"{folder}/arrivals"
    (periods,) = arrivals.agg(F.collect_set("period")).first()
    target_periods = {
        str(period + offset) for period in periods for offset in (-1, 0, 1)
    }
    paths = [
        path
        for key, path in list_partition_folders(spark, base_path, "period").items()
        if key in target_periods
    ]
    reader = spark.read.schema(arrivals.schema).option("basePath", base_path)
    return reader.parquet(*paths) if paths else arrivals.limit(0)
