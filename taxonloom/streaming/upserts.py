"""Streaming upserts that maintain one row per key and incremental totals over those rows.

An update may arrive years late and must still be applied, so no watermark could safely evict state.
State is therefore stored in tables rather than on the executors. Each micro-batch is deduplicated
by key, merged with the stored rows for only those keys and committed under its batch ID.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxonloom import vocabulary as v
from taxonloom.functions.lists import coalesce_zero
from taxonloom.functions.text import fill_empty, utc_date
from taxonloom.operators.groups import latest_per_group
from taxonloom.operators.runs import REPORT_ORDER, cast_run_reports
from taxonloom.operators.samples import classify, has_role
from taxonloom.operators.species import data_status
from taxonloom.sinks.keyed_table import KeyedTable
from taxonloom.sources.sample_lines import filter_accepted_samples, parse_sample_lines
from taxonloom.streaming.control import for_each_batch, start
from taxonloom.workspace import materialize

LATE_AFTER_DAYS = 7

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IncrementalTotals:
    """Maintains sums over the current rows, retracting the contributions of replaced rows.

    ``shares`` maps rows to the table's keys and the ``measures`` they contribute. The first measure
    is a row count, and a key is deleted when it reaches zero. ``finish`` adds derived columns.
    """

    table: KeyedTable
    measures: Sequence[str]
    shares: Transform
    finish: Transform = lambda df: df

    def update(self, old_rows: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        """Retract ``old_rows``, add ``new_rows`` and commit the updated totals."""
        keys = list(self.table.keys)
        columns = [*self.table.keys, *self.measures]
        sum_exprs = [F.sum(name).alias(name) for name in self.measures]
        retractions = self.shares(old_rows).withColumns(
            {name: -F.col(name) for name in self.measures}
        )
        deltas = (
            self.shares(new_rows).select(columns).union(retractions.select(columns))
        )
        deltas = materialize(deltas.groupBy(keys).agg(*sum_exprs))
        old_totals = _read_previous_rows(self.table, deltas, batch_id)
        new_totals = self.finish(
            old_totals.unionByName(deltas).groupBy(keys).agg(*sum_exprs)
        )
        self.table.commit(
            new_totals, delete_where=F.col(self.measures[0]) == 0, version=batch_id
        )


def _read_previous_rows(
    table: KeyedTable, incoming: DataFrame, batch_id: int
) -> DataFrame:
    """Read the rows for the incoming keys as they were before this batch, even on a replay."""
    if batch_id == 0:
        return incoming.limit(0)
    return table.look_up(incoming, before=batch_id).select(incoming.columns)


def _start_upsert_stream(
    stream: DataFrame,
    deduplicate: Transform,
    table: KeyedTable,
    totals: IncrementalTotals | None,
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert into ``table``. ``deduplicate`` must give one row per key, independent of batching."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = materialize(deduplicate(batch))
        old_rows = _read_previous_rows(table, new_rows, batch_id)
        if batch_id > 0:
            old_rows = materialize(old_rows)
            new_rows = deduplicate(old_rows.unionByName(new_rows))
        if totals:
            totals.update(old_rows, new_rows, batch_id)
        table.commit(new_rows, version=batch_id)

    return start(for_each_batch(stream, upsert_batch), folder, interval)


def latest_samples_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by ``start_latest_samples``."""
    return KeyedTable(spark, f"{folder}/latest_samples", ["accession"])


def start_latest_samples(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each sample, tracking ``n_lines`` and ``first_landed_at``."""

    def deduplicate(samples: DataFrame) -> DataFrame:
        return latest_per_group(
            samples,
            ["accession"],
            ["updated_at", "line_id"],
            n_lines=F.sum("n_lines"),
            first_landed_at=F.min("first_landed_at"),
        )

    samples = filter_accepted_samples(parse_sample_lines(lines)).withColumns(
        {"n_lines": F.lit(1), "first_landed_at": F.col("landed_at")}
    )
    table = latest_samples_table(lines.sparkSession, folder)
    return _start_upsert_stream(samples, deduplicate, table, None, folder, interval)


def species_status_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by ``start_species_status``."""
    return KeyedTable(spark, f"{folder}/species_status", ["tax_id"])


def start_species_status(
    lines: DataFrame,
    folder: str,
    checklists: v.Checklists = v.DEFAULT_CHECKLISTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain species status and specimen, run and assembly counts from latest sample versions."""
    spark = lines.sparkSession
    versions = classify(
        filter_accepted_samples(parse_sample_lines(lines)), checklists
    ).select(
        "accession", "updated_at", "line_id", "tax_id", "role", "n_runs", "n_assemblies"
    )
    totals = IncrementalTotals(
        species_status_table(spark, folder),
        measures=["n_specimens", "n_runs", "n_assemblies"],
        shares=lambda df: df.filter(has_role(v.SPECIMEN)).withColumn(
            "n_specimens", F.lit(1)
        ),
        finish=lambda df: df.withColumn("current_status", data_status()),
    )
    return _start_upsert_stream(
        versions,
        lambda df: latest_per_group(df, ["accession"], ["updated_at", "line_id"]),
        KeyedTable(spark, f"{folder}/sample_state", ["accession"]),
        totals,
        folder,
        interval,
    )


def weekly_yield_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by ``start_weekly_yield``."""
    return KeyedTable(spark, f"{folder}/weekly_yield", ["week_start", "platform"])


def start_weekly_yield(
    reports: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain weekly run, base and late-run counts per platform from each run's latest report."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_group(
            df, ["run_accession"], REPORT_ORDER, first_seen=F.min("first_seen")
        )

    def compute_measures(runs: DataFrame) -> DataFrame:
        is_late = F.datediff("first_seen", "first_public") > LATE_AFTER_DAYS
        return runs.filter(F.isnotnull("first_public")).select(
            F.date_sub("first_public", F.weekday("first_public")).alias("week_start"),
            fill_empty("instrument_platform").alias("platform"),
            F.lit(1).alias("n_runs"),
            coalesce_zero("base_count").alias("total_bases"),
            is_late.cast("int").alias("n_late"),
        )

    spark = reports.sparkSession
    columns = [
        "run_accession",
        *REPORT_ORDER,
        "instrument_platform",
        "base_count",
        "first_public",
    ]
    return _start_upsert_stream(
        cast_run_reports(
            reports.select(*columns, utc_date("fetched_at").alias("first_seen"))
        ),
        deduplicate,
        KeyedTable(spark, f"{folder}/run_state", ["run_accession"]),
        IncrementalTotals(
            weekly_yield_table(spark, folder),
            ["n_runs", "total_bases", "n_late"],
            compute_measures,
        ),
        folder,
        interval,
    )
