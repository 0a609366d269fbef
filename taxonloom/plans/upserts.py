"""Upsert incoming batches into stored tables. Every step is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.functions.attributes import first_text
from taxonloom.operators import species, versions
from taxonloom.operators.groups import latest_per_group
from taxonloom.operators.hosts import attach_hosts, build_host_index
from taxonloom.operators.runs import RUN_COLUMNS, latest_runs, cast_run_reports
from taxonloom.operators.samples import classify
from taxonloom.operators.taxonomy import parse_lineages
from taxonloom.schemas import LANDED_TABLES, RUN_KIND
from taxonloom.sinks.dataset import QUARANTINE, Output, publish
from taxonloom.sinks.keyed_table import KeyedTable
from taxonloom.sources.landing import Landing
from taxonloom.sources.pages import parse_report_pages, report_records, unusable_pages
from taxonloom.sources.releases import Release
from taxonloom.sources.sample_lines import (
    filter_accepted_samples,
    parse_sample_lines,
    build_quarantine_rows,
)
from taxonloom.workspace import materialize

SAMPLE_HISTORY = "sample_history"


def open_run_table(landing: Landing, folder: str) -> KeyedTable:
    """Open the runs table, initializing it on first use with each run's latest landed report."""
    table = KeyedTable(landing.spark, f"{folder}/runs", ["run_accession"])
    if table.version() is None:
        table.commit(latest_runs(landing.read("read_runs")).select(*RUN_COLUMNS))
    return table


def open_sample_table(landing: Landing, folder: str) -> KeyedTable:
    """Open the samples table, initializing it on first use with each sample's latest export row."""
    table = KeyedTable(landing.spark, f"{folder}/samples", ["accession"])
    if table.version() is None:
        table.commit(_latest_samples(landing.read("samples")))
    return table


def open_species_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the species table maintained by ``refresh_species``."""
    return KeyedTable(spark, f"{folder}/species", ["tax_id"])


def upsert_run_reports(
    table: KeyedTable, api_pages: DataFrame, folder: str
) -> DataFrame:
    """Upsert the landed run reports into the runs table and return each run's ``action``.

    ``table`` comes from ``open_run_table``. Invalid pages are quarantined in ``folder``.
    """
    parsed_df = materialize(parse_report_pages(api_pages, RUN_KIND))
    publish(folder, Output(f"runs_{QUARANTINE}", unusable_pages(parsed_df)))
    reports_df = cast_run_reports(report_records(parsed_df))
    changes_df = latest_per_group(
        reports_df, table.keys, ["last_updated", "page_id", "position"]
    )
    return _upsert_changes(table, changes_df.select(*RUN_COLUMNS), "last_updated")


def upsert_sample_lines(
    table: KeyedTable, lines_df: DataFrame, folder: str
) -> DataFrame:
    """Upsert incoming lines into the samples table and return each sample's ``action``.

    ``table`` comes from ``open_sample_table``. Rejected lines are quarantined in ``folder``.
    """
    parsed_df = materialize(parse_sample_lines(lines_df))
    publish(folder, Output(f"samples_{QUARANTINE}", build_quarantine_rows(parsed_df)))
    return _upsert_changes(
        table, _latest_samples(filter_accepted_samples(parsed_df)), "updated_at"
    )


def _latest_samples(samples_df: DataFrame) -> DataFrame:
    valid_df = samples_df.select(LANDED_TABLES["samples"].names).dropna(
        subset=["accession", "tax_id"]
    )
    return latest_per_group(valid_df, ["accession"], ["updated_at", "line_id"])


def _upsert_changes(
    table: KeyedTable, changes_df: DataFrame, time_col: str
) -> DataFrame:
    """Commit the non-stale changes, reading only the target table's key and timestamp columns."""
    actions_df = materialize(
        versions.with_merge_action(changes_df, table.read(), table.keys, time_col)
    )
    table.commit(actions_df.filter(F.col("action") != versions.STALE))
    return actions_df.select(*table.keys, "action")


def refresh_species(landing: Landing, folder: str) -> DataFrame:
    """Upsert incoming lines into the samples table, then update the species table to match.

    The summaries are narrow, so all are recomputed and only the differences are written. The result
    matches a full rebuild, even if an earlier run was interrupted or a lookup table has changed.
    Returns the diff produced by ``versions.compare_tables``.
    """
    host_index_df = materialize(build_host_index(landing.read("sample_archive")))
    lineages_df = materialize(
        parse_lineages(landing.read("taxon_xml")).drop("ancestors")
    )
    sample_table = open_sample_table(landing, folder)
    species_table = open_species_table(landing.spark, folder)

    def build_summaries() -> DataFrame:
        sample_hosts_df = attach_hosts(classify(sample_table.read()), host_index_df)
        summaries_df = species.summarize_species(
            sample_hosts_df, landing.read("name_lookups")
        )
        n_members = sum(F.col(f"n_{role}s") for role in v.MEMBER_ROLES).alias(
            "n_members"
        )
        with_lineage_df = species.with_lineage(summaries_df, lineages_df).filter(
            species.has_lineage()
        )
        return with_lineage_df.select(
            "tax_id", "organism", "current_status", n_members, "n_runs"
        )

    if species_table.version() is None:
        species_table.commit(build_summaries())
    upsert_sample_lines(sample_table, landing.read("sample_lines"), folder)

    diff_df = materialize(
        versions.compare_tables(
            species_table.read(), build_summaries(), species_table.keys
        )
    )
    change_type = F.col("change")
    changes_df = diff_df.filter(change_type != versions.SAME).select(
        *species_table.keys, "new.*", change_type
    )
    species_table.commit(changes_df, delete_where=change_type == versions.REMOVED)
    return diff_df


def write_sample_history(
    exported_df: DataFrame, lines_df: DataFrame, folder: str
) -> Release:
    """Overwrite ``sample_history`` with the validity periods of each sample's tracked attributes.

    If two versions share a timestamp, an incoming line takes precedence over an exported row.
    """

    def select_tracked_attributes(samples_df: DataFrame, precedence: int) -> DataFrame:
        return samples_df.dropna(subset=["accession", "tax_id", "updated_at"]).select(
            "accession",
            "updated_at",
            F.struct(F.lit(precedence), "line_id").alias("precedence"),
            "tax_id",
            first_text(v.ORGANISM).alias("organism"),
            first_text(v.CHECKLIST).alias("checklist"),
            first_text(v.SEX).alias("sex"),
        )

    incoming_df = filter_accepted_samples(parse_sample_lines(lines_df))
    versions_df = select_tracked_attributes(exported_df, 0).union(
        select_tracked_attributes(incoming_df, 1)
    )
    deduplicated_df = latest_per_group(
        versions_df, ["accession", "updated_at"], ["precedence"]
    )
    periods_df = versions.build_validity_periods(
        deduplicated_df.drop("precedence"), ["accession"], "updated_at"
    )
    return publish(folder, Output(SAMPLE_HISTORY, periods_df))
