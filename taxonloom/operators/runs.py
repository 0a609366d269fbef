"""Deduplicate and cast sequencing run reports, and aggregate runs by sample and taxon."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import join_group_aggregates
from taxonloom.functions.lists import n_entries, coalesce_empty, coalesce_zero
from taxonloom.functions.text import iso_date, whole_number
from taxonloom.operators.groups import (
    first_n_per_group,
    latest_per_group,
    collect_ordered_lists,
)
from taxonloom.schemas import RUN_FIELDS, STRING
from taxonloom.sources.parsing import with_xml_element
from taxonloom.vocabulary import NOT_SPECIFIED
from taxonloom.workspace import materialize

MAX_RUNS_PER_SAMPLE = 1000
PROTOCOL = "library_construction_protocol"
RUN_COLUMNS = ("study_id", *RUN_FIELDS)
REPORT_ORDER = ("fetched_at", "row_id")

_PROTOCOL_PATH = "EXPERIMENT/DESIGN/LIBRARY_DESCRIPTOR/LIBRARY_CONSTRUCTION_PROTOCOL"
_CONVERSIONS = {
    "tax_id": whole_number,
    "read_count": whole_number,
    "base_count": whole_number,
    "first_public": iso_date,
    "last_updated": iso_date,
}


def cast_run_reports(reports: DataFrame) -> DataFrame:
    """Drop reports without a run accession and cast the taxon id, count and date columns."""
    columns_to_cast = [name for name in _CONVERSIONS if name in reports.columns]
    cast_exprs = {name: _CONVERSIONS[name](name) for name in columns_to_cast}
    return reports.filter(F.col("run_accession") != "").withColumns(cast_exprs)


def latest_runs(reports: DataFrame, fields: Sequence[str] = RUN_COLUMNS) -> DataFrame:
    """Return the last fetched report per run, with typed ``fields``, row_id and n_reports.

    Only the requested fields are read and shuffled.
    """
    columns = list(dict.fromkeys(["run_accession", *REPORT_ORDER, *fields]))
    latest_reports = latest_per_group(
        reports.select(columns), ["run_accession"], REPORT_ORDER, n_reports=F.count("*")
    )
    return cast_run_reports(latest_reports)


def with_protocols(runs: DataFrame, record_xml: DataFrame) -> DataFrame:
    """Set each run's library construction protocol from the XML of its experiment.

    ``protocol_outcome`` is 'found', 'empty' (the protocol is null), 'absent' or 'unreadable'.
    """
    text = F.col("element")
    outcome = (
        F.when(text == "", "empty")
        .when(text.isNotNull(), "found")
        .when(F.col("is_readable"), "absent")
        .otherwise("unreadable")
    )
    experiments = with_xml_element(record_xml, _PROTOCOL_PATH, STRING).select(
        F.col("accession").alias("experiment_accession"), "is_readable", "element"
    )
    protocol = F.when(text.isNull(), NOT_SPECIFIED).when(text != "", text)
    return (
        runs.join(experiments, "experiment_accession", "left")
        .withColumns({PROTOCOL: protocol, "protocol_outcome": outcome})
        .drop("is_readable", "element")
    )


def first_runs(runs: DataFrame, limit: int = MAX_RUNS_PER_SAMPLE) -> DataFrame:
    """Return the first ``limit`` runs of each sample, ordered by run accession."""
    runs_with_sample = runs.filter(F.isnotnull("sample_accession"))
    return first_n_per_group(
        runs_with_sample, ["sample_accession"], ["run_accession"], limit
    ).drop("place")


def with_sample_runs(
    samples: DataFrame,
    runs: DataFrame,
    run_entry: Column,
    limit: int = MAX_RUNS_PER_SAMPLE,
) -> DataFrame:
    """Add each sample's total run count (``n_found``) and its first ``limit`` runs (``runs``).

    ``run_entry`` is the array element collected for each run and must sort by run accession.
    ``base_count`` is summed over the collected runs only.
    """
    sample_key = F.col("sample_accession").alias("accession")
    run_counts = runs.groupBy(sample_key).agg(F.count("*").alias("n_found"))
    run_lists = (
        first_runs(runs, limit)
        .groupBy(sample_key)
        .agg(
            F.sort_array(F.collect_list(run_entry)).alias("runs"),
            F.sum("base_count").alias("base_count"),
        )
    )
    valid_samples = samples.filter(F.isnotnull("accession"))
    run_aggregates = run_counts.join(run_lists, "accession", "left")
    return join_group_aggregates(
        valid_samples, run_aggregates, ["accession"], "left"
    ).withColumns({"n_found": coalesce_zero("n_found"), "runs": coalesce_empty("runs")})


def collect_taxon_runs(
    samples: DataFrame,
    runs: DataFrame,
    run_entry: Column,
    limit: int = MAX_RUNS_PER_SAMPLE,
) -> DataFrame:
    """Merge the per-sample run lists (see ``with_sample_runs``) into one sorted list per taxon.

    Duplicate sample rows are counted before the join, and their runs are replicated only after
    aggregation.
    """
    sample_counts = (
        samples.dropna(subset=["accession", "tax_id"])
        .groupBy("tax_id", F.col("accession").alias("sample_accession"))
        .agg(F.count("*").alias("n_rows"))
    )
    limited_runs = first_runs(runs, limit).select(
        "sample_accession",
        F.col("run_accession").alias("turn"),
        run_entry.alias("entry"),
    )
    entries = materialize(sample_counts.join(limited_runs, "sample_accession"))
    fragments = entries.select(
        "tax_id", "turn", F.array(F.struct("entry", "n_rows")).alias("runs")
    )
    taxon_runs = collect_ordered_lists(fragments, ["tax_id"]).withColumn(
        "runs",
        F.expr(
            "flatten(transform(runs, run -> array_repeat(run.entry, int(run.n_rows))))"
        ),
    )
    return (
        sample_counts.groupBy("tax_id")
        .agg(F.sum("n_rows").alias("n_samples"))
        .join(taxon_runs, "tax_id", "left")
        .select(
            "tax_id",
            "n_samples",
            n_entries("runs").cast("bigint").alias("n_runs"),
            coalesce_empty("runs").alias("runs"),
        )
    )
