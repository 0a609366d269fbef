"""Ingest only the subset of the sample archive needed to resolve sample hosts."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from taxonloom import vocabulary as v
from taxonloom.functions.attributes import first_text
from taxonloom.operators.samples import assign_roles, has_role
from taxonloom.plans.lookup_table import fetch_missing_responses, open_response_table
from taxonloom.schemas import LANDED_TABLES, LISTED_SAMPLE, optional, record
from taxonloom.sinks.bucketed_table import BucketedTable
from taxonloom.sinks.dataset import Output, publish
from taxonloom.sources.callers import RequestPolicy
from taxonloom.sources.landing import HTTP_OK
from taxonloom.sources.lookup_services import LookupService
from taxonloom.sources.parsing import with_json
from taxonloom.sources.sample_lines import sample_columns
from taxonloom.workspace import scratch_path

ARCHIVE = "sample_archive"
ARCHIVE_COLUMNS = LANDED_TABLES[ARCHIVE].names

_VISIT_SCHEMA = record(
    "accession", optional("leads_on", BooleanType()), optional("depth", IntegerType())
)


def fetch_host_chains(
    samples_df: DataFrame,
    service: LookupService,
    folder: str,
    checklists: v.Checklists = v.DEFAULT_CHECKLISTS,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Publish the samples fetched by ``follow_links`` as ``sample_archive`` and return them.

    Each row includes the minimum ``depth`` at which the sample was reached.
    """
    classified_df = assign_roles(samples_df, checklists)
    responses_df = follow_links(
        classified_df, service, f"{folder}/answers/sample", checklists, policy
    )
    archive_df = with_archive_columns(responses_df).select(*ARCHIVE_COLUMNS, "depth")
    return publish(folder, Output(ARCHIVE, archive_df)).read(ARCHIVE)


def follow_links(
    classified_df: DataFrame,
    service: LookupService,
    path: str,
    checklists: v.Checklists,
    policy: RequestPolicy,
) -> DataFrame:
    """Fetch the samples referenced by symbionts, and each metagenome's ancestors up to its host.

    Returns the responses, each with its minimum ``depth``. The traversal is breadth-first and
    requests each accession once. An interrupted run resumes from the responses cached at ``path``.
    Each iteration reads only the relevant buckets of the response and visited tables, so the cost
    of the few deep chains is limited to their own rows.
    """
    spark = classified_df.sparkSession
    visited_table = BucketedTable(spark, scratch_path(spark, "visits"), _VISIT_SCHEMA)
    response_table = open_response_table(
        spark, path, _VISIT_SCHEMA["accession"], policy
    )
    frontier_df = classified_df.filter(has_role(v.SYMBIONT, v.METAGENOME)).select(
        F.col("link").alias("accession"), has_role(v.METAGENOME).alias("leads_on")
    )
    for depth in count(1):
        buckets = visited_table.append(
            frontier_df.dropna().distinct().withColumn("depth", F.lit(depth))
        )
        if not buckets:
            break
        visited_df = visited_table.read(buckets)
        is_current_depth = F.col("depth") == depth
        fetch_missing_responses(
            response_table,
            visited_df.filter(is_current_depth)[["accession"]],
            service,
            policy,
            buckets,
        )
        unexpanded_df = _min_depths(visited_df.filter("leads_on")).filter(
            is_current_depth
        )
        frontier_df = (
            with_archive_columns(
                response_table.read(buckets).join(unexpanded_df, "accession")
            )
            .filter(~first_text(v.CHECKLIST).isin(*checklists.host))
            .select(
                first_text(v.DERIVED_FROM).alias("accession"),
                F.lit(True).alias("leads_on"),
            )
        )
    return response_table.read().join(_min_depths(visited_table.read()), "accession")


def with_archive_columns(responses_df: DataFrame) -> DataFrame:
    """Parse the sample service's responses and add the ``sample_archive`` columns."""
    masked_df = responses_df.withColumn(
        "body", F.when(F.col("status") == HTTP_OK, F.col("body"))
    )
    columns = sample_columns(F.col("sample")) | {
        "accession": F.col("accession"),
        "http_status": F.col("status"),
        "released_at": F.col("sample.release").try_cast("timestamp"),
    }
    schema = record(*LISTED_SAMPLE, "release")
    return with_json(masked_df, "sample", "body", schema).withColumns(columns)


def _min_depths(visited_df: DataFrame) -> DataFrame:
    return visited_df.groupBy("accession").agg(F.min("depth").alias("depth"))
