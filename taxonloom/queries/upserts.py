"""Queries that create a table, upsert a batch into it and report the merge results."""

from pyspark.sql import DataFrame, SparkSession

from taxonloom import vocabulary as v
from taxonloom.functions.attributes import first_text
from taxonloom.functions.lists import n_entries
from taxonloom.operators.versions import UNTOUCHED
from taxonloom.plans import upserts
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.harvest import REPORTED_RECORDS_SQL
from taxonloom.queries.runs import LATEST_RUNS_SQL
from taxonloom.queries.species import SPECIES_OVERVIEW_SQL
from taxonloom.sinks.keyed_table import KeyedTable
from taxonloom.sources.landing import Landing
from taxonloom.workspace import scratch_path


def _with_actions(table: KeyedTable, actions_df: DataFrame) -> DataFrame:
    return (
        table.read()
        .join(actions_df, list(table.keys), "left")
        .fillna({"action": UNTOUCHED})
    )


def run_reports_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly landed run reports into the run table, ignoring stale updates."""
    landing = Landing(spark, data_dir)
    folder = scratch_path(spark, "run-store")
    table = upserts.open_run_table(landing, folder)
    actions_df = upserts.upsert_run_reports(table, landing.read("api_pages"), folder)
    return _with_actions(table, actions_df).select(
        "run_accession",
        "study_id",
        "sample_accession",
        "base_count",
        "last_updated",
        "action",
    )


_MERGE_ACTION_SQL = """
CASE WHEN count(*) OVER same_key = 1 THEN if(is_change, 'inserted', 'untouched')
     ELSE if(is_change, 'replaced', 'stale') END
"""

RUN_REPORTS_UPSERT_SQL = f"""
WITH changes AS (
    SELECT item ->> 'run_accession' AS run_accession, study_id, true AS is_change,
           item ->> 'sample_accession' AS sample_accession,
           {sql.number("(item ->> 'base_count')")} AS base_count,
           {sql.date("(item ->> 'last_updated')")} AS last_updated
    FROM ({REPORTED_RECORDS_SQL}) WHERE kind = 'read_run' AND run_accession <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_accession
        ORDER BY last_updated DESC NULLS LAST, page_id DESC, position DESC)
)
SELECT run_accession, study_id, sample_accession, base_count, last_updated,
       {_MERGE_ACTION_SQL} AS action
FROM (FROM changes UNION ALL BY NAME SELECT *, false AS is_change FROM ({LATEST_RUNS_SQL}))
WINDOW same_key AS (PARTITION BY run_accession)
QUALIFY row_number() OVER (same_key ORDER BY last_updated DESC NULLS LAST, is_change DESC) = 1
"""


def sample_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming sample lines into the sample table, keeping each sample's latest version."""
    landing = Landing(spark, data_dir)
    folder = scratch_path(spark, "sample-store")
    table = upserts.open_sample_table(landing, folder)
    actions_df = upserts.upsert_sample_lines(
        table, landing.read("sample_lines"), folder
    )
    return _with_actions(table, actions_df).select(
        "accession",
        "tax_id",
        "updated_at",
        first_text(v.CHECKLIST).alias("checklist"),
        n_entries("experiments.run_accession").alias("n_runs"),
        "action",
    )


_LATEST_PER_SOURCE_SQL = f"""
SELECT * FROM (SELECT *, false AS is_change FROM samples
               UNION ALL BY NAME SELECT *, true AS is_change FROM ({sql.ACCEPTED_LINES_SQL}))
WHERE accession IS NOT NULL AND tax_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY is_change, accession ORDER BY updated_at DESC NULLS LAST, line_id DESC)
"""

_MERGED_SAMPLES_SQL = f"""
SELECT * REPLACE (row_number() OVER (ORDER BY accession, is_change) AS line_id),
       {_MERGE_ACTION_SQL} AS action
FROM ({_LATEST_PER_SOURCE_SQL}) WINDOW same_key AS (PARTITION BY accession)
QUALIFY row_number() OVER (same_key ORDER BY updated_at DESC NULLS LAST, is_change DESC) = 1
"""

SAMPLE_UPSERT_SQL = f"""
SELECT accession, tax_id, updated_at, {sql.first_text(v.CHECKLIST)} AS checklist,
       {sql.size("experiments")} AS n_runs, action
FROM ({_MERGED_SAMPLES_SQL})
"""


def species_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the species table after a batch of samples and report how each species changed."""
    folder = scratch_path(spark, "species-store")
    changes_df = upserts.refresh_species(Landing(spark, data_dir), folder)
    return changes_df.selectExpr(
        "tax_id", "change", "old.current_status AS old_status"
    ).join(upserts.open_species_table(spark, folder).read(), "tax_id", "left")


_SPECIES_ROWS_SQL = f"""
SELECT tax_id, organism, current_status, n_specimens + n_symbionts + n_metagenomes AS n_members,
       n_runs
FROM ({SPECIES_OVERVIEW_SQL})
"""

SPECIES_REFRESH_SQL = f"""
WITH stored AS (FROM ({_LATEST_PER_SOURCE_SQL}) WHERE NOT is_change),
merged AS ({_MERGED_SAMPLES_SQL}),
earlier AS (WITH samples AS (FROM stored) {_SPECIES_ROWS_SQL}),
later AS (WITH samples AS (FROM merged) {_SPECIES_ROWS_SQL})
SELECT tax_id,
       CASE WHEN earlier.tax_id IS NULL THEN 'added' WHEN later.tax_id IS NULL THEN 'removed'
            WHEN earlier IS DISTINCT FROM later THEN 'changed' ELSE 'same' END AS change,
       earlier.current_status AS old_status, later.* EXCLUDE (tax_id)
FROM earlier FULL JOIN later USING (tax_id)
"""


def sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each sample's identification as validity periods (SCD Type 2)."""
    landing = Landing(spark, data_dir)
    folder = scratch_path(spark, "history")
    source_dfs = map(landing.read, ("samples", "sample_lines"))
    return upserts.write_sample_history(*source_dfs, folder).read(
        upserts.SAMPLE_HISTORY
    )


SAMPLE_HISTORY_SQL = f"""
WITH versions AS (
    SELECT accession, updated_at,
           struct_pack(tax_id, organism := {sql.first_text(v.ORGANISM)},
                       checklist := {sql.first_text(v.CHECKLIST)},
                       sex := {sql.first_text(v.SEX)}) AS state
    FROM (SELECT *, 0 AS source FROM samples
          UNION ALL BY NAME SELECT *, 1 AS source FROM ({sql.ACCEPTED_LINES_SQL}))
    WHERE accession IS NOT NULL AND tax_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY accession, updated_at ORDER BY source DESC, line_id DESC)
), openers AS (
    FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY accession ORDER BY updated_at)
)
SELECT accession, row_number() OVER timeline AS period, state.*, updated_at AS valid_from,
       lead(updated_at) OVER timeline AS valid_to
FROM openers WINDOW timeline AS (PARTITION BY accession ORDER BY updated_at)
"""
