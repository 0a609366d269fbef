"""Cache lookup service responses in a table that jobs can join instead of calling the service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from taxonloom import files
from taxonloom.sinks.bucketed_table import (
    ALL_BUCKETS,
    NO_BUCKETS,
    BucketedTable,
    Buckets,
)
from taxonloom.sources.callers import (
    RETRIES_EXHAUSTED_STATUS,
    RequestPolicy,
    build_response_schema,
    fetch_responses,
)
from taxonloom.sources.lookup_services import LookupService

_CHECKPOINT_DIR = "_receipts"


def build_lookup_table(
    keys_df: DataFrame,
    service: LookupService,
    path: str,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Cache a response for each distinct key of a one-column DataFrame and return the full table.

    Only uncached keys are requested, so an interrupted run resumes where it left off.
    """
    response_table = open_response_table(
        keys_df.sparkSession, path, keys_df.schema[0], policy
    )
    fetch_missing_responses(response_table, keys_df, service, policy)
    return response_table.read()


def open_response_table(
    spark: SparkSession, path: str, key_field: StructField, policy: RequestPolicy
) -> BucketedTable:
    """Open the table of cached responses at ``path``.

    If the policy retries failed keys and there are any, the table is first rewritten as a single
    batch without them, so they are treated as never having been requested.
    """
    response_table = BucketedTable(spark, path, build_response_schema(key_field))
    if policy.retry_failed:
        cached_df = response_table.read().union(_recover_responses(response_table))
        has_failed = F.col("status") == RETRIES_EXHAUSTED_STATUS
        if not cached_df.filter(has_failed).isEmpty():
            response_table.replace(cached_df.filter(~has_failed))
    return response_table


def fetch_missing_responses(
    response_table: BucketedTable,
    keys_df: DataFrame,
    service: LookupService,
    policy: RequestPolicy,
    buckets: Buckets = ALL_BUCKETS,
) -> None:
    """Fetch responses for all keys missing from the table and append them in a single write.

    The small per-task checkpoint files are only used for recovery. The write itself produces one
    file per request task and includes the checkpointed responses of any interrupted attempts. If
    the keys are known to fall in specific ``buckets``, only those buckets are scanned.
    """
    spark = response_table.spark
    key_col = response_table.schema.names[0]
    cached_df = response_table.read(buckets)
    recovered_df = _recover_responses(response_table)
    pending_df = (
        keys_df.toDF(key_col)
        .dropna()
        .distinct()
        .join(cached_df.union(recovered_df), key_col, "anti")
    )
    checkpoint_dir = files.OwnFolder.below(
        spark,
        f"{response_table.folder}/{_CHECKPOINT_DIR}",
        str(response_table.n_batches),
    )
    fetched_df = fetch_responses(
        pending_df, service, policy, files.to_qualified_uri(spark, checkpoint_dir.path)
    )
    response_table.append(recovered_df.union(fetched_df))
    checkpoint_dir.discard()


def _recover_responses(response_table: BucketedTable) -> DataFrame:
    """Read the responses checkpointed by interrupted attempts to write the table's next batch."""
    spark = response_table.spark
    checkpoint_root = f"{response_table.folder}/{_CHECKPOINT_DIR}"
    checkpoint_paths = [
        files.escape_glob(f"{checkpoint_root}/{name}")
        for name in files.list_folder(spark, checkpoint_root)
        if name.startswith(f"{response_table.n_batches}-")
    ]
    if not checkpoint_paths:
        return response_table.read(NO_BUCKETS)
    recovered_df = spark.read.schema(response_table.schema).parquet(*checkpoint_paths)
    return recovered_df.dropDuplicates(response_table.schema.names[:1])
