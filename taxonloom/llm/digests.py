"""Streaming digests of groups that may be too large to collect into one row."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from taxonloom.execution import register_pickle_by_value
from taxonloom.schemas import record

_GROUPS_PER_BATCH = 4096


def sha256_by_group(
    df: DataFrame, keys: Sequence[str], sort_col: str, separator: str
) -> DataFrame:
    """Compute the hex ``sha256`` of each group's ``text``, concatenated in ``sort_col`` order.

    ``text`` must not be null. Partial SHA-256 digests can't be merged, so each group's rows are
    streamed through a single hash.
    """
    schema = record(*df.select(*keys).schema, "sha256").toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_group(group: Iterator[tuple]) -> str:
        digest = hashlib.sha256(next(group)[-1].encode())
        for *_, text in group:
            digest.update((separator + text).encode())
        return digest.hexdigest()

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (
            (*key, hash_group(group))
            for key, group in groupby(rows, lambda row: row[:-1])
        )
        for digest_batch in batched(digests, _GROUPS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*digest_batch))), arrow_schema)

    register_pickle_by_value()
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, sort_col)
    return sorted_df.select(*keys, "text").mapInArrow(hash_groups, schema)
