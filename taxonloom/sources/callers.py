"""Call a lookup service from the executors with rate limiting, retries and checkpointing."""

import hashlib
import logging
import math
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from http import HTTPStatus
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from taxonloom.execution import register_pickle_by_value
from taxonloom.files import get_task_file_system
from taxonloom.schemas import optional, record
from taxonloom.sources.lookup_services import Fetch, LookupService

RETRIES_EXHAUSTED_STATUS = int(HTTPStatus.INTERNAL_SERVER_ERROR)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RequestPolicy:
    """Concurrency, rate limit and retry settings for one service.

    ``callers`` limits concurrent requests and defaults to the number of cores.
    ``requests_per_second`` caps the combined rate of all clients, including retries. A request that
    raises is attempted up to ``max_attempts`` times, with exponential backoff that starts at
    ``first_pause_seconds`` and is multiplied by ``pause_growth`` on each retry.

    Each client checkpoints every ``keys_per_commit`` keys, which bounds the work lost to an
    interruption. If more than ``max_failures_per_commit`` of those keys exhaust their retries, the
    service is considered down and the job fails without saving that chunk. There is no limit by
    default. Keys that failed in a previous run are requested again only if ``retry_failed`` is set.
    """

    callers: int | None = None
    requests_per_second: float = math.inf
    max_attempts: int = 4
    first_pause_seconds: float = 1.0
    pause_growth: float = 2.0
    keys_per_commit: int = 128
    max_failures_per_commit: float = math.inf
    retry_failed: bool = False

    def __post_init__(self) -> None:
        counts = (self.max_attempts, self.keys_per_commit, self.callers)
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(
                "callers, max_attempts and keys_per_commit must be at least 1"
            )
        if (
            self.requests_per_second <= 0
            or min(self.first_pause_seconds, self.pause_growth) < 0
        ):
            raise ValueError("the rate must be positive, and no pause negative")


@dataclass(frozen=True)
class ServiceClient:
    """One of ``n_callers`` concurrent clients of a service, identified by the index ``number``."""

    policy: RequestPolicy
    number: int
    n_callers: int

    def ask(
        self, fetch: Fetch, keys: Sequence[Any]
    ) -> list[tuple[int, str | None, int]]:
        """Fetch each key and return its status, body and attempt count.

        Only exceptions are retried, never responses; keys that exhaust their retries get status
        500. All keys are attempted before any are retried, so they share each backoff delay.
        """
        policy, responses, pending_indices = self.policy, {}, range(len(keys))
        for attempt in range(1, policy.max_attempts + 1):
            if attempt > 1:
                time.sleep(
                    policy.first_pause_seconds * policy.pause_growth ** (attempt - 2)
                )
            for i in pending_indices:
                self._wait_for_turn()
                try:
                    responses[i] = (*fetch(keys[i]), attempt)
                except Exception as exc:
                    level = (
                        logging.WARNING
                        if attempt == policy.max_attempts
                        else logging.INFO
                    )
                    _log.log(
                        level, "Attempt %d for %s failed: %s", attempt, keys[i], exc
                    )
            if not (
                pending_indices := [i for i in pending_indices if i not in responses]
            ):
                break
        if len(pending_indices) > policy.max_failures_per_commit:
            raise ConnectionError(
                f"service is down: {len(pending_indices)} keys got no answer"
            )
        failure_response = (RETRIES_EXHAUSTED_STATUS, None, policy.max_attempts)
        return [responses.get(i, failure_response) for i in range(len(keys))]

    def _wait_for_turn(self) -> None:
        """Sleep until this client's next rate limit slot.

        Wall-clock time is divided into one slot per allowed request, assigned to the clients
        round-robin. This needs no coordination, and the limit holds across jobs and task retries.
        """
        rate = self.policy.requests_per_second
        if rate < math.inf:
            elapsed_slots = (time.time() * rate - self.number) % self.n_callers
            time.sleep((self.n_callers - elapsed_slots) / rate)


def build_response_schema(key_field: StructField) -> StructType:
    """Build the response schema: the key column, then ``status``, ``body`` and ``attempts``."""
    status, attempts = (
        optional(name, IntegerType()) for name in ("status", "attempts")
    )
    return record(
        optional(key_field.name, key_field.dataType), status, "body", attempts
    )


def fetch_responses(
    keys_df: DataFrame,
    service: LookupService,
    policy: RequestPolicy,
    checkpoint_uri: str,
) -> DataFrame:
    """Fetch responses for a single column of distinct keys, using one task per client.

    The result follows ``build_response_schema``. Each task checkpoints its responses incrementally
    as small Parquet files in the shared folder ``checkpoint_uri``. A retried task reads those files
    instead of repeating the requests.
    """
    n_callers = policy.callers or keys_df.sparkSession.sparkContext.defaultParallelism

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = ServiceClient(policy, TaskContext.get().partitionId(), n_callers)
        file_system, folder = get_task_file_system(checkpoint_uri)
        for batch in batches:
            get_connection = cache(
                partial(service.connect, batch.column(0).to_pylist())
            )
            for start in range(0, len(batch), policy.keys_per_commit):
                chunk = pa.table(batch.slice(start, policy.keys_per_commit))
                keys = chunk.column(0).to_pylist()
                checkpoint = f"{folder}/{hashlib.sha256(repr(keys).encode()).hexdigest()}.parquet"
                if file_system.get_file_info(checkpoint).is_file:
                    with file_system.open_input_file(checkpoint) as checkpoint_file:
                        responses = pq.ParquetFile(checkpoint_file).read()
                else:
                    responses = _append_response_columns(
                        chunk, client.ask(get_connection(), keys)
                    )
                    _commit(file_system, checkpoint, responses)
                yield from responses.to_batches()

    register_pickle_by_value()
    partitioned_df = keys_df.repartition(n_callers, keys_df[0]).sortWithinPartitions(
        keys_df[0]
    )
    return partitioned_df.mapInArrow(
        fetch_partition, build_response_schema(keys_df.schema[0])
    )


def _append_response_columns(
    keys: pa.Table, responses: list[tuple[int, str | None, int]]
) -> pa.Table:
    statuses, bodies, attempts = zip(*responses)
    return (
        keys.append_column("status", pa.array(statuses, pa.int32()))
        .append_column("body", pa.array(bodies, pa.string()))
        .append_column("attempts", pa.array(attempts, pa.int32()))
    )


def _commit(file_system: FileSystem, path: str, responses: pa.Table) -> None:
    """Write ``responses`` atomically by renaming a hidden temporary file that readers skip."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    pq.write_table(responses, temp_path, filesystem=file_system)
    file_system.move(temp_path, path)
