"""Shared helpers for running streaming queries and processing micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taxonloom.workspace import temporary_scratch


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in ``folder``.

    With a trigger ``interval`` such as '5 minutes', the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def for_each_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` on each micro-batch, then deletes its scratch data.

    ``batch_fn`` must be idempotent: on restart, Spark may replay the last batch with the same ID.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch.sparkSession):
            batch_fn(batch, batch_id)

    return stream.writeStream.foreachBatch(process_batch)
