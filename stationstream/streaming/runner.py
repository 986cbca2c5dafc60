"""Starting, draining and reading back streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own partition, replacing any
    earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(path, batch_id))


def start(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a foreachBatch query with a checkpoint.

    ``available_now`` processes everything present and stops (backfills,
    tests); otherwise the query runs with ``processing_time`` triggers.
    """
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if on_batch is not None:
        w = w.foreachBatch(on_batch)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def drain(query: StreamingQuery, timeout_s: float = 1800.0) -> None:
    """Wait for an ``availableNow`` query to finish; raise its error."""
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def stop_when_idle(query: StreamingQuery, timeout_s: float = 1800.0) -> None:
    """Stop a query after its first micro-batch without input; raise its error.

    A query with timers runs micro-batches for ever, so neither an
    ``availableNow`` trigger nor ``processAllAvailable`` ends it.
    """
    deadline = time.monotonic() + timeout_s
    try:
        while query.isActive:
            # Between two triggers, so that no micro-batch is broken off.
            if not query.status["isTriggerActive"] and any(progress["numInputRows"] == 0 for progress in query.recentProgress):
                return
            if time.monotonic() > deadline:
                raise TimeoutError(f"stream {query.name or query.id} still has input after {timeout_s}s")
            time.sleep(0.05)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All micro-batch partitions of a sink, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
