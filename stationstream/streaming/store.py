"""The prediction store, kept up to date from a stream of forecast replies.

What replies do to a key depends only on its first and last element in their
own order, whatever order they arrive in.  Each micro-batch writes these two
per key to its batch partition; every few batches they are merged into a
snapshot.  The current store is the original one with the newest snapshot and
the batches after it applied.  Merging the same batch twice changes nothing,
so replays and restarts are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationstream.operators import predictions
from stationstream.plans.store import APPLY_FORECAST_REPLIES_SQL, STORE_COLUMNS
from stationstream.session import path_exists, run_folder
from stationstream.sources import tables
from stationstream.sources.topic import read_replies
from stationstream.streaming.runner import drain, read_batches, start, write_batch

#: Micro-batches between two snapshots.
COMPACT_EVERY = 24

_ORDER = "struct<batch_id: bigint, sent_at: timestamp, reply_id: bigint, pos: int>"
_ENDS = (
    f"region string, timestamp string, first struct<o: {_ORDER}, lower: double, upper: double>, "
    f"last struct<o: {_ORDER}, temperature: double>"
)


def newest_snapshot(spark: SparkSession, path: str) -> int:
    """The last batch that a finished snapshot holds, -1 without any."""
    if not path_exists(spark, f"{path}/finished"):
        return -1
    return spark.read.schema("batch_id long").parquet(f"{path}/finished").agg(F.max("batch_id")).first()[0]


def key_ends(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """The first and last element of every key so far, or up to a batch."""
    after = newest_snapshot(spark, path)
    newer = read_batches(spark, f"{path}/batches", f"{_ENDS}, batch_id long").where(F.col("batch_id") > after)
    parts = (newer if upto is None else newer.where(F.col("batch_id") <= upto)).drop("batch_id")
    if after >= 0:
        parts = parts.unionByName(spark.read.schema(_ENDS).parquet(f"{path}/snapshots/batch_id={after}"))
    return parts.groupBy(*predictions.KEY).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def compact(spark: SparkSession, path: str, batch_id: int) -> None:
    """Merge everything up to ``batch_id`` into a snapshot, which readers use once it is finished."""
    if newest_snapshot(spark, path) >= batch_id:
        return
    write_batch(key_ends(spark, path, batch_id), f"{path}/snapshots", batch_id)
    write_batch(spark.range(1).select(F.lit(True).alias("done")), f"{path}/finished", batch_id)


def add_replies(replies: DataFrame, path: str, batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    """Apply one micro-batch of replies to the store at ``path``; failed ones go, with their bodies, to ``path/failed``."""
    write_batch(predictions.failed_replies(replies), f"{path}/failed", batch_id)
    incoming = predictions.incoming_elements(predictions.decode_forecast_replies(replies))
    write_batch(predictions.reduce_incoming(incoming), f"{path}/batches", batch_id)
    if (batch_id + 1) % compact_every == 0:
        compact(replies.sparkSession, path, batch_id)


def start_prediction_store_stream(replies: DataFrame, path: str, checkpoint: str, compact_every: int = COMPACT_EVERY, **trigger) -> StreamingQuery:
    """Apply replies to the store at ``path`` as they arrive."""
    return start(replies, checkpoint, lambda batch, batch_id: add_replies(batch, path, batch_id, compact_every), **trigger)


def prediction_store(spark: SparkSession, stored: DataFrame, path: str) -> DataFrame:
    """The current store: ``stored`` with all replies so far applied."""
    if not path_exists(spark, f"{path}/batches"):
        return stored.select(*STORE_COLUMNS)
    return predictions.apply_reduced(stored, key_ends(spark, path))


def stream_prediction_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every forecast reply into the prediction store and return it."""
    run = run_folder(spark, "prediction_store")
    replies = read_replies(spark, tables.table_path(tables_dir, "forecast_replies"), {"maxFilesPerTrigger": "1"})
    drain(start_prediction_store_stream(replies, f"{run}/store", f"{run}/checkpoint"))
    return prediction_store(spark, tables.stored_predictions(spark, tables_dir), f"{run}/store")


STREAM_PREDICTION_STORE_SQL = APPLY_FORECAST_REPLIES_SQL
