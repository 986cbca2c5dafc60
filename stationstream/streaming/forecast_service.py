"""The whole consumer: observations are stored, each region's series goes to the forecast service, and its answer into the prediction store.

Every step of a micro-batch is written before the next one begins.  The
written answers are also the log that a replay reads: a micro-batch whose
calls were answered is finished from there, and nothing is sent again.  Only
calls of a task that was lost before its answers were written are repeated.

A service is a function from calls (``batch_id``, ``region``, ``latitude``,
``longitude``, ``data``) to answers (``batch_id``, ``region``, ``status``,
``body``); a call without an answer counts as one that raised.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationstream.operators import forecast, ingest, predictions
from stationstream.session import path_exists, run_folder
from stationstream.sources import tables
from stationstream.sources.topic import read_envelopes
from stationstream.streaming.runner import batch_folder, drain, start, write_batch
from stationstream.streaming.store import add_replies

CALL = ("batch_id", "region")
Service = Callable[[DataFrame], DataFrame]


def remote_service(transport_factory: Callable, partitions: int | None = None) -> Service:
    """The service behind a transport that takes a request body and returns status and body."""
    return lambda calls: forecast.score_remote(calls, transport_factory, partitions, CALL)


def recorded_service(replies: DataFrame) -> Service:
    """A service that answers as it did before: with the first recorded reply to the same batch and region."""
    first = replies.groupBy(*CALL).agg(F.min(F.struct("reply_id", "status", "body")).alias("r")).select(*CALL, "r.status", "r.body")
    return lambda calls: calls.select(*CALL).join(first, list(CALL))


def answered_calls(observations: DataFrame, service: Service) -> DataFrame:
    """One row per call that observations with a ``batch_id`` lead to, with its answer."""
    calls = forecast.build_forecast_payloads(observations, CALL)
    return calls.join(service(calls), list(CALL), "left").select(*CALL, "latitude", "longitude", F.size("data").cast("long").alias("points"), "status", "body")


def as_replies(calls: DataFrame) -> DataFrame:
    return calls.select(F.lit(0).cast("long").alias("reply_id"), *CALL, F.lit(None).cast("timestamp").alias("sent_at"), "status", "body")


def start_consumer(records: DataFrame, service: Service, path: str, checkpoint: str, batch_of: Callable[[DataFrame], Column] | None = None, **trigger) -> StreamingQuery:
    """Run the consumer over a stream of topic records.

    ``path/weather`` gets the observations, ``path/calls`` the answers and
    ``path/store`` the prediction store.  Calls are made for each micro-batch;
    ``batch_of`` may number batches by a column instead, such as the hour of
    arrival, when a micro-batch holds several.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark, weather, calls = batch.sparkSession, f"{path}/weather", f"{path}/calls"
        if not path_exists(spark, batch_folder(calls, batch_id)):
            write_batch(ingest.observations(batch), weather, batch_id)
            stored = spark.read.parquet(batch_folder(weather, batch_id))
            numbered = stored.withColumn("batch_id", F.lit(batch_id).cast("long") if batch_of is None else batch_of(stored))
            write_batch(answered_calls(numbered, service).withColumnRenamed("batch_id", "call_batch"), calls, batch_id)
        add_replies(as_replies(read_calls(spark, batch_folder(calls, batch_id))), f"{path}/store", batch_id)

    return start(records, checkpoint, on_batch, **trigger)


def read_calls(spark: SparkSession, folder: str) -> DataFrame:
    schema = "call_batch long, region string, latitude double, longitude double, points long, status int, body string"
    return spark.read.schema(schema).parquet(folder).select(F.col("call_batch").alias("batch_id"), "region", "latitude", "longitude", "points", "status", "body")


def call_report(calls: DataFrame, stored: DataFrame) -> DataFrame:
    """What each call did to the prediction store, which began as ``stored``: keys of its answer, those inserted, and rows updated."""
    incoming = predictions.incoming_elements(predictions.decode_forecast_replies(as_replies(calls)))
    effects = predictions.upsert_effects_by_batch(stored, incoming, CALL)
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("keys", "inserted", "updated_rows")]
    return calls.join(effects, list(CALL), "left").select(*CALL, "latitude", "longitude", "points", "status", *counts)


def consume_with_forecast_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic through the consumer, hour by hour of arrival, with recorded replies as the service's answers."""
    run = run_folder(spark, "consumer")
    records = read_envelopes(spark, tables.table_path(tables_dir, "feed_messages"))
    service = recorded_service(tables.forecast_replies(spark, tables_dir))
    drain(start_consumer(records, service, run, f"{run}/checkpoint", forecast.arrival_batches))
    return call_report(read_calls(spark, f"{run}/calls"), tables.stored_predictions(spark, tables_dir))
