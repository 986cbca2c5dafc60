"""The consumer as a stream: topic -> weather table, and per-batch forecasts
upserted into the prediction store.

Observations of a micro-batch are written before any forecast work, so a
failing forecast never loses observations.  The batch is persisted once and
all work on it is a fixed number of Spark jobs, whatever the number of
regions.  Forecasts of a batch use only that batch's observations, as the
consumer does.  A consumer that catches up with a backlog of files takes many
at once and still forecasts from each delivery by itself, in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationstream.functions.times import utc_text
from stationstream.operators import forecast, ingest, predictions
from stationstream.plans.consumer import INGEST_WEATHER_OBSERVATIONS_SQL, OBSERVATION_TABLE_COLUMNS
from stationstream.session import path_exists, run_folder, spread
from stationstream.sources import tables
from stationstream.sources.topic import read_envelopes
from stationstream.streaming.runner import drain, read_batches, start, write_batch

#: Files of a backlog that one micro-batch takes.
BACKLOG_FILES = 64
STORE_COLUMNS = ["doc_id", "region", "timestamp", "temperature", "lower", "upper"]
INCOMING_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("delivery", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def weather_writer(weather_path: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch of raw records: parse (spread over all cores when the
    batch arrives in few partitions) and write the observations."""

    def on_batch(records: DataFrame, batch_id: int) -> None:
        write_batch(ingest.observations(spread(records)), weather_path, batch_id)

    return on_batch


def start_weather_stream(
    records: DataFrame, weather_path: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Append each micro-batch's observations to ``weather_path/batch_id=<n>``."""
    return start(records, checkpoint, weather_writer(weather_path), name=None, **trigger)


def stream_weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the consumer stream over the whole topic and return the weather table."""
    run = run_folder(spark, "weather_stream")
    records = read_envelopes(spark, tables.table_path(tables_dir, "feed_messages"), options={"maxFilesPerTrigger": "1"})
    drain(start_weather_stream(records, f"{run}/weather", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/weather").select(*OBSERVATION_TABLE_COLUMNS)


def batch_predictions(obs: DataFrame, batch_id: int, model=None) -> DataFrame:
    """One micro-batch's forecasts as incoming store elements.

    ``model`` (optional) replaces the baseline: a function of one region's
    pandas rows (region, lat, lon, timestamp, temp) returning rows of
    (region, pos, timestamp, temperature), run with ``applyInPandas``.
    Observations with a ``delivery`` are forecast per delivery.
    """
    obs = obs if "delivery" in obs.columns else obs.withColumn("delivery", F.lit(""))
    if model is None:
        preds = forecast.forecast_temperature(obs, ["delivery", "region"], with_step=True)
    else:
        usable = obs.where(F.col("region").isNotNull()).select("delivery", "region", "lat", "lon", "timestamp", "temp")
        preds = usable.groupBy("delivery", "region").applyInPandas(
            lambda key, rows: model(rows.drop(columns="delivery")).assign(delivery=key[0]),
            "region string, pos int, timestamp timestamp, temperature double, delivery string",
        )
    return preds.select(
        "region",
        "pos",
        utc_text("timestamp").alias("timestamp"),
        "temperature",
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        "delivery",
        F.lit(int(batch_id)).cast("long").alias("batch_id"),
    )


def forecast_upsert_writer(weather_path: str, incoming_path: str, model=None) -> Callable[[DataFrame, int], None]:
    """Per micro-batch of raw records: observations first, then forecasts."""

    def on_batch(records: DataFrame, batch_id: int) -> None:
        keep = tuple(name for name in records.columns if name == "delivery")
        obs = ingest.observations(spread(records), keep).persist()
        try:
            write_batch(obs.drop(*keep), weather_path, batch_id)
            write_batch(batch_predictions(obs, batch_id, model).drop("batch_id"), incoming_path, batch_id)
        finally:
            obs.unpersist()

    return on_batch


def start_forecast_upsert_stream(
    records: DataFrame, weather_path: str, incoming_path: str, checkpoint: str, model=None, **trigger
) -> StreamingQuery:
    return start(records, checkpoint, forecast_upsert_writer(weather_path, incoming_path, model), **trigger)


def current_store(spark: SparkSession, stored: DataFrame, incoming_path: str) -> DataFrame:
    """The prediction store: the stored table with every batch's forecasts
    applied in order of batches and their deliveries (pos orders the elements of one)."""
    if not path_exists(spark, incoming_path):
        return stored.select(*STORE_COLUMNS)
    written = read_batches(spark, incoming_path, INCOMING_SCHEMA).fillna("", ["delivery"])
    in_order = F.row_number().over(Window.partitionBy("batch_id").orderBy("delivery")).cast("long")
    deliveries = written.select("batch_id", "delivery").distinct().withColumn("reply_id", in_order)
    incoming = written.join(F.broadcast(deliveries), ["batch_id", "delivery"]).select(
        "region",
        "timestamp",
        "temperature",
        "lower",
        "upper",
        "batch_id",
        F.lit(None).cast("timestamp").alias("sent_at"),
        "reply_id",
        "pos",
    )
    return predictions.apply_predictions(stored, predictions.incoming_elements(incoming))


def stream_forecast_and_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the consumer with per-batch forecasting over the whole topic and
    return the resulting prediction store."""
    run = run_folder(spark, "forecast_stream")
    records = read_envelopes(spark, tables.table_path(tables_dir, "feed_messages"), options={"maxFilesPerTrigger": str(BACKLOG_FILES)}, deliveries=True)
    drain(start_forecast_upsert_stream(records, f"{run}/weather", f"{run}/incoming", f"{run}/checkpoint"))
    return current_store(spark, tables.stored_predictions(spark, tables_dir), f"{run}/incoming")


STREAM_WEATHER_OBSERVATIONS_SQL = INGEST_WEATHER_OBSERVATIONS_SQL
