"""Continuously maintained aggregates over the topic stream.

Records and readings may arrive many hours late, and a stateful aggregation
would either keep state without bound or drop them at its watermark.  So each
micro-batch writes its own partial counts and sums to its batch partition,
and the current result merges the partials.  Nothing is dropped, no state
store is needed, and a replayed batch rewrites only its own partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationstream.functions.times import utc_hour
from stationstream.operators import ingest
from stationstream.plans.monitoring import ARRIVAL_VOLUME_SQL
from stationstream.plans.sql_views import OBSERVATIONS, with_
from stationstream.session import path_exists, run_folder, spread
from stationstream.sources import tables
from stationstream.sources.topic import read_envelopes
from stationstream.streaming.runner import drain, read_batches, start, write_batch

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("temp_sum", T.DoubleType()),
        T.StructField("temp_n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def hourly_partials(obs: DataFrame) -> DataFrame:
    """Partial sums per region and UTC hour of observation time."""
    rows = obs.where(F.col("region").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("region", utc_hour("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("temp").alias("temp_sum"),
        F.count("temp").alias("temp_n"),
    )


def start_hourly_temperature_stream(records: DataFrame, partials_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        obs = ingest.observations_of(spread(batch), ["region", "timestamp", "temp"])
        write_batch(hourly_partials(obs), partials_path, batch_id)

    return start(records, checkpoint, on_batch, **trigger)


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("temp_sum", T.DoubleType()),
        T.StructField("temp_n", T.LongType()),
        T.StructField("through_batch", T.LongType()),
    ]
)


_SUM_COLUMNS = ["region", "window_start", "readings", "temp_sum", "temp_n"]


def _snapshot_through(spark: SparkSession, snapshot_path: str | None) -> int:
    if snapshot_path is None or not path_exists(spark, snapshot_path):
        return -1
    b = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path).agg(F.max("through_batch")).collect()[0][0]
    return -1 if b is None else int(b)


def _merged_partials(
    spark: SparkSession, partials_path: str, snapshot_path: str | None, upto: int | None = None
) -> DataFrame | None:
    """Snapshot sums plus the partials of batches newer than the snapshot
    (and not newer than ``upto`` when given)."""
    after = _snapshot_through(spark, snapshot_path)
    parts = None
    if after >= 0:
        parts = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path).select(*_SUM_COLUMNS)
    if path_exists(spark, partials_path):
        keep = F.col("batch_id") > F.lit(after)
        if upto is not None:
            keep = keep & (F.col("batch_id") <= F.lit(upto))
        newer = read_batches(spark, partials_path, PARTIALS_SCHEMA).where(keep).select(*_SUM_COLUMNS)
        parts = newer if parts is None else parts.unionByName(newer)
    return parts


def compact_hourly_partials(spark: SparkSession, partials_path: str, snapshot_path: str | None, out_path: str) -> int:
    """Merge the snapshot and the partials present now into a new snapshot
    at ``out_path``, marked with ``through_batch`` (the newest batch it
    holds).  Later reads take that snapshot plus only newer partials, so the
    cost of reading the current result stays bounded as batches accumulate.
    The inputs are left untouched.  Returns ``through_batch``.
    """
    newest = read_batches(spark, partials_path, PARTIALS_SCHEMA).agg(F.max("batch_id")).collect()[0][0]
    through = max(_snapshot_through(spark, snapshot_path), -1 if newest is None else int(newest))
    parts = _merged_partials(spark, partials_path, snapshot_path, upto=through)
    merged = parts.groupBy("region", "window_start").agg(
        F.sum("readings").alias("readings"), F.sum("temp_sum").alias("temp_sum"), F.sum("temp_n").alias("temp_n")
    )
    merged.withColumn("through_batch", F.lit(through).cast("long")).write.mode("errorifexists").parquet(out_path)
    return through


def hourly_temperature(spark: SparkSession, partials_path: str, snapshot_path: str | None = None) -> DataFrame:
    """Current hourly mean temperature per region: the snapshot (if any)
    merged with the partials of newer batches."""
    parts = _merged_partials(spark, partials_path, snapshot_path)
    if parts is None:
        return spark.createDataFrame([], "region string, window_start timestamp, readings bigint, mean_temp double")
    merged = parts.groupBy("region", "window_start").agg(
        F.sum("readings").alias("readings"), F.sum("temp_sum").alias("s"), F.sum("temp_n").alias("n")
    )
    return merged.select(
        "region",
        "window_start",
        F.col("readings").cast("long").alias("readings"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n").cast("double")).alias("mean_temp"),
    )


def stream_hourly_region_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "hourly_temperature")
    records = read_envelopes(spark, tables.table_path(tables_dir, "feed_messages"), options={"maxFilesPerTrigger": "1"})
    drain(start_hourly_temperature_stream(records, f"{run}/partials", f"{run}/checkpoint"))
    return hourly_temperature(spark, f"{run}/partials")


def start_arrival_volume_stream(records: DataFrame, partials_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Message counts per topic and hour of arrival, one partial count per micro-batch."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("topic", utc_hour("arrival_ts").alias("window_start")).agg(F.count(F.lit(1)).alias("messages"))
        write_batch(counts, partials_path, batch_id)

    return start(records.select("topic", "arrival_ts"), checkpoint, on_batch, **trigger)


def arrival_volume_view(spark: SparkSession, partials_path: str) -> DataFrame:
    """Messages per topic and hour over all micro-batches so far."""
    if not path_exists(spark, partials_path):
        return spark.createDataFrame([], "topic string, window_start timestamp, messages bigint")
    return read_batches(spark, partials_path, VOLUME_SCHEMA).groupBy("topic", "window_start").agg(F.sum("messages").alias("messages"))


def stream_arrival_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "arrival_volume")
    records = read_envelopes(spark, tables.table_path(tables_dir, "feed_messages"), options={"maxFilesPerTrigger": "1"})
    drain(start_arrival_volume_stream(records, f"{run}/partials", f"{run}/checkpoint"))
    return arrival_volume_view(spark, f"{run}/partials")


STREAM_HOURLY_REGION_TEMPERATURE_SQL = with_(OBSERVATIONS) + """
SELECT region, make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS window_start,
       count(*) AS readings, avg(temp) AS mean_temp
FROM observations WHERE region IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL"""

STREAM_ARRIVAL_VOLUME_SQL = ARRIVAL_VOLUME_SQL
