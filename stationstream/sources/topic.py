"""The topic as a source, from Kafka or from a folder stand-in.

Both give the same columns: topic, partition, offset, arrival_ts (broker
time), key and value (bytes).  The stand-in is Parquet files of such records;
a path naming a single file is read through a glob that matches exactly that
file, because file stream sources list folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.schemas import FEED_RECORD, FORECAST_REPLY
from stationstream.session import ensure_utc

_COLUMNS = ["topic", "partition", "offset", "arrival_ts", "key", "value"]


def _stream_path(spark: SparkSession, path: str, fmt: str) -> str:
    """A glob matching exactly ``path`` when it names one file, else ``path``."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    try:
        files = spark.read.format(fmt).load(path).inputFiles()
    except Exception:
        return path
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return f"{parent}/{{{name}}}"
    return path


def read_envelopes(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    deliveries: bool = False,
) -> DataFrame:
    """Subscribe to the topic from its earliest record, as a stream.

    ``fmt="kafka"`` reads a broker (pass ``kafka.bootstrap.servers`` and
    ``subscribe`` in ``options``; rate limits such as
    ``maxOffsetsPerTrigger`` pass through).  Otherwise ``path`` is the
    folder stand-in; ``maxFilesPerTrigger`` bounds each micro-batch.  With
    ``deliveries``, its records also have the file that brought them, as a
    text ``delivery`` that sorts in the order in which files are read.
    """
    ensure_utc(spark)
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            "topic",
            "partition",
            "offset",
            F.col("timestamp").alias("arrival_ts"),
            "key",
            "value",
        )
    reader = spark.readStream.schema(FEED_RECORD).options(**opts)
    delivery = F.format_string("%020d %s", F.unix_micros("_metadata.file_modification_time"), F.col("_metadata.file_path"))
    return reader.format(fmt).load(_stream_path(spark, path, fmt)).select(*_COLUMNS, *([delivery.alias("delivery")] if deliveries else []))


def read_replies(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Forecast replies as a stream of the files that arrive in a folder."""
    ensure_utc(spark)
    reader = spark.readStream.schema(FORECAST_REPLY).options(**(options or {}))
    return reader.parquet(_stream_path(spark, path, "parquet"))


def read_envelopes_batch(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The same records read once, as a batch."""
    ensure_utc(spark)
    if fmt == "kafka":
        opts = dict(options or {})
        opts.setdefault("startingOffsets", "earliest")
        raw = spark.read.format("kafka").options(**opts).load()
        return raw.select("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"), "key", "value")
    return spark.read.format(fmt).load(path).select(*_COLUMNS)
