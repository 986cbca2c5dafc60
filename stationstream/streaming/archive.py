"""The raw archive: a second, independent consumer of the topic.

Every record is stored unparsed, malformed and repeated ones included, with
its value decoded as UTF-8 text (each invalid byte sequence replaced by
U+FFFD).  It has its own checkpoint and uses the exactly-once file sink,
partitioned by UTC arrival date, so a restart neither loses nor duplicates
records and monitoring outlives a failure of the weather consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationstream.functions.times import utc_day, utc_hour
from stationstream.session import path_exists, run_folder
from stationstream.sources import tables
from stationstream.sources.topic import read_envelopes

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "arrival_ts", "message"]


ARCHIVE_SCHEMA = "topic string, partition int, offset bigint, arrival_ts timestamp, message string"


def archive_rows(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        F.make_valid_utf8(F.col("value").cast("string")).alias("message"),
        utc_day("arrival_ts").alias("arrival_date"),
    )


def start_archive(records: DataFrame, archive_path: str, checkpoint: str, available_now: bool = True, hourly: bool = False) -> StreamingQuery:
    """Archive records by UTC date of arrival; ``hourly`` gives each hour of arrivals files of its own."""
    rows, folders = archive_rows(records), ["arrival_date"]
    if hourly:
        folders = ["arrival_date", "arrival_hour"]
        rows = rows.withColumn("arrival_hour", F.date_format(utc_hour("arrival_ts"), "HH")).repartition(*folders)
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy(*folders)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(archive_path)


def tap_stream(records: DataFrame, fmt: str = "console", name: str | None = None) -> StreamingQuery:
    """Copy raw messages to a console (or ``memory``) sink for inspection."""
    w = archive_rows(records).drop("arrival_date").writeStream.format(fmt)
    if name:
        w = w.queryName(name)
    return w.start()


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    if not path_exists(spark, archive_path):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.parquet(archive_path).select(*ARCHIVE_COLUMNS)


def archive_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole topic and return the archive."""
    from stationstream.streaming.runner import drain

    run = run_folder(spark, "archive")
    records = read_envelopes(spark, tables.table_path(tables_dir, "feed_messages"), options={"maxFilesPerTrigger": "1"})
    drain(start_archive(records, f"{run}/archive", f"{run}/checkpoint"))
    return read_archive(spark, f"{run}/archive")


ARCHIVE_RAW_MESSAGES_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, try(decode(value)) AS message
FROM feed_messages"""
