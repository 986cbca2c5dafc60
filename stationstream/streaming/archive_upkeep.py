"""Upkeep of the raw archive: few files a day, and the hourly volume of arrivals.

The archiving stream goes on writing small files and keeps its own log of
them.  Upkeep merges a day's files into a table beside the archive and notes
which ones it took.  Merged rows and notes become valid at once, with the next
version of that table, so a reader takes every record either from there or
from a file that is not merged yet.  No file of the archive is changed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationstream.operators.monitor import arrival_volume
from stationstream.session import path_exists, run_folder
from stationstream.sinks.versions import day_name, extend_table, new_run, newest_version, publish, published_days, read_version
from stationstream.sources import tables
from stationstream.sources.topic import read_envelopes
from stationstream.streaming.archive import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, start_archive
from stationstream.streaming.runner import drain

#: A day is merged into one file at the most for each started number of records.
FILE_RECORDS = 50_000
_VOLUME = "topic string, window_start timestamp, messages long, day string"
_SOURCES = "day string, file string"


def merged_table(archive_path: str) -> str:
    return f"{archive_path.rstrip('/')}-merged"


def volume_table(archive_path: str) -> str:
    return f"{archive_path.rstrip('/')}-volume"


def archived_files(spark: SparkSession, archive_path: str) -> dict[str, str]:
    """Every file that the archiving stream has finished, with its day."""
    files = spark.read.parquet(archive_path).inputFiles() if path_exists(spark, archive_path) else []
    return {file: re.search(r"/arrival_date=([^/]+)/", file).group(1) for file in files}


def merged_files(spark: SparkSession, archive_path: str, days: dict[str, str]) -> set[str]:
    """The archive's files whose records the merged ``days`` hold."""
    folders = [f"{merged_table(archive_path)}/sources/{run}" for run in sorted(set(days.values()))]
    rows = spark.read.schema(_SOURCES).parquet(*folders).withColumn("run", F.regexp_extract(F.col("_metadata.file_path"), "/sources/([^/]+)/", 1)).collect() if folders else []
    return {row["file"] for row in rows if days.get(row["day"]) == row["run"]}


def _rows(spark: SparkSession, archive_path: str, version: int, files: list[str], days: set[str] | None = None) -> DataFrame:
    """Merged rows of the ``days`` and those of single files, with their ``day``."""
    schema = T._parse_datatype_string(ARCHIVE_SCHEMA)
    merged = read_version(spark, merged_table(archive_path), schema, version, days)
    if not files:
        return merged
    return merged.unionByName(spark.read.schema(schema).parquet(*files).withColumn("day", day_name("arrival_ts")))


def read_maintained_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Every archived record once, also while the archive is written to or merged."""
    version = newest_version(spark, merged_table(archive_path))
    merged = merged_files(spark, archive_path, published_days(spark, merged_table(archive_path), version))
    left = sorted(archived_files(spark, archive_path).keys() - merged)
    return _rows(spark, archive_path, version, left).select(*ARCHIVE_COLUMNS)


def read_volume(spark: SparkSession, archive_path: str) -> DataFrame:
    """Records per topic and hour, as of the last upkeep."""
    return read_version(spark, volume_table(archive_path), T._parse_datatype_string(_VOLUME)).drop("day")


def maintain_archive(spark: SparkSession, archive_path: str, file_records: int = FILE_RECORDS) -> DataFrame:
    """Merge the days that have new files, and count their hours anew.

    Returns one row per day of the archive: its records and how many files
    held them before and afterwards.  Only days with new files are read.
    """
    table = merged_table(archive_path)
    version = newest_version(spark, table)
    days, files = published_days(spark, table, version), archived_files(spark, archive_path)
    fresh = sorted(files.keys() - merged_files(spark, archive_path, days))
    touched = {files[file] for file in fresh}
    before = file_counts(spark, archive_path, days)
    if fresh:
        rows = _rows(spark, archive_path, version, fresh, touched)
        # The volume comes first: if the run ends here, the next one finds the same new files and counts them again.
        hours = arrival_volume(rows).withColumn("day", day_name("window_start"))
        extend_table(spark, volume_table(archive_path), hours, "day")

        run = new_run()
        parts = rows.groupBy("day").agg(F.ceil(F.count(F.lit(1)) / file_records).alias("parts"))
        dealt = rows.join(F.broadcast(parts), "day").withColumn("part", F.pmod(F.xxhash64("topic", "partition", "offset"), "parts"))
        dealt.repartition("day", "part").drop("part", "parts").write.partitionBy("day").parquet(f"{table}/data/{run}")
        taken = [(day, file) for file, day in sorted(files.items()) if day in touched]
        spark.createDataFrame(taken, _SOURCES).coalesce(1).write.parquet(f"{table}/sources/{run}")
        publish(spark, table, version + 1, {day: own for day, own in days.items() if day not in touched}, run)
    after = file_counts(spark, archive_path, published_days(spark, table))
    added = {day: sum(files[file] == day for file in fresh) for day in touched}
    counts = [(day, before.get(day, 0) + added.get(day, 0), n) for day, n in sorted(after.items())]
    records = read_volume(spark, archive_path).groupBy(day_name("window_start").alias("day")).agg(F.sum("messages").alias("records"))
    found = spark.createDataFrame(counts, "day string, files_before int, files int").join(records, "day")
    return found.select(F.col("day").cast("date").alias("day"), "records", "files_before", "files")


def file_counts(spark: SparkSession, archive_path: str, days: dict[str, str]) -> dict[str, int]:
    """How many merged files each day has."""
    folders = [f"{merged_table(archive_path)}/data/{run}/day={day}" for day, run in days.items()]
    counts = dict.fromkeys(days, 0)
    for file in spark.read.schema(ARCHIVE_SCHEMA).parquet(*folders).inputFiles() if folders else []:
        counts[re.search("/day=([^/]+)/", file).group(1)] += 1
    return counts


def maintain_message_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic hour by hour, merge the archive, and report its days."""
    run = run_folder(spark, "archive")
    records = read_envelopes(spark, tables.table_path(tables_dir, "feed_messages"))
    drain(start_archive(records, f"{run}/archive", f"{run}/checkpoint", hourly=True))
    return maintain_archive(spark, f"{run}/archive")
