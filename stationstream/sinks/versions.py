"""Lasting tables that many runs extend, each run as one new version.

A table is a folder of day partitions.  A run writes the days that it changes
beside the old ones and then publishes a list of which days count, as one
file: readers see all of a run or nothing of it, and a run that fails leaves
no trace in the table.  Nothing is ever deleted, so a reader can finish what
it began.  One run at a time may write.

``data/<run>/day=<day>`` holds rows, ``versions/version=<n>`` the days of
version n with the run that wrote each last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationstream.functions.times import utc_day
from stationstream.session import path_exists, run_folder

#: Partition of rows without a time.
NO_DAY = "none"


def day_name(ts: Column | str) -> Column:
    """The partition of a row by the UTC date of ``ts``."""
    return F.coalesce(utc_day(ts).cast("string"), F.lit(NO_DAY))


def new_run() -> str:
    """A name for the folder of a run that is about to write."""
    return uuid.uuid4().hex


def newest_version(spark: SparkSession, path: str) -> int:
    """The last published version, 0 for a table without any."""
    if not path_exists(spark, f"{path}/versions"):
        return 0
    return spark.read.schema("day string, run string, version long").parquet(f"{path}/versions").agg(F.max("version")).first()[0] or 0


def published_days(spark: SparkSession, path: str, version: int | None = None) -> dict[str, str]:
    """The days of a version (the newest by default), each with the run that wrote it."""
    version = newest_version(spark, path) if version is None else version
    if not version:
        return {}
    days = spark.read.schema("day string, run string").parquet(f"{path}/versions/version={version}")
    return {row["day"]: row["run"] for row in days.collect()}


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None, days: set[str] | None = None) -> DataFrame:
    """The table's rows with their ``day``, in all or only some ``days``; other days' files are not opened."""
    folders = [f"{path}/data/{run}/day={day}" for day, run in published_days(spark, path, version).items() if days is None or day in days]
    full = T.StructType([f for f in schema.fields if f.name != "day"] + [T.StructField("day", T.StringType())])
    if not folders:
        return spark.createDataFrame([], full)
    # The days' folders lie below different runs, so each row's day is read off its file.
    rows = spark.read.schema(T.StructType(full.fields[:-1])).parquet(*folders)
    return rows.select("*", F.regexp_extract(F.col("_metadata.file_path"), "/day=([^/]+)/[^/]*$", 1).alias("day"))


def extend_table(spark: SparkSession, path: str, rows: DataFrame, unit: str, settle: Callable[[DataFrame], DataFrame] | None = None, also: Column | None = None) -> int:
    """Merge ``rows``, which have a ``day``, into the table at ``path``; returns its version afterwards.

    Rows belong together by their ``unit``: a unit that comes again replaces
    what the table has of it, in the days of ``rows`` and those that the
    array ``also`` names.  ``settle`` then decides what stays of each day.
    Days that end up as they were are not written, so the same rows again
    give no new version.
    """
    path, version, run = path.rstrip("/"), newest_version(spark, path.rstrip("/")), new_run()
    settle, target = settle or (lambda merged: merged), f"{path}/data/{run}"
    if not version:
        settle(rows).write.partitionBy("day").parquet(target)
        return publish(spark, path, 1, {}, run)
    staged = run_folder(spark, "extend-table")
    rows.write.parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    touched = F.array("day") if also is None else F.array_union(F.array("day"), also)
    days = {row["day"] for row in rows.select(F.explode(touched).alias("day")).distinct().collect()}
    old = read_version(spark, path, rows.schema, version, days).select(*rows.columns)
    merged = settle(old.join(rows.select(unit).distinct(), unit, "left_anti").select(*rows.columns).unionByName(rows)).persist()
    try:
        changed = changed_days(old, merged)
        if not changed:
            return version
        merged.where(F.col("day").isin(changed)).repartition("day", unit).write.partitionBy("day").parquet(target)
    finally:
        merged.unpersist()
    return publish(spark, path, version + 1, {day: n for day, n in published_days(spark, path, version).items() if day not in changed}, run)


def publish(spark: SparkSession, path: str, version: int, kept: dict[str, str], run: str) -> int:
    """Make a version of the ``kept`` days and those that ``run`` wrote.  It is one file, which appears at once."""
    written = spark.read.schema("day string").option("basePath", f"{path}/data/{run}").parquet(f"{path}/data/{run}").distinct().collect()
    days = sorted((kept | {row["day"]: run for row in written}).items())
    spark.createDataFrame(days, "day string, run string").coalesce(1).write.mode("append").parquet(f"{path}/versions/version={version}")
    return version


def changed_days(old: DataFrame, new: DataFrame) -> list[str]:
    """Days whose rows differ, repeats counted, told by their number and the sum of two hashes."""
    def digests(rows: DataFrame, name: str) -> DataFrame:
        columns = [F.col(column) for column in sorted(rows.columns)]
        parts = (F.xxhash64(*columns), F.hash(*columns).cast("long"))
        return rows.groupBy("day").agg(F.struct(F.count(F.lit(1)), *[F.sum(part.cast("decimal(38,0)")) for part in parts]).alias(name))

    both = digests(old, "before").join(digests(new, "after"), "day", "full_outer")
    return [row["day"] for row in both.where(~F.col("before").eqNullSafe(F.col("after"))).select("day").collect()]
