"""Reading the feed's tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` inside the
tables folder.  Reads are lazy; Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationstream.session import ensure_utc, spread

TABLES = (
    "networks",
    "stations",
    "poll_responses",
    "feed_messages",
    "forecast_replies",
    "stored_predictions",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one table of the feed from ``tables_dir``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "networks")


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def poll_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider responses; bodies are parsed downstream, so a coarse scan is spread."""
    return spread(read_table(spark, tables_dir, "poll_responses"))


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records; envelopes are parsed downstream, so a coarse scan is spread."""
    return spread(read_table(spark, tables_dir, "feed_messages"))


def forecast_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast replies; bodies are parsed downstream, so a coarse scan is spread."""
    return spread(read_table(spark, tables_dir, "forecast_replies"))


def stored_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_predictions")


def scan_stations(spark: SparkSession, path: str) -> DataFrame:
    """Load a station catalog kept as one multi-line JSON array of
    ``{name, latitude, longitude}`` objects; file order becomes ``list_pos``
    and ``station_id``."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    )
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(
        F.posexplode(F.from_json("value", T.ArrayType(schema))).alias("list_pos", "s")
    )
    return parsed.select(
        F.col("list_pos").cast("long").alias("station_id"),
        "s.name",
        "s.latitude",
        "s.longitude",
        F.col("list_pos").cast("int").alias("list_pos"),
    )
