"""The lasting weather table, extended by topic records and by stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.operators import acquire, history, ingest
from stationstream.session import run_folder
from stationstream.sinks.versions import extend_table, newest_version, read_version
from stationstream.sources import tables


def add_records(spark: SparkSession, path: str, records: DataFrame) -> int:
    """Extend the table at ``path`` by topic records; backfilled readings that they deliver give way.  Returns the table's version."""
    # A new table has no backfilled readings, and looking for them would parse every record again.
    settle = history.topic_first if newest_version(spark, path) else None
    return extend_table(spark, path, history.from_topic(ingest.observations(records)), "unit", settle)


def add_responses(spark: SparkSession, path: str, responses: DataFrame, stations: DataFrame, networks: DataFrame) -> int:
    """Extend the table by the complete poll cycles of stored responses, as far as the topic did not deliver them.

    A cycle that comes again replaces its earlier readings.  These were taken
    on its day or, with a lag, on the day before.
    """
    chosen = run_folder(spark, "history-chosen")
    acquire.chosen_responses(responses).write.parquet(chosen)
    rows = history.from_responses(acquire.backfill_observations(responses, stations, networks, spark.read.parquet(chosen)), networks)
    cycle = F.to_date(F.timestamp_seconds(F.element_at(F.split("unit", "/"), -1).cast("long")))
    return extend_table(spark, path, rows, "unit", history.topic_first, F.array(cycle.cast("string"), F.date_sub(cycle, 1).cast("string")))


def read_history(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as it is now, or as it was in an earlier version."""
    observed = ingest.project_observations(spark.createDataFrame([], ingest.WIRE_READING)).schema
    schema = spark.createDataFrame([], "source string, topic string").schema
    for field in observed.fields:
        schema = schema.add(field)
    return read_version(spark, path, schema, version).select(*history.HISTORY_COLUMNS)


def complete_weather_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Everything the topic delivered, and the readings of stored responses that an outage kept off it."""
    path = path or f"{run_folder(spark, 'history')}/weather"
    add_records(spark, path, tables.feed_messages(spark, tables_dir))
    add_responses(spark, path, tables.poll_responses(spark, tables_dir), tables.stations(spark, tables_dir), tables.networks(spark, tables_dir))
    return read_history(spark, path)
