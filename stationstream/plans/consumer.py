"""Consumer jobs: the topic parsed into observations, and reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.operators import forecast, ingest, quality, summaries
from stationstream.schemas import OBSERVATION_COLUMNS, READING_KEY, RECORD_KEY
from stationstream.plans.sql_views import (
    OBSERVATION_COLUMN_LIST,
    OBSERVATIONS,
    READINGS,
    RECORDS,
    WIRE_FIELDS,
    utc_text,
    with_,
)
from stationstream.session import run_folder
from stationstream.sinks.tables import read_back
from stationstream.sinks.versions import day_name, extend_table, read_version
from stationstream.sources import tables

OBSERVATION_TABLE_COLUMNS = READING_KEY + ["arrival_ts"] + OBSERVATION_COLUMNS
DEFAULT_REGION = "Port Velmora"


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading on the topic as a typed observation."""
    return ingest.observations(tables.feed_messages(spark, tables_dir))


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_envelopes(tables.feed_messages(spark, tables_dir))


def extend_weather_table(spark: SparkSession, obs: DataFrame, path: str) -> DataFrame:
    """Add observations to the weather table at ``path``, in place of what it
    has of the same records, and return the table."""
    record = F.concat_ws("/", "partition", "offset", "topic")
    extend_table(spark, path, obs.withColumn("record", record).withColumn("day", day_name("arrival_ts")), "record")
    return read_version(spark, path, obs.schema).select(*obs.columns)


def ingest_weather_observations(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Read the topic from its earliest record, parse every envelope, and
    extend the weather table at ``path`` (a new one by default), which keeps
    a partition per arrival date; records that it has already change nothing."""
    return extend_weather_table(spark, observations(spark, tables_dir), path or run_folder(spark, "weather"))


def upgrade_weather_schema(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Read the whole topic again with the second version of the wire schema,
    and replace the rows that the table at ``path`` holds under the first."""
    wide = ingest.wide_observations(tables.feed_messages(spark, tables_dir))
    return extend_weather_table(spark, wide, path or run_folder(spark, "weather"))


def export_weather_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations in the weather store's document form (times as text),
    written as JSON documents."""
    out = run_folder(spark, "weather_documents")
    docs = ingest.weather_documents(observations(spark, tables_dir))
    docs.write.mode("errorifexists").option("ignoreNullFields", "false").json(out)
    return read_back(spark, out, OBSERVATION_COLUMNS, docs.schema, fmt="json")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that give no readings, set aside with their raw value."""
    out = run_folder(spark, "quarantine")
    bad = quality.quarantine_bad_messages(tables.feed_messages(spark, tables_dir), keep_value=True)
    bad.write.mode("errorifexists").parquet(out)
    return read_back(spark, out, ["topic", "partition", "offset", "arrival_ts", "reason"], bad.schema)


def message_quality_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.message_quality_by_topic(tables.feed_messages(spark, tables_dir))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_message_report(tables.feed_messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_message_report(tables.feed_messages(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their region's daily mean temperature (faulty sensors)."""
    obs = ingest.observations_of(
        tables.feed_messages(spark, tables_dir), ["region", "timestamp", "temp"], keep=list(RECORD_KEY), with_pos=True
    )
    return quality.temperature_anomalies(obs)


def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), OBSERVATION_COLUMNS)
    return ingest.dedupe_observations(obs)


def filter_region(spark: SparkSession, tables_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    return ingest.filter_region(observations(spark, tables_dir), region)


def project_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), ["region", "timestamp", "temp"])
    return ingest.project_series(obs)


def region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), ["region"])
    return forecast.region_counts(obs)


def region_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), ["region", "lat", "lon", "timestamp"])
    return forecast.region_coordinates(obs)


def build_forecast_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = ingest.observations_of(
        tables.feed_messages(spark, tables_dir), ["region", "lat", "lon", "timestamp", "temp"]
    )
    return forecast.build_forecast_payloads(obs)


def current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.current_conditions(observations(spark, tables_dir))


def daily_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), ["region", "timestamp", "temp"])
    return summaries.daily_region_summary(obs)


def approx_distinct_regions_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = ingest.explode_readings(
        tables.feed_messages(spark, tables_dir), keep=["topic"], fields=["region_name"]
    )
    return summaries.approx_distinct_regions_per_topic(readings)


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), ["region", "temp"])
    return summaries.approx_temperature_quantiles(obs)




# --- DuckDB statements of what these jobs return ---------------------------


_OBS_KEYED = f'topic, "partition", "offset", pos, arrival_ts, {OBSERVATION_COLUMN_LIST}'

PARSE_ENVELOPES_SQL = with_(READINGS) + (
    'SELECT topic, "partition", "offset", pos, ' + ", ".join(n for n, _ in WIRE_FIELDS) + " FROM readings"
)

INGEST_WEATHER_OBSERVATIONS_SQL = with_(OBSERVATIONS) + f"SELECT {_OBS_KEYED} FROM observations"

FILTER_REGION_SQL = with_(OBSERVATIONS) + (
    f"SELECT {_OBS_KEYED} FROM observations WHERE region = '{DEFAULT_REGION}'"
)

EXPORT_WEATHER_DOCUMENTS_SQL = with_(OBSERVATIONS) + (
    "SELECT " + OBSERVATION_COLUMN_LIST.replace('"sunrise"', f'{utc_text("sunrise")} AS sunrise')
    .replace('"sunset"', f'{utc_text("sunset")} AS sunset')
    .replace('"timestamp"', f'{utc_text(chr(34) + "timestamp" + chr(34))} AS "timestamp"')
    + " FROM observations"
)

QUARANTINE_BAD_MESSAGES_SQL = with_(RECORDS) + """
SELECT topic, "partition", "offset", arrival_ts,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN elems IS NOT NULL AND len(elems) = 0 THEN 'empty_array'
            ELSE 'unparsable' END AS reason
FROM parsed WHERE elems IS NULL OR len(elems) = 0"""

MESSAGE_QUALITY_BY_TOPIC_SQL = with_(READINGS) + """,
rec_stats AS (
  SELECT topic, count(*) AS records,
         count(*) FILTER (WHERE value IS NULL) AS null_values,
         count(*) FILTER (WHERE elems IS NULL OR len(elems) = 0) AS no_readings
  FROM parsed GROUP BY topic
),
read_stats AS (
  SELECT topic, count(*) AS n_readings,
         count(*) FILTER (WHERE region_name IS NULL) AS n_null_region,
         count(*) FILTER (WHERE data_dt IS NULL) AS n_null_time,
         count(*) FILTER (WHERE data_temp IS NULL) AS n_null_temp
  FROM readings GROUP BY topic
)
SELECT r.topic, r.records, r.null_values, r.no_readings,
       coalesce(s.n_readings, 0) AS readings, coalesce(s.n_null_region, 0) AS null_region,
       coalesce(s.n_null_time, 0) AS null_time, coalesce(s.n_null_temp, 0) AS null_temp
FROM rec_stats r LEFT JOIN read_stats s USING (topic)"""

DUPLICATE_MESSAGE_REPORT_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, value
  FROM feed_messages WHERE value IS NOT NULL
),
f AS (
  SELECT *, first_value("partition") OVER w AS fp, first_value("offset") OVER w AS fo,
         first_value(arrival_ts) OVER w AS fa, row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY topic, value ORDER BY arrival_ts, "partition", "offset")
)
SELECT topic, "partition", "offset", arrival_ts, fp AS first_partition, fo AS first_offset,
       (epoch_us(arrival_ts) - epoch_us(fa)) / 1e6 AS delay_s
FROM f WHERE rn > 1"""

LATE_MESSAGE_REPORT_SQL = with_(READINGS) + """,
per_record AS (
  SELECT topic, "partition", "offset", arrival_ts, max(data_dt) AS newest
  FROM readings WHERE data_dt IS NOT NULL GROUP BY ALL
)
SELECT topic, "partition", "offset", arrival_ts, make_timestamp(CAST(newest AS BIGINT) * 1000000) AS newest_reading,
       (epoch_us(arrival_ts) - CAST(newest AS BIGINT) * 1000000) / 1e6 AS lateness_s
FROM per_record WHERE (epoch_us(arrival_ts) - CAST(newest AS BIGINT) * 1000000) / 1e6 > 1200"""

DEDUPE_OBSERVATIONS_SQL = with_(OBSERVATIONS) + (
    f"SELECT {OBSERVATION_COLUMN_LIST}, count(*) AS copies FROM observations GROUP BY ALL"
)

PROJECT_SERIES_SQL = with_(OBSERVATIONS) + (
    f'SELECT region, {utc_text(chr(34) + "timestamp" + chr(34))} AS ds, temp AS y FROM observations'
)

REGION_COUNTS_SQL = with_(OBSERVATIONS) + "SELECT region, count(*) AS observations FROM observations GROUP BY region"

_FIRST_COORDS = """
coords AS (
  SELECT region, lat, lon, "timestamp" AS first_ts FROM (
    SELECT region, lat, lon, "timestamp",
           row_number() OVER (PARTITION BY region ORDER BY "timestamp" NULLS LAST, lat, lon) AS rn
    FROM observations WHERE region IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  ) WHERE rn = 1
)"""

REGION_COORDINATES_SQL = with_(OBSERVATIONS, _FIRST_COORDS) + "SELECT region, lat, lon, first_ts FROM coords"

BUILD_FORECAST_PAYLOADS_SQL = with_(OBSERVATIONS, _FIRST_COORDS) + f""",
series AS (
  SELECT region,
         list({{'ds': {utc_text('"timestamp"')}, 'y': temp}}
              ORDER BY {utc_text('"timestamp"')} NULLS LAST, temp NULLS LAST) AS data
  FROM observations WHERE region IS NOT NULL GROUP BY region
)
SELECT c.region, c.lat AS latitude, c.lon AS longitude, coalesce(s.data, []) AS data
FROM coords c LEFT JOIN series s USING (region)"""

CURRENT_CONDITIONS_SQL = with_(OBSERVATIONS) + """
SELECT region, "timestamp", temp, feels_like, humidity, pressure, wind_speed, wind_deg, main, description, icon,
       topic, "partition", "offset", pos
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY region
    ORDER BY "timestamp" DESC, arrival_ts DESC, topic DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
  FROM observations WHERE region IS NOT NULL AND "timestamp" IS NOT NULL
) WHERE rn = 1"""

DAILY_REGION_SUMMARY_SQL = with_(OBSERVATIONS) + """
SELECT region, CAST("timestamp" AS DATE) AS day, count(*) AS readings,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp
FROM observations WHERE region IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY region, CAST("timestamp" AS DATE)"""

TEMPERATURE_ANOMALIES_SQL = with_(OBSERVATIONS) + """,
rows AS (
  SELECT topic, "partition", "offset", pos, region, "timestamp", temp, CAST("timestamp" AS DATE) AS day
  FROM observations WHERE region IS NOT NULL AND "timestamp" IS NOT NULL AND temp IS NOT NULL
),
stats AS (SELECT region, day, avg(temp) AS m, stddev_pop(temp) AS s FROM rows GROUP BY region, day)
SELECT r.topic, r."partition", r."offset", r.pos, r.region, r."timestamp", r.temp, s.m AS day_mean, s.s AS day_std,
       (r.temp - s.m) / s.s AS z
FROM rows r JOIN stats s USING (region, day)
WHERE s.s > 0 AND abs((r.temp - s.m) / s.s) > 4"""
