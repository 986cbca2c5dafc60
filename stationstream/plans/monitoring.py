"""Arrival-monitoring jobs over the raw topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationstream.operators import acquire, coverage, ingest, monitor
from stationstream.plans.sql_views import READINGS, with_
from stationstream.session import run_folder
from stationstream.sources import tables


def arrival_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.arrival_volume(tables.feed_messages(spark, tables_dir))


def arrival_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.arrival_gaps(tables.feed_messages(spark, tables_dir))


def stale_feed_alerts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return monitor.stale_feed_alerts(tables.feed_messages(spark, tables_dir), as_of=as_of)


def observed_feed_coverage(
    spark: SparkSession,
    tables_dir: str,
    start: str = acquire.PLAN_START,
    end: str = acquire.PLAN_END,
) -> DataFrame:
    """Expected versus received poll cycles per network and UTC day."""
    readings = ingest.explode_readings(
        tables.feed_messages(spark, tables_dir), keep=["topic"], fields=["data_dt"]
    )
    return monitor.observed_feed_coverage(tables.networks(spark, tables_dir), readings, start, end)


def station_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings expected and observed per station and day, to find silent stations."""
    readings = ingest.explode_readings(
        tables.feed_messages(spark, tables_dir), keep=["topic"], fields=["region_name", "lat", "lon", "data_dt"]
    )
    return coverage.station_daily_coverage(tables.networks(spark, tables_dir), tables.stations(spark, tables_dir), readings)


def _feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    """Networks, stations, responses and the times of readings on each topic."""
    readings = ingest.explode_readings(tables.feed_messages(spark, tables_dir), keep=["topic"], fields=["data_dt"])
    return tables.networks(spark, tables_dir), tables.stations(spark, tables_dir), tables.poll_responses(spark, tables_dir), readings


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of poll cycles that never reached its topic, and why."""
    return coverage.feed_outages(*_feed(spark, tables_dir))


def plan_repair_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests that would complete the missing cycles, written as a table."""
    plan, out = coverage.plan_repair_requests(*_feed(spark, tables_dir)), run_folder(spark, "repair_plan")
    plan.write.parquet(out)
    return spark.read.schema(plan.schema).parquet(out)


# --- DuckDB statements of what these jobs return ---------------------------

_ARRIVALS = "arr AS (SELECT topic, timezone('UTC', arrival_ts) AS a FROM feed_messages)"

ARRIVAL_VOLUME_SQL = "WITH " + _ARRIVALS + """
SELECT topic, make_timestamp(epoch_us(a) - epoch_us(a) % 3600000000) AS window_start, count(*) AS messages
FROM arr GROUP BY ALL"""

ARRIVAL_GAPS_SQL = "WITH " + _ARRIVALS + """,
prev AS (SELECT topic, a, lag(a) OVER (PARTITION BY topic ORDER BY a) AS p FROM arr)
SELECT topic, p AS prev_ts, a AS arrival_ts, (epoch_us(a) - epoch_us(p)) / 1e6 AS gap_s
FROM prev WHERE p IS NOT NULL AND (epoch_us(a) - epoch_us(p)) / 1e6 > 1200"""

STALE_FEED_ALERTS_SQL = "WITH " + _ARRIVALS + """,
last AS (SELECT topic, max(a) AS last_seen FROM arr GROUP BY topic),
m AS (SELECT max(a) AS as_of FROM arr)
SELECT topic, last_seen, (epoch_us(as_of) - epoch_us(last_seen)) / 1e6 AS silent_s
FROM last, m WHERE (epoch_us(as_of) - epoch_us(last_seen)) / 1e6 > 1200"""

TICKS_CTE = """
nets AS (
  SELECT network_id, topic, lags_s, CAST(poll_every_s AS BIGINT) AS p,
         greatest(epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00'), epoch_us(active_from)) AS lo,
         CASE WHEN active_to IS NULL THEN epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00')
              ELSE least(epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00'), epoch_us(active_to)) END AS hi
  FROM networks WHERE poll_every_s > 0
),
ticks AS (
  SELECT network_id, topic, lags_s,
         unnest(generate_series((lo + p * 1000000 - 1) // (p * 1000000) * p, (hi - 1) // (p * 1000000) * p, p))
           AS tick
  FROM nets
)"""

OBSERVED_FEED_COVERAGE_SQL = with_(READINGS, TICKS_CTE) + """,
seen AS (SELECT DISTINCT topic, CAST(data_dt AS BIGINT) AS tick FROM readings WHERE data_dt IS NOT NULL),
j AS (
  SELECT t.network_id, t.topic, CAST(make_timestamp(t.tick * 1000000) AS DATE) AS day,
         s.tick IS NOT NULL AS got
  FROM ticks t LEFT JOIN seen s ON s.topic = t.topic AND s.tick = t.tick
)
SELECT network_id, topic, day, count(*) AS expected, count(*) FILTER (WHERE got) AS received,
       CAST(count(*) FILTER (WHERE got) AS DOUBLE) / count(*) AS coverage
FROM j GROUP BY network_id, topic, day"""
