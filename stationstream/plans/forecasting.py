"""Forecast jobs over the observations on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationstream.operators import forecast, ingest, intervals
from stationstream.plans.sql_views import OBSERVATIONS, with_
from stationstream.session import run_folder
from stationstream.sources import tables

_SERIES = ["region", "timestamp", "temp"]


def next_two_hours_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight 15-minute steps after each region's latest observation, from a
    least-squares trend over all its observations."""
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), _SERIES)
    return forecast.forecast_temperature(obs)


def forecast_per_arrival_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's per-micro-batch forecast, one batch per arrival hour."""
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), _SERIES, keep=["arrival_ts"])
    return forecast.forecast_per_arrival_hour(obs)


def written_point_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's readings summed per region and time, written because a
    backtest reads them more than once and the feed should be parsed once."""
    points = forecast.point_sums(ingest.observations_of(tables.feed_messages(spark, tables_dir), _SERIES))
    out = run_folder(spark, "point_sums")
    points.write.mode("errorifexists").parquet(out)
    return spark.read.schema(points.schema).parquet(out)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling-origin backtest of the baseline: each hour's past six hours."""
    return forecast.trend_backtest(written_point_sums(spark, tables_dir))


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts with a 90 % interval at every hour of the feed, beside what was observed later."""
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), _SERIES)
    return intervals.forecast_intervals(forecast.point_sums(obs))


def forecast_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest of the learned seasonal model against the baseline trend on
    the same rolling origins, to choose the consumer's model per region."""
    return forecast.model_comparison(written_point_sums(spark, tables_dir))


def forecast_learned_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend + daily-harmonic regression per region, fitted on its history."""
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), _SERIES)
    return forecast.forecast_learned_model(obs)


# --- DuckDB statements of what these jobs return ---------------------------


_TREND = """
SELECT {keys}, make_timestamp(t_last + k * 900000000) AS "timestamp",
       ym + b * ((t_last / 1e6 - xm) + 900.0 * k) AS temperature
FROM (
  SELECT {keys}, max(us) AS t_last, avg(us / 1e6) AS xm, avg(y) AS ym,
         CASE WHEN count(DISTINCT us) = 1 THEN 0.0 ELSE regr_slope(y, us / 1e6) END AS b
  FROM pts GROUP BY {keys}
) fit, range(1, 9) steps(k)"""

NEXT_TWO_HOURS_FORECAST_SQL = with_(OBSERVATIONS) + """,
pts AS (
  SELECT region, epoch_us("timestamp") AS us, temp AS y FROM observations
  WHERE region IS NOT NULL AND "timestamp" IS NOT NULL AND temp IS NOT NULL
)""" + _TREND.format(keys="region")

FORECAST_PER_ARRIVAL_HOUR_SQL = with_(OBSERVATIONS) + """,
pts AS (
  SELECT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMP '2026-03-02 00:00:00')) / 3600000000) AS BIGINT)
           AS batch_id,
         region, epoch_us("timestamp") AS us, temp AS y FROM observations
  WHERE region IS NOT NULL AND "timestamp" IS NOT NULL AND temp IS NOT NULL
)""" + _TREND.format(keys="batch_id, region")

FORECAST_BACKTEST_SQL = with_(OBSERVATIONS) + """,
clean AS (
  SELECT region, "timestamp" AS ts, temp FROM observations
  WHERE region IS NOT NULL AND "timestamp" IS NOT NULL AND temp IS NOT NULL
),
rep AS (
  SELECT region, epoch_us(ts) AS us, temp AS y,
         epoch_us(ts) - epoch_us(ts) % 3600000000 + h * 3600000000 AS origin
  FROM clean, range(1, 7) hours(h)
),
pred AS (
  SELECT region, origin, make_timestamp(t_last + k * 900000000) AS ts,
         ym + b * ((t_last / 1e6 - xm) + 900.0 * k) AS temperature
  FROM (
    SELECT region, origin, max(us) AS t_last, avg(us / 1e6) AS xm, avg(y) AS ym,
           CASE WHEN count(DISTINCT us) = 1 THEN 0.0 ELSE regr_slope(y, us / 1e6) END AS b
    FROM rep GROUP BY region, origin
  ) fit, range(1, 9) steps(k)
),
seen AS (SELECT region, ts, avg(temp) AS observed FROM clean GROUP BY region, ts)
SELECT region, count(DISTINCT origin) AS origins, count(*) AS points, avg(abs(temperature - observed)) AS mae
FROM pred JOIN seen USING (region, ts) GROUP BY region"""
