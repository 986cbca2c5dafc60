"""Producer jobs: request plans, the cycle gate, envelopes and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.functions.flatten import FLAT_PAIRS_SCHEMA, flatten_json_column, wide_table
from stationstream.functions.flatten import flatten_response_struct as struct_fields
from stationstream.operators import acquire, quality
from stationstream.schemas import OBSERVATION_COLUMNS
from stationstream.plans.monitoring import TICKS_CTE
from stationstream.plans.sql_views import with_
from stationstream.session import run_folder
from stationstream.sinks.tables import read_back
from stationstream.sinks.versions import day_name, extend_table, read_version
from stationstream.sinks.topic import cycle_dates, envelope_schema, publish_envelopes
from stationstream.sources import tables

PLAN_COLUMNS = ["network_id", "station_id", "cycle_epoch", "lag_s", "dt", "url"]
ENVELOPE_COLUMNS = ["network_id", "cycle_epoch", "topic", "readings", "value"]
BACKFILL_KEY = ["network_id", "cycle_epoch", "pos"]


def plan_poll_requests(
    spark: SparkSession,
    tables_dir: str,
    start: str = acquire.PLAN_START,
    end: str = acquire.PLAN_END,
    base_url: str = acquire.DEFAULT_BASE_URL,
) -> DataFrame:
    """Every provider request of every network in [start, end), written as
    the request-plan table (partitioned by network)."""
    plan = acquire.plan_poll_requests(
        tables.networks(spark, tables_dir), tables.stations(spark, tables_dir), start, end, base_url
    )
    out = run_folder(spark, "request_plan")
    plan.write.mode("errorifexists").partitionBy("network_id").parquet(out)
    return read_back(spark, out, PLAN_COLUMNS, plan.schema)


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        tables.poll_responses(spark, tables_dir),
        tables.stations(spark, tables_dir),
        tables.networks(spark, tables_dir),
    )


def materialized_choice(spark: SparkSession, responses: DataFrame, folder: str) -> DataFrame:
    """The chosen response per request, computed once and written as a table.

    The cycle report, the rejected cycles and the envelopes all start from
    it; reading the written table cuts the lineage, so the aggregate over
    every response body runs once, and the report reads only key columns.
    """
    acquire.chosen_responses(responses).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def publish_complete_cycles(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Gate cycles, publish one envelope per accepted cycle to the topic
    stand-in (skipping cycles already published), and write the rejected
    cycles with their failed and missing counts.  Returns the envelopes."""
    responses, stations, networks = _inputs(spark, tables_dir)
    run = run_folder(spark, "publish")
    topic_path = topic_path or f"{run}/topic"
    chosen = materialized_choice(spark, responses, f"{run}/chosen")
    envelopes = acquire.publish_complete_cycles(responses, stations, networks, chosen)
    rejected = acquire.rejected_cycles(responses, stations, networks, chosen)
    rejected.write.mode("errorifexists").parquet(f"{run}/rejected")
    cycles = acquire.accepted_cycles(responses, stations, networks, chosen)
    publish_envelopes(spark, envelopes, topic_path, dates=cycle_dates(cycles))
    published = spark.read.schema(envelope_schema(envelopes)).parquet(topic_path)
    return published.select(
        "network_id", "cycle_epoch", "topic", "readings", F.col("value").cast("string").alias("value")
    )


def backfill_observations_from_responses(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Observations of accepted cycles rebuilt from stored responses, added to
    the weather table at ``path`` (a new one by default), where they replace
    earlier output for the same cycles."""
    responses, stations, networks = _inputs(spark, tables_dir)
    path = path or run_folder(spark, "backfill")
    chosen = materialized_choice(spark, responses, run_folder(spark, "backfill-chosen"))
    obs = acquire.backfill_observations(responses, stations, networks, chosen)
    cycle, day = F.concat_ws("/", "network_id", "cycle_epoch"), day_name(F.timestamp_seconds("cycle_epoch"))
    extend_table(spark, path, obs.withColumn("cycle", cycle).withColumn("day", day), "cycle")
    return read_version(spark, path, obs.schema).select(*BACKFILL_KEY, *OBSERVATION_COLUMNS)


def cycle_completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acquire.cycle_completeness_report(*_inputs(spark, tables_dir))


def keep_complete_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acquire.keep_complete_pairs(
        tables.poll_responses(spark, tables_dir), tables.networks(spark, tables_dir)
    )


def station_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acquire.station_failure_rates(tables.poll_responses(spark, tables_dir))


def rate_limit_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acquire.rate_limit_bursts(tables.poll_responses(spark, tables_dir))


def flatten_response_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses flattened exactly, as (request_id, key, value_json)."""
    ok = tables.poll_responses(spark, tables_dir).where(F.col("status") == 200)
    return flatten_json_column(ok)


def provider_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the provider sends, since when, and what of it the wire schema loses."""
    ok = tables.poll_responses(spark, tables_dir).where(F.col("status") == 200)
    # The fetch time takes the place of the id, so that it need not be joined to every value.
    pairs = flatten_json_column(ok.select(F.unix_micros("fetched_at").alias("fetched"), "body"), "fetched")
    return quality.provider_schema_drift(pairs.withColumn("fetched_at", F.timestamp_micros("request_id")))


def flatten_responses_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that successful responses have, as one table with a column
    for each: a number if all its values are, else text."""
    out = run_folder(spark, "responses_wide")
    flatten_response_json(spark, tables_dir).write.parquet(f"{out}/pairs")
    wide = wide_table(spark.read.schema(FLAT_PAIRS_SCHEMA).parquet(f"{out}/pairs"), "request_id")
    wide.write.parquet(f"{out}/table")
    return spark.read.schema(wide.schema).parquet(f"{out}/table")


def flatten_response_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses parsed with the known schema into wire fields."""
    ok = tables.poll_responses(spark, tables_dir).where(F.col("status") == 200)
    return struct_fields(ok, "body", keep=["request_id"])


def validate_station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_station_catalog(
        tables.stations(spark, tables_dir), tables.networks(spark, tables_dir)
    )


def region_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.region_name_variants(tables.stations(spark, tables_dir))


# --- DuckDB statements of what these jobs return ---------------------------

_URL_NUMBER = "regexp_replace(CAST({x} AS VARCHAR), '\\.0$', '')"

PLAN_POLL_REQUESTS_SQL = with_(TICKS_CTE) + f""",
lagged AS (SELECT network_id, tick, unnest(list_distinct(lags_s)) AS lag FROM ticks)
SELECT s.network_id, s.station_id, l.tick AS cycle_epoch, CAST(l.lag AS INTEGER) AS lag_s, l.tick - l.lag AS dt,
       '{acquire.DEFAULT_BASE_URL}?lat=' || {_URL_NUMBER.format(x='s.latitude')}
       || '&lon=' || {_URL_NUMBER.format(x='s.longitude')}
       || '&units=metric&dt=' || CAST(l.tick - l.lag AS VARCHAR) AS url
FROM stations s JOIN lagged l ON l.network_id = s.network_id"""

CHOSEN_CTE = """
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, cycle_epoch, lag_s
                                 ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM poll_responses
  ) WHERE rn = 1
),
graded AS (
  SELECT *, coalesce(status = 200, false)
            AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM chosen
),
lags AS (SELECT network_id, list_distinct(lags_s) AS lags FROM networks)"""

CYCLE_COMPLETENESS_REPORT_SQL = "WITH " + CHOSEN_CTE + """,
cycles AS (SELECT DISTINCT network_id, cycle_epoch FROM poll_responses),
n_st AS (SELECT network_id, count(*) AS n FROM stations GROUP BY network_id),
wanted AS (
  SELECT c.network_id, c.cycle_epoch, s.station_id, unnest(l.lags) AS lag_s
  FROM cycles c JOIN stations s ON s.network_id = c.network_id JOIN lags l ON l.network_id = c.network_id
),
m AS (
  SELECT w.*, j.request_id IS NOT NULL AS present, coalesce(j.ok, false) AS ok
  FROM wanted w LEFT JOIN graded j
    ON j.station_id = w.station_id AND j.network_id = w.network_id
   AND j.cycle_epoch = w.cycle_epoch AND j.lag_s = w.lag_s
),
per_station AS (
  SELECT network_id, cycle_epoch, station_id, bool_and(ok) AS complete FROM m GROUP BY ALL
),
per_cycle AS (
  SELECT network_id, cycle_epoch, count(*) AS expected, count(*) FILTER (WHERE ok) AS ok,
         count(*) FILTER (WHERE present AND NOT ok) AS failed, count(*) FILTER (WHERE NOT present) AS missing
  FROM m GROUP BY ALL
),
complete AS (
  SELECT network_id, cycle_epoch, count(*) FILTER (WHERE complete) AS k FROM per_station GROUP BY ALL
)
SELECT c.network_id, c.cycle_epoch,
       CAST(coalesce(p.expected, 0) AS INTEGER) AS expected, CAST(coalesce(p.ok, 0) AS INTEGER) AS ok,
       CAST(coalesce(p.failed, 0) AS INTEGER) AS failed, CAST(coalesce(p.missing, 0) AS INTEGER) AS missing,
       CAST(coalesce(k.k, n.n, 0) AS INTEGER) AS complete_stations,
       coalesce(k.k, n.n, 0) = coalesce(n.n, 0) AND coalesce(p.expected, 0) > 0 AS accepted
FROM cycles c
LEFT JOIN per_cycle p USING (network_id, cycle_epoch)
LEFT JOIN complete k USING (network_id, cycle_epoch)
LEFT JOIN n_st n ON n.network_id = c.network_id"""

KEEP_COMPLETE_PAIRS_SQL = "WITH " + CHOSEN_CTE + """,
listed AS (
  SELECT j.*, len(l.lags) AS n_lags FROM graded j JOIN lags l ON l.network_id = j.network_id
  WHERE list_contains(l.lags, j.lag_s)
),
pairs AS (
  SELECT station_id, cycle_epoch FROM listed GROUP BY station_id, cycle_epoch
  HAVING count(*) FILTER (WHERE ok) = any_value(n_lags)
)
SELECT request_id, network_id, station_id, cycle_epoch, lag_s, dt, body
FROM listed JOIN pairs USING (station_id, cycle_epoch)"""

STATION_FAILURE_RATES_SQL = """
WITH per_net AS (SELECT station_id, network_id, count(*) AS c FROM poll_responses GROUP BY ALL),
top AS (
  SELECT station_id, network_id FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY c DESC, network_id) AS rn FROM per_net
  ) WHERE rn = 1
)
SELECT p.station_id, t.network_id, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS failed,
       count(*) FILTER (WHERE status IS NULL) AS raised,
       CAST(count(*) FILTER (WHERE status = 200) AS DOUBLE) / count(*) AS ok_share
FROM poll_responses p JOIN top t USING (station_id) GROUP BY p.station_id, t.network_id"""

RATE_LIMIT_BURSTS_SQL = """
SELECT network_id, make_timestamp((cycle_epoch - cycle_epoch % 3600) * 1000000) AS hour_start,
       count(*) FILTER (WHERE status = 429) AS throttled, count(*) AS requests
FROM poll_responses GROUP BY ALL HAVING count(*) FILTER (WHERE status = 429) > 0"""

VALIDATE_STATION_CATALOG_SQL = """
SELECT station_id, network_id, 'unknown_network' AS rule FROM stations
WHERE network_id NOT IN (SELECT network_id FROM networks)
UNION ALL
SELECT station_id, network_id, 'bad_coordinates' FROM stations
WHERE latitude IS NULL OR longitude IS NULL OR NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180)
UNION ALL
SELECT station_id, network_id, 'untrimmed_name' FROM stations WHERE regexp_matches(name, '^\\s|\\s$')
UNION ALL
SELECT station_id, network_id, 'duplicate_name' FROM (
  SELECT *, count(*) OVER (PARTITION BY network_id, name) AS k FROM stations) WHERE k > 1
UNION ALL
SELECT station_id, network_id, 'duplicate_position' FROM (
  SELECT *, count(*) OVER (PARTITION BY network_id, list_pos) AS k FROM stations) WHERE k > 1"""

REGION_NAME_VARIANTS_SQL = """
WITH n AS (SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS normalized, name FROM stations)
SELECT normalized, list(DISTINCT name ORDER BY name) AS variants, count(*) AS stations
FROM n GROUP BY normalized HAVING count(DISTINCT name) >= 2"""
