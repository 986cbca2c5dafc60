"""Prediction-store jobs: routing, decoding and applying forecast replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationstream.operators import ingest, predictions
from stationstream.plans.sql_views import OBSERVATIONS, utc_text, with_
from stationstream.session import run_folder
from stationstream.sources import tables

STORE_COLUMNS = ["doc_id", "region", "timestamp", "temperature", "lower", "upper"]


def route_forecast_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route replies to 'ok' or 'failed'; failed ones are written, with
    their bodies, to a side table."""
    replies = tables.forecast_replies(spark, tables_dir)
    out = run_folder(spark, "failed_replies")
    predictions.failed_replies(replies).write.mode("errorifexists").parquet(out)
    return predictions.route_forecast_replies(replies)


def decode_forecast_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions.decode_forecast_replies(tables.forecast_replies(spark, tables_dir))


def match_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = predictions.decode_forecast_replies(tables.forecast_replies(spark, tables_dir))
    return predictions.match_predictions(decoded, tables.stored_predictions(spark, tables_dir))


def apply_replies(stored: DataFrame, replies: DataFrame) -> DataFrame:
    incoming = predictions.incoming_elements(predictions.decode_forecast_replies(replies))
    return predictions.apply_predictions(stored, incoming)


def apply_forecast_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert successful replies into the store, written as a new table
    (never over its input); failed replies go to a side table."""
    replies = tables.forecast_replies(spark, tables_dir)
    stored = tables.stored_predictions(spark, tables_dir)
    run = run_folder(spark, "predictions")
    predictions.failed_replies(replies).write.mode("errorifexists").parquet(f"{run}/failed")
    apply_replies(stored, replies).write.mode("errorifexists").parquet(f"{run}/store")
    return spark.read.parquet(f"{run}/store").select(*STORE_COLUMNS)


def upsert_effects_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = predictions.decode_forecast_replies(tables.forecast_replies(spark, tables_dir))
    return predictions.upsert_effects_by_batch(
        tables.stored_predictions(spark, tables_dir), predictions.incoming_elements(decoded)
    )


def prediction_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions.prediction_conflicts(tables.stored_predictions(spark, tables_dir))


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = ingest.observations_of(tables.feed_messages(spark, tables_dir), ["region", "timestamp", "temp"])
    return predictions.prediction_accuracy(
        tables.stored_predictions(spark, tables_dir), ingest.project_series(obs)
    )


def forecast_error_by_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far ahead the forecast service can be trusted, per region."""
    return predictions.forecast_error_by_lead_time(
        predictions.decode_forecast_replies(tables.forecast_replies(spark, tables_dir)),
        ingest.observations_of(tables.feed_messages(spark, tables_dir), ["region", "timestamp", "temp"]),
    )


# --- DuckDB statements of what these jobs return ---------------------------

_DOUBLE = "CASE WHEN json_type(it, '$.{f}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(it, '$.{f}') AS DOUBLE) END"
_TEXT = (
    "CASE WHEN json_type(it, '$.{f}') = 'VARCHAR' THEN json_extract_string(it, '$.{f}') "
    "WHEN json_type(it, '$.{f}') = 'NULL' THEN NULL ELSE CAST(json_extract(it, '$.{f}') AS VARCHAR) END"
)

DECODED_CTE = f"""
ok AS (
  SELECT reply_id, batch_id, timezone('UTC', sent_at) AS sent_at, region, body
  FROM forecast_replies
  WHERE status = 200
    AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
    AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.predictions') = 'ARRAY' END, false)
),
items AS (SELECT *, json_extract(body, '$.predictions[*]') AS its FROM ok),
ex AS (
  SELECT reply_id, batch_id, sent_at, region, its, unnest(generate_series(1, len(its))) AS i
  FROM items WHERE len(its) > 0
),
el AS (SELECT reply_id, batch_id, sent_at, region, CAST(i - 1 AS INTEGER) AS pos, its[i] AS it FROM ex),
decoded AS (
  SELECT reply_id, pos, batch_id, sent_at, region,
         {_TEXT.format(f='timestamp')} AS "timestamp",
         {_DOUBLE.format(f='temperature')} AS temperature,
         {_DOUBLE.format(f='lower')} AS lower,
         {_DOUBLE.format(f='upper')} AS upper
  FROM el WHERE json_type(it) = 'OBJECT'
)"""

DECODE_FORECAST_REPLIES_SQL = "WITH " + DECODED_CTE + " SELECT * FROM decoded"

ROUTE_FORECAST_REPLIES_SQL = """
SELECT reply_id, batch_id, region, CASE WHEN status = 200 THEN 'ok' ELSE 'failed' END AS route
FROM forecast_replies"""

MATCH_PREDICTIONS_SQL = "WITH " + DECODED_CTE + """,
counts AS (SELECT region, "timestamp", count(*) AS n FROM stored_predictions GROUP BY region, "timestamp")
SELECT d.reply_id, d.pos, d.region, d."timestamp", coalesce(c.n, 0) AS stored
FROM decoded d LEFT JOIN counts c ON c.region = d.region AND c."timestamp" = d."timestamp\""""

_INCOMING = """,
inc AS (SELECT * FROM decoded WHERE region IS NOT NULL AND "timestamp" IS NOT NULL)"""

UPSERT_EFFECTS_BY_BATCH_SQL = "WITH " + DECODED_CTE + _INCOMING + """,
bk AS (SELECT DISTINCT batch_id, region, "timestamp" FROM inc),
fb AS (SELECT region, "timestamp", min(batch_id) AS first_batch FROM bk GROUP BY region, "timestamp"),
counts AS (SELECT region, "timestamp", count(*) AS n FROM stored_predictions GROUP BY region, "timestamp"),
j AS (
  SELECT bk.batch_id, coalesce(c.n, 0) AS n, fb.first_batch
  FROM bk JOIN fb USING (region, "timestamp")
  LEFT JOIN counts c ON c.region = bk.region AND c."timestamp" = bk."timestamp"
)
SELECT batch_id, count(*) AS keys,
       count(*) FILTER (WHERE n = 0 AND first_batch = batch_id) AS inserted,
       sum(n + CASE WHEN n = 0 AND first_batch < batch_id THEN 1 ELSE 0 END) AS updated_rows
FROM j GROUP BY batch_id"""

APPLY_FORECAST_REPLIES_SQL = "WITH " + DECODED_CTE + _INCOMING + """,
ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY region, "timestamp" ORDER BY batch_id, sent_at, reply_id, pos) AS rf,
    row_number() OVER (PARTITION BY region, "timestamp"
                       ORDER BY batch_id DESC, sent_at DESC, reply_id DESC, pos DESC) AS rl
  FROM inc
),
keys AS (
  SELECT f.region, f."timestamp", f.lower, f.upper, l.temperature
  FROM (SELECT * FROM ordered WHERE rf = 1) f
  JOIN (SELECT * FROM ordered WHERE rl = 1) l USING (region, "timestamp")
)
SELECT s.doc_id, s.region, s."timestamp",
       CASE WHEN k.region IS NOT NULL THEN k.temperature ELSE s.temperature END AS temperature,
       s.lower, s.upper
FROM stored_predictions s LEFT JOIN keys k ON s.region = k.region AND s."timestamp" = k."timestamp"
UNION ALL
SELECT substr(sha256(k.region || chr(0) || k."timestamp"), 1, 24), k.region, k."timestamp", k.temperature,
       k.lower, k.upper
FROM keys k
WHERE NOT EXISTS (
  SELECT 1 FROM stored_predictions s WHERE s.region = k.region AND s."timestamp" = k."timestamp")"""

PREDICTION_CONFLICTS_SQL = """
SELECT region, "timestamp", count(*) AS rows, count(DISTINCT temperature) AS temperatures,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM stored_predictions GROUP BY region, "timestamp" HAVING count(*) >= 2"""

PREDICTION_ACCURACY_SQL = with_(OBSERVATIONS) + f""",
seen AS (
  SELECT region, {utc_text('"timestamp"')} AS ds, avg(temp) AS observed FROM observations
  WHERE region IS NOT NULL AND "timestamp" IS NOT NULL AND temp IS NOT NULL GROUP BY ALL
)
SELECT s.doc_id, s.region, s."timestamp", s.temperature, o.observed,
       s.temperature - o.observed AS error, abs(s.temperature - o.observed) AS abs_error
FROM stored_predictions s JOIN seen o ON o.region = s.region AND o.ds = s."timestamp"
WHERE s.temperature IS NOT NULL"""
