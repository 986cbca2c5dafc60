"""Forecast replies and the prediction store.

The store is keyed by (region, timestamp), compared exactly as text, and may
hold a key more than once.  Applying replies follows the consumer's rules:
where the store has the key, every such row takes the temperature of the
key's last incoming element (even a null one) and keeps its other fields;
otherwise one row is inserted with region, timestamp, lower and upper from
the key's first incoming element and the temperature from its last.
Nothing is deleted.  Incoming order is (batch_id, sent_at, reply_id, pos).

The upsert is set-based: incoming elements are reduced to one row per key
(first and last by order, map-side combined), then one full outer join
with the store produces the new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationstream.functions.jsontext import evaluated_once, parse_json, parse_object
from stationstream.schemas import PREDICTION_ITEM

KEY = ["region", "timestamp"]
ORDER = ["batch_id", "sent_at", "reply_id", "pos"]


def route_forecast_replies(replies: DataFrame) -> DataFrame:
    """``ok`` for status exactly 200, ``failed`` otherwise (null included)."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    return replies.select(
        "reply_id", "batch_id", "region", F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("route")
    )


def failed_replies(replies: DataFrame) -> DataFrame:
    """Replies that are not applied, with their status and body."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    return replies.where(~ok).select("reply_id", "batch_id", "region", "sent_at", "status", "body")


_REPLY_TEXT = T.StructType([T.StructField("predictions", T.ArrayType(T.StringType()))])


def decode_forecast_replies(replies: DataFrame) -> DataFrame:
    """One row per object element of a 200 reply's ``predictions`` array.

    The list is first read as raw JSON texts, so a non-object element is
    skipped without voiding its neighbours and ``pos`` keeps the element's
    index.  ``timestamp`` is the element's text as sent.
    """
    ok = replies.where(F.col("status") == 200).select(
        "reply_id", "batch_id", "sent_at", "region", "body", evaluated_once(parse_object(F.col("body"), _REPLY_TEXT)).alias("b")
    )
    usable = F.col("b.predictions")
    # As text, a string element that holds an object looks like one.  Only replies with a string that may begin with
    # a brace are looked at again, for their elements' types.
    types = F.when(
        F.col("body").rlike(r'"(\\.|\s)*(\{|\\u007[bB])'),
        F.transform(F.try_variant_get(F.try_parse_json("body"), "$.predictions", "array<variant>"), F.schema_of_variant),
    )
    items = F.when(types.isNull(), usable).otherwise(
        F.transform(usable, lambda item, i: F.when(F.get(types, i).startswith("OBJECT"), item))
    )
    exploded = ok.select("reply_id", "batch_id", "sent_at", "region", F.posexplode(items).alias("pos", "item"))
    objects = exploded.where(F.ltrim(F.col("item")).startswith("{")).select(
        "reply_id",
        F.col("pos").cast("int").alias("pos"),
        "batch_id",
        "sent_at",
        "region",
        evaluated_once(parse_json(F.col("item"), PREDICTION_ITEM)).alias("p"),
    )
    return objects.select(
        "reply_id",
        "pos",
        "batch_id",
        "sent_at",
        "region",
        F.col("p.timestamp").alias("timestamp"),
        F.col("p.temperature").alias("temperature"),
        F.col("p.lower").alias("lower"),
        F.col("p.upper").alias("upper"),
    )


def stored_key_counts(stored: DataFrame) -> DataFrame:
    return stored.groupBy(*KEY).agg(F.count(F.lit(1)).alias("stored"))


def match_predictions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """For each incoming prediction, the number of stored rows with its key."""
    counts = stored_key_counts(stored)
    return incoming.join(counts, KEY, "left").select(
        "reply_id", "pos", "region", "timestamp", F.coalesce("stored", F.lit(0)).cast("long").alias("stored")
    )


def incoming_elements(decoded: DataFrame) -> DataFrame:
    """Decoded elements that can be applied: non-null region and timestamp."""
    return decoded.where(F.col("region").isNotNull() & F.col("timestamp").isNotNull())


def reduce_incoming(incoming: DataFrame) -> DataFrame:
    """One row per key: first element's lower/upper, last element's temperature."""
    order = F.struct(*[F.col(c) for c in ORDER])
    return incoming.groupBy(*KEY).agg(
        F.min(F.struct(order.alias("o"), F.col("lower"), F.col("upper"))).alias("first"),
        F.max(F.struct(order.alias("o"), F.col("temperature"))).alias("last"),
    )


def new_doc_id(region, timestamp):
    """A 24-hex-character id derived from the key, so reapplying the same
    replies produces the same ids."""
    return F.substring(F.sha2(F.concat_ws("\u0000", region, timestamp), 256), 1, 24)


def apply_predictions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The store after applying incoming elements (see module doc)."""
    return apply_reduced(stored, reduce_incoming(incoming))


def apply_reduced(stored: DataFrame, by_key: DataFrame) -> DataFrame:
    """The store after applying each key's first and last incoming element."""
    by_key = by_key.withColumn("_in", F.lit(True))
    st = stored.withColumn("_st", F.lit(True))
    j = st.join(by_key, KEY, "full_outer")
    matched = F.col("_in").isNotNull()
    existing = F.col("_st").isNotNull()
    return j.select(
        F.when(existing, F.col("doc_id")).otherwise(new_doc_id(F.col("region"), F.col("timestamp"))).alias("doc_id"),
        "region",
        "timestamp",
        F.when(matched, F.col("last.temperature")).otherwise(F.col("temperature")).alias("temperature"),
        F.when(existing, F.col("lower")).otherwise(F.col("first.lower")).alias("lower"),
        F.when(existing, F.col("upper")).otherwise(F.col("first.upper")).alias("upper"),
    )


def upsert_effects_by_batch(stored: DataFrame, incoming: DataFrame, by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Per batch (or, with ``by``, per batch and region) applied in ascending order: keys touched, keys inserted and
    stored rows updated.

    Updates never change how many rows a key has, so the store before batch
    b has ``stored(k)`` rows of key k, plus one if k was absent from the
    original store and first arrived in an earlier batch.  Hence
    inserted = absent and first seen in b, and updated_rows =
    stored(k) + [absent and first seen before b].
    """
    batch_keys = incoming.select("batch_id", *KEY).distinct()
    first_batch = batch_keys.groupBy(*KEY).agg(F.min("batch_id").alias("first_batch"))
    counts = stored_key_counts(stored)
    j = batch_keys.join(first_batch, KEY, "inner").join(counts, KEY, "left")
    s = F.coalesce(F.col("stored"), F.lit(0)).cast("long")
    absent = s == 0
    inserted = absent & (F.col("first_batch") == F.col("batch_id"))
    earlier = absent & (F.col("first_batch") < F.col("batch_id"))
    updated = s + F.when(earlier, F.lit(1)).otherwise(F.lit(0))
    return j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(inserted).alias("inserted"),
        F.sum(updated).cast("long").alias("updated_rows"),
    )


def prediction_conflicts(stored: DataFrame) -> DataFrame:
    """Store keys held by two or more rows, with their temperature spread."""
    return (
        stored.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("temperature").alias("temperatures"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
        .where(F.col("rows") >= 2)
    )


def forecast_error_by_lead_time(decoded: DataFrame, obs: DataFrame, step_min: int = 15) -> DataFrame:
    """Mean absolute error of predictions per region and lead time, beside
    that of keeping the temperature last observed when the reply was sent.

    ``lead_min`` is the time from ``sent_at`` to the predicted moment, rounded
    up to whole steps.  Predictions of the past, of moments without an
    observation, and from before a region's first observation are left out.
    Readings are reduced to one mean per region and time first, so the window
    that finds the last one holds a region's distinct times only.
    """
    text = F.when(F.col("timestamp").rlike(r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d$"), F.translate("timestamp", "T", " "))
    predicted = decoded.where(F.col("region").isNotNull() & F.col("temperature").isNotNull()).select(
        "region", "sent_at", F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).alias("at"), "temperature"
    )
    ahead = predicted.where(F.col("at") > F.col("sent_at"))
    observed = (
        obs.where(F.col("region").isNotNull() & F.col("timestamp").isNotNull() & F.col("temp").isNotNull())
        .groupBy("region", F.col("timestamp").alias("at"))
        .agg(F.avg("temp").alias("observed"))
    )
    sent = ahead.select("region", F.col("sent_at").alias("at"), F.lit(None).cast("double").alias("observed"), F.lit(True).alias("is_sent"))
    until_then = Window.partitionBy("region").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    naive = (
        sent.distinct()
        .unionByName(observed.withColumn("is_sent", F.lit(False)))
        .withColumn("naive", F.last("observed", ignorenulls=True).over(until_then))
        .where(F.col("is_sent") & F.col("naive").isNotNull())
        .select("region", F.col("at").alias("sent_at"), "naive")
    )
    lead_us = F.unix_micros("at") - F.unix_micros("sent_at")
    return (
        ahead.join(observed, ["region", "at"])
        .join(naive, ["region", "sent_at"])
        .groupBy("region", (F.ceil(lead_us / F.lit(step_min * 60_000_000)) * step_min).cast("int").alias("lead_min"))
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.avg(F.abs(F.col("temperature") - F.col("observed"))).alias("mae"),
            F.avg(F.abs(F.col("naive") - F.col("observed"))).alias("naive_mae"),
        )
    )


def prediction_accuracy(stored: DataFrame, points: DataFrame) -> DataFrame:
    """Stored predictions against the mean temperature later observed at the
    same region and time text (``points``: region, ds, y)."""
    observed = (
        points.where(F.col("region").isNotNull() & F.col("ds").isNotNull() & F.col("y").isNotNull())
        .groupBy("region", "ds")
        .agg(F.avg("y").alias("observed"))
    )
    preds = stored.where(F.col("temperature").isNotNull())
    j = preds.join(
        observed,
        (preds["region"] == observed["region"]) & (preds["timestamp"] == observed["ds"]),
        "inner",
    )
    err = F.col("temperature") - F.col("observed")
    return j.select(
        "doc_id",
        preds["region"],
        "timestamp",
        "temperature",
        "observed",
        err.alias("error"),
        F.abs(err).alias("abs_error"),
    )
