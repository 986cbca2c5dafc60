"""Arrival monitoring over raw topic records.

Every record counts here, whatever its value: these operators read only
topic, partition, offset and arrival_ts, so the scan never touches the
envelope bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationstream.functions.times import MICROS_PER_HOUR, seconds_between, utc_day, utc_hour

MAX_GAP_S = 1200.0


def arrival_volume(records: DataFrame) -> DataFrame:
    """Records per topic and whole UTC hour of arrival."""
    return records.groupBy("topic", utc_hour("arrival_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def previous_arrival(records: DataFrame, bucket_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Each record with the previous arrival time on its topic (any partition).

    A window over a whole topic would send a busy topic to one task.  Instead
    records are bucketed by arrival time: within a (topic, bucket) the
    previous arrival comes from ``lag``; for a bucket's first record it is
    the latest arrival of the topic's nearest earlier non-empty bucket,
    taken from the per-bucket maxima (one row per topic and bucket).
    """
    us = F.unix_micros("arrival_ts")
    b = records.select("topic", "arrival_ts", F.floor(us / F.lit(bucket_us)).alias("bucket"))
    in_bucket = Window.partitionBy("topic", "bucket").orderBy("arrival_ts")
    with_lag = b.withColumn("prev_in_bucket", F.lag("arrival_ts").over(in_bucket))
    maxima = b.groupBy("topic", "bucket").agg(F.max("arrival_ts").alias("bucket_max"))
    by_bucket = Window.partitionBy("topic").orderBy("bucket")
    carried = maxima.select("topic", "bucket", F.lag("bucket_max").over(by_bucket).alias("prev_bucket_max"))
    return with_lag.join(carried, ["topic", "bucket"], "inner").select(
        "topic",
        "arrival_ts",
        F.coalesce("prev_in_bucket", "prev_bucket_max").alias("prev_ts"),
    )


def arrival_gaps(records: DataFrame, max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """Consecutive records on a topic more than ``max_gap_s`` seconds apart."""
    prev = previous_arrival(records)
    gaps = prev.where(F.col("prev_ts").isNotNull()).select(
        "topic", "prev_ts", "arrival_ts", seconds_between("arrival_ts", "prev_ts").alias("gap_s")
    )
    return gaps.where(F.col("gap_s") > F.lit(float(max_gap_s)))


def stale_feed_alerts(records: DataFrame, as_of=None, max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """Topics silent for more than ``max_gap_s`` seconds as of a moment.

    ``as_of`` (a timestamp literal or string) defaults to the latest arrival
    in the table.  Only arrivals at or before ``as_of`` count as seen.
    """
    if as_of is None:
        last = records.groupBy("topic").agg(F.max("arrival_ts").alias("last_seen"))
        moment = F.max("last_seen").over(Window.partitionBy())
        last = last.withColumn("as_of", moment)
    else:
        t = F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else F.lit(as_of)
        last = (
            records.where(F.col("arrival_ts") <= t)
            .groupBy("topic")
            .agg(F.max("arrival_ts").alias("last_seen"))
            .withColumn("as_of", t)
        )
    silent = seconds_between("as_of", "last_seen")
    return last.select("topic", "last_seen", silent.alias("silent_s")).where(
        F.col("silent_s") > F.lit(float(max_gap_s))
    )


def tick_bounds(networks: DataFrame, start: str, end: str) -> DataFrame:
    """Each network's first and last poll tick in [start, end), epoch seconds.

    A tick is a multiple of ``poll_every_s`` inside the network's active
    period (active_from <= t, and t < active_to when set).  Networks without a
    tick in the range are left out.
    """
    start_us = F.unix_micros(F.to_timestamp(F.lit(start)))
    end_us = F.unix_micros(F.to_timestamp(F.lit(end)))
    every = F.col("poll_every_s").cast("long")
    every_us = every * F.lit(1_000_000)
    lo = F.greatest(start_us, F.unix_micros("active_from"))
    hi = F.when(F.col("active_to").isNull(), end_us).otherwise(F.least(end_us, F.unix_micros("active_to")))
    first = F.ceil(lo.cast("decimal(20,0)") / every_us).cast("long") * every
    last = F.floor((hi - F.lit(1)).cast("decimal(20,0)") / every_us).cast("long") * every
    bounded = networks.where(F.col("poll_every_s") > 0).select(
        "network_id", "topic", "lags_s", every.alias("every"), first.alias("first"), last.alias("last")
    )
    return bounded.where(F.col("first") <= F.col("last"))


def network_ticks(networks: DataFrame, start: str, end: str) -> DataFrame:
    """Every poll tick of every network in [start, end), as epoch seconds.

    The catalog is small, and each network expands into its own ticks
    independently.
    """
    return tick_bounds(networks, start, end).select(
        "network_id", "topic", "lags_s", F.explode(F.sequence("first", "last", "every")).alias("tick")
    )


def observed_feed_coverage(
    networks: DataFrame, readings: DataFrame, start: str, end: str
) -> DataFrame:
    """Per network and UTC day: expected ticks, ticks seen on the network's
    topic (some reading's data_dt equals the tick), and their ratio.

    ``readings`` holds (topic, data_dt) of parsed readings; they are reduced
    to distinct (topic, tick) pairs before joining the tick calendar.
    """
    ticks = network_ticks(networks, start, end).select("network_id", "topic", "tick")
    seen = (
        readings.where(F.col("data_dt").isNotNull())
        .select("topic", F.col("data_dt").cast("long").alias("tick"))
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    j = ticks.join(seen, ["topic", "tick"], "left")
    per_day = j.groupBy(
        "network_id", "topic", utc_day(F.timestamp_seconds("tick")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("expected"),
        F.count("_seen").alias("received"),
    )
    return per_day.select(
        "network_id",
        "topic",
        "day",
        "expected",
        "received",
        (F.col("received").cast("double") / F.col("expected").cast("double")).alias("coverage"),
    )
