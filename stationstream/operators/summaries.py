"""Observation summaries for dashboards and front ends.

All are hash aggregates keyed by region (or topic), so the partial state is
combined inside each task before the shuffle; a region holding a large share
of the rows costs one partial row per task, not one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstream.functions.times import utc_day

CONDITION_COLUMNS = [
    "temp", "feels_like", "humidity", "pressure", "wind_speed", "wind_deg", "main", "description", "icon",
]


def current_conditions(obs: DataFrame) -> DataFrame:
    """Per non-null region, the latest observation with a time (ties to the
    later arrival, then larger topic, partition, offset and pos)."""
    rows = obs.where(F.col("region").isNotNull() & F.col("timestamp").isNotNull())
    rank = F.struct("timestamp", "arrival_ts", "topic", "partition", "offset", "pos")
    row = F.struct("timestamp", *CONDITION_COLUMNS, "topic", "partition", "offset", "pos")
    latest = rows.groupBy("region").agg(F.max_by(row, rank).alias("r"))
    return latest.select(
        "region",
        *[F.col(f"r.{c}").alias(c) for c in ["timestamp", *CONDITION_COLUMNS, "topic", "partition", "offset", "pos"]],
    )


def daily_region_summary(obs: DataFrame) -> DataFrame:
    """Per region and UTC day: readings and min/max/mean temperature."""
    rows = obs.where(F.col("region").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("region", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("temp").alias("mean_temp"),
    )


def approx_distinct_regions_per_topic(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct region names per topic."""
    return (
        readings.where(F.col("region_name").isNotNull())
        .groupBy("topic")
        .agg(F.approx_count_distinct("region_name", rsd).cast("double").alias("regions_est"))
    )


def approx_temperature_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of temperature per region.

    ``percentile_approx`` returns observed values whose rank error is at
    most n / accuracy, well inside one percent of n.
    """
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return (
        obs.where(F.col("region").isNotNull() & F.col("temp").isNotNull())
        .groupBy("region")
        .agg(q.alias("q"))
        .select("region", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
