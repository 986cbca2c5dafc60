"""One weather history from two sources: what the topic delivered, and what only stored responses have.

During an outage readings reach the provider's stored responses but not the
topic.  Rebuilt from there they fill the gap, and give way as soon as the
topic delivers the same reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstream.schemas import OBSERVATION_COLUMNS
from stationstream.sinks.versions import day_name

#: What tells that two readings are the same; null equals null.
SAME_READING = ["topic", "region", "lat", "lon", "timestamp"]
HISTORY_COLUMNS = ["source", "topic", *OBSERVATION_COLUMNS]


def from_topic(observations: DataFrame) -> DataFrame:
    """Observations of topic records as history rows; the ``unit`` is the record."""
    unit = F.concat_ws("/", F.lit("topic"), "partition", "offset", "topic")
    return observations.select(F.lit("topic").alias("source"), "topic", *OBSERVATION_COLUMNS, unit.alias("unit"), day_name("timestamp").alias("day"))


def from_responses(backfilled: DataFrame, networks: DataFrame) -> DataFrame:
    """Observations rebuilt from responses as history rows; the ``unit`` is the poll cycle."""
    unit = F.concat_ws("/", F.lit("backfill"), "network_id", "cycle_epoch")
    return backfilled.join(networks.select("network_id", "topic"), "network_id").select(
        F.lit("backfill").alias("source"), "topic", *OBSERVATION_COLUMNS, unit.alias("unit"), day_name("timestamp").alias("day"))


def topic_first(history: DataFrame) -> DataFrame:
    """Without the backfilled readings that the topic delivered too.  Equal readings have equal times, so each day can be settled by itself."""
    delivered = history.where("source = 'topic'").select(*[F.col(name).alias(f"_{name}") for name in SAME_READING]).distinct()
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in SAME_READING]
    filled = history.where("source = 'backfill'").join(delivered, same, "left_anti")
    return history.where("source = 'topic'").unionByName(filled)
