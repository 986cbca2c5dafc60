"""Publishing envelopes to a topic.

With ``fmt="kafka"`` each envelope is one keyless record on its network's
topic (``topic`` and ``value`` columns, Kafka producer options passed
through).  Without a broker, a folder stands in for the topic: records are
appended as Parquet rows (topic, key, value, network_id, cycle_epoch),
partitioned by the cycle's UTC date and by topic.  In both forms a cycle
already present in the published ledger is not sent again, so rerunning the
producer for the same cycles publishes nothing twice.  Only the ledger's
folders of those cycles' dates are read, so a run costs the same however much
was published before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationstream.functions.times import utc_day
from stationstream.session import path_exists

LEDGER_KEY = ["network_id", "cycle_epoch"]


def cycle_dates(cycles: DataFrame) -> list[str]:
    """The UTC dates of poll cycles, which partition the ledger."""
    return [row["cycle_date"] for row in cycles.select(_cycle_date().alias("cycle_date")).distinct().collect()]


def _cycle_date() -> Column:
    return utc_day(F.timestamp_seconds("cycle_epoch")).cast("string")


def unpublished(spark: SparkSession, envelopes: DataFrame, ledger_path: str, dates: list[str]) -> DataFrame:
    """Envelopes whose cycle is not yet in the ledger, which is read for their ``dates`` only."""
    folders = [folder for folder in (f"{ledger_path}/cycle_date={date}" for date in dates) if path_exists(spark, folder)]
    if not folders:
        return envelopes
    done = spark.read.schema("network_id long, cycle_epoch long").parquet(*folders).distinct()
    return envelopes.join(done, LEDGER_KEY, "left_anti")


def envelope_schema(envelopes: DataFrame) -> T.StructType:
    """Columns of the folder stand-in, for reading a topic on which nothing may have been published yet."""
    fields = {f.name: f for f in envelopes.schema.fields}
    binary = [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]
    return T.StructType([fields["topic"], *binary, fields["network_id"], fields["cycle_epoch"], fields["readings"]])


def publish_envelopes(
    spark: SparkSession,
    envelopes: DataFrame,
    ledger_path: str,
    fmt: str = "folder",
    options: dict | None = None,
    dates: list[str] | None = None,
) -> int:
    """Publish envelopes whose cycle is not yet published; returns how many
    were sent.

    The ledger is the folder stand-in itself, or, for Kafka, a side folder
    recording published cycles after the send succeeds.  The set of new
    envelopes is a deterministic anti-join against the ledger, so the ledger
    write after a Kafka send recomputes exactly the envelopes sent.  ``dates``
    are the UTC dates of the envelopes' cycles, if the caller knows them.
    """
    sent = Observation()
    fresh = unpublished(spark, envelopes, ledger_path, cycle_dates(envelopes) if dates is None else dates).select(
        "topic",
        F.lit(None).cast(T.BinaryType()).alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        "network_id",
        "cycle_epoch",
        "readings",
        _cycle_date().alias("cycle_date"),
    )
    if fmt == "kafka":
        fresh.select("topic", "value").write.format("kafka").options(**(options or {})).save()
        fresh = fresh.select(*LEDGER_KEY, "topic", "cycle_date")
    # Together by folder, else every task writes a file to every folder; a very full folder is still shared out.
    dealt = fresh.hint("rebalance", "cycle_date", "topic")
    dealt.observe(sent, F.count(F.lit(1)).alias("envelopes")).write.mode("append").partitionBy("cycle_date", "topic").parquet(ledger_path)
    return sent.get["envelopes"]
