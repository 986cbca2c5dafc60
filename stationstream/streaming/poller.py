"""The live producer: one poll cycle per trigger.

A rate source serves only as the clock: every ``every_s`` seconds the query
fires, the current tick (wall-clock time floored to the cadence) is planned
for every active network and station, the requests are fetched with one
client per task, cycles are gated, and each accepted cycle is published once
to the topic (or its folder stand-in).  Publishing skips cycles already in
the ledger, so a trigger replayed after a failure sends nothing twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationstream.operators import acquire
from stationstream.sinks.topic import publish_envelopes


def _text(epoch_s: int) -> str:
    return dt.datetime.fromtimestamp(epoch_s, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def poll_once(
    spark: SparkSession,
    networks: DataFrame,
    stations: DataFrame,
    transport_factory: Callable,
    topic_path: str,
    tick: int,
    base_url: str = acquire.DEFAULT_BASE_URL,
    responses_path: str | None = None,
) -> int:
    """Plan, fetch, gate and publish the cycle at ``tick``; returns envelopes sent."""
    plan = acquire.plan_poll_requests(networks, stations, _text(tick), _text(tick + 1), base_url)
    responses = acquire.fetch_observations(plan, transport_factory)
    if responses_path is not None:
        folder = f"{responses_path.rstrip('/')}/tick={tick}"
        responses.write.mode("overwrite").parquet(folder)
        responses = spark.read.parquet(folder)
    else:
        responses = responses.persist()
    try:
        envelopes = acquire.publish_complete_cycles(responses, stations, networks)
        return publish_envelopes(spark, envelopes, topic_path, dates=[_text(tick)[:10]])
    finally:
        responses.unpersist()


def start_poller(
    spark: SparkSession,
    networks: DataFrame,
    stations: DataFrame,
    transport_factory: Callable,
    topic_path: str,
    checkpoint: str,
    every_s: int = 900,
    responses_path: str | None = None,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Run the poller on a ``processingTime`` trigger of ``every_s`` seconds.

    With ``responses_path`` the raw responses of each cycle are kept (one
    partition per cycle) and the gate reads them back, so a lost executor
    never causes a request to be sent again for the same cycle.
    """
    clock_stream = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def on_trigger(_: DataFrame, batch_id: int) -> None:
        now = int(clock())
        poll_once(spark, networks, stations, transport_factory, topic_path, now - now % every_s,
                  responses_path=responses_path)

    return (
        clock_stream.writeStream.foreachBatch(on_trigger)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{every_s} seconds")
        .start()
    )
