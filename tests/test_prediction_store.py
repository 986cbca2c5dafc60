"""The streamed prediction store against the same replies applied at once."""

import datetime as dt
import json

from stationstream.plans.store import STORE_COLUMNS, apply_replies
from stationstream.schemas import FORECAST_REPLY
from stationstream.sources.topic import read_replies
from stationstream.streaming.runner import drain, read_batches
from stationstream.streaming.store import newest_snapshot, prediction_store, start_prediction_store_stream


def reply(number, batch, temperature, lower=None, status=200, region="A"):
    """A made-up reply with one prediction for noon."""
    body = json.dumps({"predictions": [{"timestamp": "2026-03-02 12:00:00", "temperature": temperature, "lower": lower}]})
    return number, batch, region, dt.datetime(2026, 3, 2, batch), status, body


def run(spark, folder, scratch):
    replies = read_replies(spark, folder, {"maxFilesPerTrigger": "1"})
    drain(start_prediction_store_stream(replies, f"{scratch}/store", f"{scratch}/checkpoint", compact_every=2))


def test_late_replies_restart_and_snapshots(spark, scratch):
    stored = spark.createDataFrame(
        [("s1", "B", "2026-03-02 12:00:00", 1.0, 0.0, 2.0), ("s2", "B", "2026-03-02 12:00:00", 3.0, None, None), ("s3", "C", None, 4.0, None, None)],
        "doc_id string, region string, timestamp string, temperature double, lower double, upper double",
    )
    # The newest reply arrives first, the oldest one last.
    arrivals = [
        [reply(5, 5, 50.0, 49.0), reply(9, 5, 9.0, region="B")], [reply(3, 3, 30.0, 29.0)], [reply(4, 4, 40.0, status=500)],
        [reply(7, 2, None, region="B"), reply(8, 2, 8.0, region=None)], [reply(1, 1, 10.0, 9.0)],
    ]
    folder = f"{scratch}/replies"
    for number, rows in enumerate(arrivals):
        spark.createDataFrame(rows, FORECAST_REPLY).coalesce(1).write.mode("append").parquet(folder)
        if number in (2, 4):
            run(spark, folder, scratch)
    got = prediction_store(spark, stored, f"{scratch}/store").select(*STORE_COLUMNS)
    assert {(r.region, r.temperature, r.lower) for r in got.collect()} == {("A", 50.0, 9.0), ("B", 9.0, None), ("B", 9.0, 0.0), ("C", 4.0, None)}
    assert newest_snapshot(spark, f"{scratch}/store") == 3
    assert [r.reply_id for r in read_batches(spark, f"{scratch}/store/failed").collect()] == [4]
    at_once = apply_replies(stored, spark.read.parquet(folder)).select(*STORE_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, at_once.collect()))
