"""The consumer with a forecast service: what each call does to the store, and what a crash costs."""

import collections
import datetime as dt
import json
import os

import pytest

from stationstream.plans import consumer
from stationstream.schemas import FEED_RECORD
from stationstream.sources import tables
from stationstream.sources.topic import read_envelopes
from stationstream.streaming import forecast_service, store
from stationstream.streaming.runner import drain
from tests import brute


def test_calls_match_a_plain_replay(spark, sf_odd):
    """Batch by batch, with the store as a count of rows for each key."""
    answers = {}
    for reply in sorted(brute.rows(sf_odd, "forecast_replies"), key=lambda r: r["reply_id"]):
        answers.setdefault((reply["batch_id"], reply["region"]), reply)
    held = collections.Counter((r["region"], r["timestamp"]) for r in brute.rows(sf_odd, "stored_predictions"))
    got = sorted(forecast_service.consume_with_forecast_service(spark, sf_odd).collect(), key=lambda r: (r.batch_id, r.region))
    payloads = collections.Counter()
    for r in consumer.observations(spark, sf_odd).where("region is not null").collect():
        payloads[(r.arrival_ts - dt.datetime(2026, 3, 2)).total_seconds() // 3600, r.region] += 1
    assert len({(r.batch_id, r.region) for r in got}) == len(got) > 0
    for r in got:
        reply = answers.get((r.batch_id, r.region))
        assert r.points == payloads[r.batch_id, r.region]
        assert r.status == (reply and reply["status"])
        try:
            items = json.loads(reply["body"])["predictions"] if r.status == 200 else []
        except (ValueError, KeyError, TypeError):
            items = []
        keys = {(r.region, item["timestamp"]) for item in items if item.get("timestamp") is not None}
        assert (r.keys, r.inserted, r.updated_rows) == (len(keys), sum(not held[key] for key in keys), sum(held[key] for key in keys))
        for key in keys:
            held[key] = held[key] or 1


class Counted:
    """A made-up service that notes every call in a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, payload):
        with open(f"{self.folder}/calls", "a") as calls:
            calls.write("call\n")
        asked = json.loads(payload)
        return 200, json.dumps({"predictions": [{"timestamp": "2026-03-02 01:00:00", "temperature": asked["data"][0]["y"], "lower": None, "upper": 9}]})


def test_a_crash_after_the_call_repeats_nothing(spark, scratch, monkeypatch):
    readings = ",".join('{"region_name":"%s","data_dt":1772409600,"data_temp":%s,"lat":1.0,"lon":2.0}' % r for r in (("A", 1.5), ("B", 2.5)))
    record = ("wx.t", 0, 0, dt.datetime(2026, 3, 2), None, f"[{readings}]".encode())
    spark.createDataFrame([record], FEED_RECORD).coalesce(1).write.parquet(f"{scratch}/topic")

    def run():
        service = forecast_service.remote_service(lambda: Counted(scratch), 1)
        drain(forecast_service.start_consumer(read_envelopes(spark, f"{scratch}/topic"), service, f"{scratch}/out", f"{scratch}/checkpoint"), 120)

    def crash(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as broken:
        broken.setattr(forecast_service, "add_replies", crash)
        with pytest.raises(Exception, match="made-up crash"):
            run()
    assert spark.read.parquet(f"{scratch}/out/weather").count() == 2
    run()
    run()
    with open(f"{scratch}/calls") as calls:
        assert len(calls.readlines()) == 2
    stored = store.prediction_store(spark, tables.stored_predictions(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").limit(0), f"{scratch}/out/store")
    assert sorted((r.region, r.timestamp, r.temperature, r.upper) for r in stored.collect()) == [
        ("A", "2026-03-02 01:00:00", 1.5, 9.0), ("B", "2026-03-02 01:00:00", 2.5, 9.0)]
