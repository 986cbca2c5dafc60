"""Station catalog file, console/memory tap and the live poller."""

import datetime as dt
import json
import time

import pytest

from stationstream.sources.tables import scan_stations
from stationstream.sources.topic import read_envelopes
from stationstream.streaming import archive, poller


def test_scan_stations_keeps_file_order(spark, scratch):
    path = f"{scratch}/regions.json"
    catalog = [{"name": "Dakar", "latitude": 14.7, "longitude": -17.4},
               {"name": "Saint-Louis", "latitude": 16.0, "longitude": -16.5},
               {"name": "Ziguinchor", "latitude": 12.6, "longitude": -16.3}]
    with open(path, "w") as f:
        json.dump(catalog, f, indent=2)
    rows = scan_stations(spark, path).orderBy("list_pos").collect()
    assert [(r.station_id, r.name, r.list_pos) for r in rows] == [(0, "Dakar", 0), (1, "Saint-Louis", 1), (2, "Ziguinchor", 2)]


def test_tap_to_memory(spark, sf_small):
    records = read_envelopes(spark, f"{sf_small}/feed_messages.parquet")
    q = archive.tap_stream(records, fmt="memory", name="tap_test")
    try:
        q.processAllAvailable()
        n = spark.sql("SELECT count(*) AS n FROM tap_test").collect()[0].n
    finally:
        q.stop()
    assert n == spark.read.parquet(f"{sf_small}/feed_messages.parquet").count()


class MadeUpProvider:
    """Made-up provider for the test: every request succeeds."""

    def __call__(self, url):
        dt_s = int(url.rsplit("dt=", 1)[1])
        return 200, json.dumps({"lat": 1.0, "lon": 2.0, "data": [{"dt": dt_s, "temp": 20.0}]})


def catalog(spark):
    nets = spark.createDataFrame(
        [(1, "c", "wx.live", 5, [0, 2], "en", dt.datetime(2020, 1, 1), None)],
        "network_id long, code string, topic string, poll_every_s int, lags_s array<int>, lang string, "
        "active_from timestamp, active_to timestamp",
    )
    st = spark.createDataFrame(
        [(s, 1, f"S{s}", 1.0 + s, 2.0, s, dt.datetime(2020, 1, 1)) for s in range(3)],
        "station_id long, network_id long, name string, latitude double, longitude double, list_pos int, added_at timestamp",
    )
    return nets, st


def test_poll_once_publishes_one_envelope_once(spark, scratch):
    nets, st = catalog(spark)
    tick = 1772409600
    assert poller.poll_once(spark, nets, st, MadeUpProvider, f"{scratch}/topic", tick) == 1
    assert poller.poll_once(spark, nets, st, MadeUpProvider, f"{scratch}/topic", tick) == 0
    env = spark.read.parquet(f"{scratch}/topic").collect()
    readings = json.loads(bytes(env[0].value).decode())
    assert env[0].readings == 6 and [r["region_name"] for r in readings] == ["S0", "S0", "S1", "S1", "S2", "S2"]
    assert [r["data_dt"] for r in readings[:2]] == [tick, tick - 2]


def test_live_poller_publishes_on_trigger(spark, scratch):
    nets, st = catalog(spark)
    q = poller.start_poller(spark, nets, st, MadeUpProvider, f"{scratch}/topic", f"{scratch}/cp", every_s=5,
                            responses_path=f"{scratch}/responses")
    try:
        deadline = time.time() + 120
        while time.time() < deadline and q.exception() is None:
            try:
                if spark.read.parquet(f"{scratch}/topic").count() >= 1:
                    break
            except Exception:
                pass
            time.sleep(1)
        error = q.exception()
    finally:
        q.stop()
    if error is not None:
        pytest.fail(str(error))
    assert spark.read.parquet(f"{scratch}/topic").count() >= 1
    assert spark.read.parquet(f"{scratch}/responses").count() >= 6
