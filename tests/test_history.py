"""One lasting weather table: runs extend it, repeats change nothing, and the topic has the last word."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationstream.operators import ingest
from stationstream.plans import consumer, history, producer
from stationstream.schemas import FEED_RECORD
from stationstream.sinks import versions
from stationstream.sources import tables

START = dt.datetime(2026, 3, 2)
TICK = 1772409600  # START in epoch seconds


def record(offset, readings, hours=0):
    text = ",".join('{"region_name":%s,"data_dt":%s,"data_temp":%s,"lat":1.5,"lon":2.5}' % r for r in readings)
    return ("wx.t", 0, offset, START + dt.timedelta(hours=hours), None, f"[{text}]".encode())


@pytest.fixture(scope="module")
def networks(spark):
    return spark.createDataFrame([(1, "c", "wx.t", 900, [0], "en", START, None)], (
        "network_id long, code string, topic string, poll_every_s int, lags_s array<int>, lang string, active_from timestamp, active_to timestamp"))


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([(1, 1, "A", 1.5, 2.5, 0, START)], (
        "station_id long, network_id long, name string, latitude double, longitude double, list_pos int, added_at timestamp"))


def responses(spark, cycles, temp=7.5):
    body = '{"lat":1.5,"lon":2.5,"data":[{"dt":%d,"temp":%s}]}'
    return spark.createDataFrame([(n, 1, 1, TICK + 900 * n, 0, TICK + 900 * n, 200, body % (TICK + 900 * n, temp), START) for n in cycles], (
        "request_id long, network_id long, station_id long, cycle_epoch long, lag_s int, dt long, status int, body string, fetched_at timestamp"))


def rows(spark, path, version=None):
    return sorted((r.source, r.region or "", (r.timestamp - START).total_seconds() / 900 if r.timestamp else -1, r.temp)
                  for r in history.read_history(spark, path, version).collect())


def test_topic_and_backfill_grow_one_table(spark, scratch, networks, stations):
    path = f"{scratch}/weather"
    first = spark.createDataFrame([record(0, [('"A"', TICK, 1.0), ("null", "null", 2.0)]), record(1, [('"A"', TICK, 1.0)])], FEED_RECORD)
    assert history.add_records(spark, path, first) == 1
    delivered = [("topic", "", -1, 2.0), ("topic", "A", 0, 1.0), ("topic", "A", 0, 1.0)]
    assert rows(spark, path) == delivered  # repeats and rows without a region or time stay

    # Cycle 0 reached the topic; 1 and 96 (a day later) did not.
    lost = responses(spark, [0, 1, 96])
    assert history.add_responses(spark, path, lost, stations, networks) == 2
    filled = [("backfill", "A", 1, 7.5), ("backfill", "A", 96, 7.5), *delivered]
    assert rows(spark, path) == filled

    # The same input again gives no new version, and a corrected cycle replaces itself only.
    assert history.add_responses(spark, path, lost, stations, networks) == history.add_records(spark, path, first) == 2
    before = versions.published_days(spark, path)
    assert history.add_responses(spark, path, responses(spark, [96], 9.5), stations, networks) == 3
    after = versions.published_days(spark, path)
    assert {day for day in after if after[day] != before[day]} == {"2026-03-03"}

    # A late delivery takes the place of the backfilled reading, whatever its temperature.
    assert history.add_records(spark, path, spark.createDataFrame([record(2, [('"A"', TICK + 900, 3.0)], 30)], FEED_RECORD)) == 4
    assert rows(spark, path) == [("backfill", "A", 96, 9.5), *delivered, ("topic", "A", 1, 3.0)]
    assert history.add_responses(spark, path, lost.where("request_id < 96"), stations, networks) == 4
    assert rows(spark, path, 2) == filled


def test_a_run_that_fails_leaves_no_trace(spark, scratch):
    path, table = f"{scratch}/weather", "record string, value int, day string"
    versions.extend_table(spark, path, spark.createDataFrame([("a", 1, "d")], table), "record")
    broken = spark.createDataFrame([("b", 2, "d"), ("c", None, "d")], table).withColumn("value", F.coalesce("value", F.raise_error(F.lit("made up")).cast("int")))
    with pytest.raises(Exception, match="made up"):
        versions.extend_table(spark, path, broken, "record")
    read = lambda: [(r.record, r.value, r.day) for r in versions.read_version(spark, path, broken.schema).orderBy("record").collect()]
    assert read() == [("a", 1, "d")]
    versions.extend_table(spark, path, broken.where("record = 'b'"), "record")
    assert read() == [("a", 1, "d"), ("b", 2, "d")]


def test_history_of_the_tables_matches_a_plain_filter(spark, sf_odd):
    topic = ingest.observations(tables.feed_messages(spark, sf_odd)).collect()
    codes = {r.network_id: r.topic for r in tables.networks(spark, sf_odd).collect()}
    key = lambda r, name: (name, r.region, r.lat, r.lon, r.timestamp)
    seen = {key(r, r.topic) for r in topic}
    left = [r for r in producer.backfill_observations_from_responses(spark, sf_odd).collect() if key(r, codes[r.network_id]) not in seen]
    got = history.complete_weather_history(spark, sf_odd).collect()
    text = lambda source, name, r: str((source, name, *[r[c] for c in history.history.OBSERVATION_COLUMNS]))
    want = [text("topic", r.topic, r) for r in topic] + [text("backfill", codes[r.network_id], r) for r in left]
    assert left and sorted(text(r.source, r.topic, r) for r in got) == sorted(want)


def test_ingest_and_backfill_extend_the_table_they_are_given(spark, sf_small, scratch):
    for job in (consumer.ingest_weather_observations, producer.backfill_observations_from_responses):
        path = f"{scratch}/{job.__name__}"
        n = job(spark, sf_small, path).count()
        assert n > 0 and job(spark, sf_small, path).count() == n
        assert versions.newest_version(spark, path) == 1


def test_a_new_table_of_topic_records_has_nothing_to_settle(spark, scratch, monkeypatch):
    monkeypatch.setattr(history.history, "topic_first", lambda rows: pytest.fail("records are parsed again to settle them"))
    records = spark.createDataFrame([record(0, [('"A"', TICK, 1.0)])], FEED_RECORD)
    assert history.add_records(spark, f"{scratch}/weather", records) == 1
    assert history.read_history(spark, f"{scratch}/weather").count() == 1
