"""Jobs whose input gives no rows, and input that only looks like JSON."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from stationstream.functions.jsontext import is_json_object
from stationstream.operators import acquire, coverage, ingest, predictions, quality
from stationstream.plans import consumer, producer
from stationstream.schemas import FEED_RECORD, FORECAST_REPLY
from stationstream.streaming import aggregates
from stationstream.streaming.runner import drain
from stationstream.sources.topic import read_envelopes

RESPONSES = (
    "request_id long, network_id long, station_id long, cycle_epoch long, lag_s int, dt long, status int, body string, "
    "fetched_at timestamp"
)


@pytest.fixture()
def failing(spark, sf_small, scratch):
    """The small tables with every response refused and every record unusable."""
    out = f"{scratch}/tables"
    os.makedirs(out)
    for name in ("networks", "stations", "forecast_replies", "stored_predictions"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{out}/{name}.parquet")
    spark.read.parquet(f"{sf_small}/poll_responses.parquet").withColumn("status", F.lit(429)).write.parquet(f"{out}/poll_responses.parquet")
    spark.read.parquet(f"{sf_small}/feed_messages.parquet").withColumn("value", F.lit(b"[]")).write.parquet(f"{out}/feed_messages.parquet")
    return out


def test_jobs_without_results_return_no_rows(spark, failing):
    for job in (producer.publish_complete_cycles, producer.backfill_observations_from_responses, consumer.ingest_weather_observations):
        assert job(spark, failing).count() == 0, job.__name__


def test_plan_keeps_wide_ids_for_small_networks(spark, sf_small, scratch):
    plan = producer.plan_poll_requests(spark, sf_small)
    assert dict(plan.dtypes)["network_id"] == "bigint"


def test_only_one_whole_object_is_an_object(spark):
    cases = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, "{}": True, "{'a':1}": False, '{"a":1} x': False, '{"a":1}] x': False, '{"a":1}]': False, '{"a":1}, 5': False, '{"a":1},{"b":2}': False, '{"a":1': False,
             '"{}"': False, "[]": False, "": False, None: False}
    rows = spark.createDataFrame(list(cases.items()), "text string, want boolean").select("text", "want", is_json_object("text").alias("got")).collect()
    assert [r.text for r in rows if r.want != r.got] == []


def test_single_quotes_are_not_json(spark):
    rows = spark.createDataFrame([("t", 0, 1, b"[{'data_temp':1.5}]")], "topic string, partition int, offset long, value binary")
    assert ingest.parse_envelopes(rows).count() == 0


READING = '{"data_temp":1.5}'
#: Texts that begin with a complete value and go on.
RUNS_ON = [f"[{READING}] x", f"[{READING}]]", f"{READING} x", f"[{READING}],[{READING}]", f"{READING},{READING}", f"{READING}] x", f"[{READING}] []"]


def test_text_after_an_envelope_gives_no_readings(spark):
    good = [f"[{READING}]", READING, f" [{READING}] \n"]
    rows = [("t", 0, n, dt.datetime(2026, 3, 2), None, text.encode()) for n, text in enumerate([*good, *RUNS_ON])]
    frame = spark.createDataFrame(rows, FEED_RECORD)
    assert sorted((r.offset, r.data_temp) for r in ingest.parse_envelopes(frame).collect()) == [(0, 1.5), (1, 1.5), (2, 1.5)]
    bad = quality.quarantine_bad_messages(frame).collect()
    assert sorted((r.offset, r.reason) for r in bad) == [(len(good) + n, "unparsable") for n in range(len(RUNS_ON))]


def test_text_after_a_reply_or_response_voids_it(spark):
    reply = '{"predictions":[{"timestamp":"2026-03-02 00:00:00","temperature":1.5}]}'
    texts = [reply, f"{reply} x", f"{reply}]", f"{reply}] x", f"{reply},{reply}", f"[{reply}]", '{"predictions":{"a":1}}', '{"predictions":null}']
    rows = [(n, 0, "R", dt.datetime(2026, 3, 2), 200, text) for n, text in enumerate(texts)]
    got = predictions.decode_forecast_replies(spark.createDataFrame(rows, FORECAST_REPLY)).collect()
    assert [(r.reply_id, r.temperature) for r in got] == [(0, 1.5)]
    responses = spark.createDataFrame(
        [(n, 1, n, 900, 0, 900, 200, text, dt.datetime(2026, 3, 2)) for n, text in enumerate([READING, *RUNS_ON])], RESPONSES)
    assert [r.station_id for r in acquire.chosen_responses(responses).where("ok").collect()] == [0]


@pytest.mark.parametrize("stations, lags", [(0, [0]), (1, [])])
def test_cycles_without_expected_readings_are_never_published(spark, stations, lags):
    start = dt.datetime(2026, 3, 2)
    networks = spark.createDataFrame(
        [(1, "c", "wx.t", 900, lags, "en", start, None)],
        "network_id long, code string, topic string, poll_every_s int, lags_s array<int>, lang string, active_from timestamp, active_to timestamp")
    catalog = spark.createDataFrame(
        [(n, 1, f"S{n}", 1.0, 2.0, n, start) for n in range(stations)],
        "station_id long, network_id long, name string, latitude double, longitude double, list_pos int, added_at timestamp")
    cycle = 1772409600
    responses = spark.createDataFrame([(1, 1, 0, cycle, 0, cycle, 200, READING, start)], RESPONSES)
    report = acquire.cycle_completeness_report(responses, catalog, networks).collect()
    assert [(r.expected, r.accepted) for r in report] == [(0, False)]
    assert acquire.publish_complete_cycles(responses, catalog, networks).count() == 0
    readings = spark.createDataFrame([], "topic string, data_dt int")
    outage = coverage.feed_outages(networks, catalog, responses, readings).collect()
    assert [(r.cycles, r.rejected, r.lost) for r in outage] == [(1, 1, 0)]


def records(spark, path, batches):
    """One file per list of (topic, minutes after noon)."""
    noon = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    os.makedirs(path)
    for n, batch in enumerate(batches):
        rows = [(topic, 0, 100 * n + i, noon + dt.timedelta(minutes=m), None, b"[]") for i, (topic, m) in enumerate(batch)]
        frame = spark.createDataFrame(rows, "topic string, partition int, offset long, arrival_ts timestamp, key binary, value binary")
        frame.coalesce(1).write.parquet(f"{path}-{n}")
        part = next(f for f in os.listdir(f"{path}-{n}") if f.endswith(".parquet"))
        os.rename(f"{path}-{n}/{part}", f"{path}/{n}.parquet")
        os.utime(f"{path}/{n}.parquet", (1_000_000 + n, 1_000_000 + n))
    return read_envelopes(spark, path, options={"maxFilesPerTrigger": "1"})


def test_records_hours_late_are_counted(spark, scratch):
    stream = records(spark, f"{scratch}/in", [[("a", 0), ("a", 1)], [("a", 600)], [("a", 2)]])
    drain(aggregates.start_arrival_volume_stream(stream, f"{scratch}/out", f"{scratch}/cp"))
    assert sorted(r.messages for r in aggregates.arrival_volume_view(spark, f"{scratch}/out").collect()) == [1, 3]
