"""A wider wire schema, drift in what the provider sends, and requests that repair an outage."""

import collections
import datetime as dt
import json

from pyspark.sql import functions as F

from stationstream.operators import acquire, ingest, quality
from stationstream.plans import consumer, monitoring, producer
from stationstream.schemas import FEED_RECORD, OBSERVATION_COLUMNS, READING_KEY, WIRE_FIELDS
from stationstream.sinks import versions
from stationstream.sources import tables
from tests import brute


def test_upgrade_replaces_the_rows_of_the_first_schema(spark, sf_odd, scratch):
    path = f"{scratch}/weather"
    before = consumer.ingest_weather_observations(spark, sf_odd, path).collect()
    wide = consumer.upgrade_weather_schema(spark, sf_odd, path)
    rows, version = wide.collect(), versions.newest_version(spark, path)
    fits = lambda at: at if at is None or abs((at - dt.datetime(1970, 1, 1)).total_seconds()) < 2**31 else None
    narrow = lambda r: str([fits(r[c]) if c in ("timestamp", "sunrise", "sunset") else r[c] for c in [*READING_KEY, "arrival_ts", *OBSERVATION_COLUMNS]])
    assert sorted(map(narrow, rows)) == sorted(map(narrow, before))
    assert any(r.rain_1h is not None for r in rows) and any(r.clouds is not None for r in rows)
    consumer.upgrade_weather_schema(spark, sf_odd, path)
    assert versions.newest_version(spark, path) == version == 2


def test_times_of_any_size(spark):
    values = [-62135596801, -62135596800, 0, 2**31, 253402300799, 253402300800, 2**62, "null", '"5"']
    text = ",".join(f'{{"data_dt":{v},"data_alert_description":"x","data_clouds":7}}' for v in values)
    frame = spark.createDataFrame([("t", 0, 0, dt.datetime(2026, 3, 2), None, f"[{text}]".encode())], FEED_RECORD)
    got = ingest.wide_observations(frame).orderBy("pos").select(F.unix_seconds("timestamp").alias("at"), "alert_description", "clouds").collect()
    assert [r.at for r in got] == [None, -62135596800, 0, 2**31, 253402300799, None, None, None, None]
    assert {(r.alert_description, r.clouds) for r in got} == {("x", 7)}


def test_drift_matches_a_plain_count(spark, sf_odd):
    kinds = {name: kind.simpleString() for name, kind in WIRE_FIELDS if name != "region_name"}
    fetched = {r["request_id"]: r["fetched_at"].replace(tzinfo=None) for r in brute.rows(sf_odd, "poll_responses")}
    want = collections.defaultdict(lambda: [0, dt.datetime.max, dt.datetime.min, 0])
    names = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}
    for r in producer.flatten_response_json(spark, sf_odd).collect():
        value, kind, at = json.loads(r.value_json), kinds.get(r.key), fetched[r.request_id]
        fits = kind == "string" or (kind == "double" and type(value) in (int, float)) or (kind == "int" and type(value) is int and -2**31 <= value < 2**31)
        entry = want[r.key, names[type(value)]]
        entry[:] = entry[0] + 1, min(entry[1], at), max(entry[2], at), entry[3] + (value is not None and not fits)
    got = producer.provider_schema_drift(spark, sf_odd).collect()
    assert {(r.key, r.json_type): [r.responses, r.first_seen, r.last_seen, r.lost] for r in got} == dict(want)


def test_values_that_the_wire_schema_loses(spark):
    cases = [("data_clouds", "5", 0), ("data_clouds", "2147483648", 1), ("data_clouds", '"5"', 1), ("data_clouds", "null", 0), ("data_temp", "5", 0), ("data_temp", "1e3", 0),
             ("data_temp", "true", 1), ("timezone", "5", 0), ("timezone", "{}", 0), ("region_name", '"A"', 1), ("new", "1", 1), ("DATA_TEMP", "1", 1), ("data_dt", "99999999999999999999", 1)]
    for key, value, lost in cases:
        pairs = spark.createDataFrame([(key, value, dt.datetime(2026, 3, 2))], "key string, value_json string, fetched_at timestamp")
        assert quality.provider_schema_drift(pairs).first().lost == lost, (key, value)


def test_repaired_cycles_would_be_published(spark, sf_odd):
    plan = monitoring.plan_repair_requests(spark, sf_odd)
    rows = plan.collect()
    assert rows and len({(r.station_id, r.cycle_epoch, r.lag_s) for r in rows}) == len(rows)
    stored = collections.Counter((r["station_id"], r["cycle_epoch"], r["lag_s"]) for r in brute.rows(sf_odd, "poll_responses"))
    assert all(r.attempts == stored[r.station_id, r.cycle_epoch, r.lag_s] for r in rows)

    responses, stations, networks = (read(spark, sf_odd) for read in (tables.poll_responses, tables.stations, tables.networks))
    report = lambda found: {(r.network_id, r.cycle_epoch): r.accepted for r in acquire.cycle_completeness_report(found, stations, networks).collect()}
    cycles = {(r.network_id, r.cycle_epoch) for r in rows}
    before = report(responses)
    assert not any(before.get(cycle) for cycle in cycles)
    answers = plan.select((F.lit(10**12) + F.monotonically_increasing_id()).alias("request_id"), "network_id", "station_id", "cycle_epoch", "lag_s", "dt",
                          F.lit(dt.datetime(2030, 1, 1)).alias("fetched_at"), F.lit(200).alias("status"), F.lit('{"data":[]}').alias("body"))
    after = report(responses.unionByName(answers))
    assert all(after[cycle] for cycle in cycles)
    # Every missing cycle that could not be published has requests in the plan.
    outages = monitoring.feed_outages(spark, sf_odd).collect()
    assert len(cycles) == sum(r.rejected + r.unlogged for r in outages)
