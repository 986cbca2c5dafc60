"""Producer path: response choice, cycle gate, envelopes, backfill, flatten."""

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from stationstream.functions.flatten import flat_object
from stationstream.operators import acquire
from stationstream.plans import producer
from stationstream.schemas import OBSERVATION_SOURCES, WIRE_FIELDS
from stationstream.sinks.topic import publish_envelopes, unpublished
from stationstream.sources import tables
from tests import brute

KINDS = {"IntegerType()": "int", "DoubleType()": "double", "StringType()": "string"}


def test_flatten_rule_examples():
    cases = [
        ('{"a":{"b":{"c":1}}}', {"a_b_c": 1}),
        ('{"w":[{"id":1,"m":"x"},{"id":2}]}', {"w_id": 2, "w_m": "x"}),
        ('{"t":[1,2,3]}', {"t_": 3}),
        ('{"t":[[1,2],[3]]}', {"t_": [3]}),
        ('{"t":[{"a":1},5]}', {"t_a": 1, "t_": 5}),
        ('{"a":[],"b":{},"c":null}', {"c": None}),
        ('{"a_b":1,"a":{"b":2}}', {"a_b": 2}),
        ('{"":{"a":1}}', {"a": 1}),
        ('{"w":[{"id":1},{"id":null}]}', {"w_id": None}),
        ('{"a":{"x":1},"a":{"y":2}}', {"a_y": 2}),
        ('{"a":{"":{"b":1}}}', {"a__b": 1}),
    ]
    for text, want in cases:
        assert flat_object(text) == want, text


def test_envelopes_match_model(spark, sf_odd):
    for tables_dir in (sf_odd,):
        want = brute.envelopes(tables_dir)
        env = acquire.publish_complete_cycles(*producer._inputs(spark, tables_dir)).collect()
        got = {(r.network_id, r.cycle_epoch): (r.topic, r.readings, json.loads(r.value)) for r in env}
        assert set(got) == set(want)
        for k, (topic, readings) in want.items():
            assert got[k][0] == topic
            assert got[k][1] == len(readings)
            assert got[k][2] == readings


def test_rerun_publishes_nothing_twice(spark, sf_small, scratch):
    env = acquire.publish_complete_cycles(*producer._inputs(spark, sf_small))
    first = publish_envelopes(spark, env, f"{scratch}/topic")
    second = publish_envelopes(spark, env, f"{scratch}/topic")
    assert first > 0 and second == 0
    published = spark.read.parquet(f"{scratch}/topic")
    assert published.count() == first
    assert published.where(F.col("key").isNotNull()).count() == 0


def test_publishing_reads_only_the_ledger_of_its_dates(spark, scratch):
    day = 86_400
    cycles = lambda *ticks: spark.createDataFrame([(1, t, "wx.t", 1, "[{}]") for t in ticks], "network_id long, cycle_epoch long, topic string, readings int, value string")
    assert publish_envelopes(spark, cycles(0, 900, day), f"{scratch}/topic") == 3
    fresh = unpublished(spark, cycles(900, 1800), f"{scratch}/topic", ["1970-01-01"])
    assert [r.cycle_epoch for r in fresh.collect()] == [1800]
    read = {file.split("cycle_date=")[1][:10] for file in fresh.inputFiles()}
    assert read == {"1970-01-01"}
    assert publish_envelopes(spark, cycles(day, 2 * day), f"{scratch}/topic") == 1


def test_backfill_matches_model(spark, sf_odd):
    kinds = {n: KINDS[repr(t)] for n, t in WIRE_FIELDS}
    want = []
    for (net, cyc), (_, readings) in brute.envelopes(sf_odd).items():
        for pos, doc in enumerate(readings):
            row = [net, cyc, pos]
            for name, source, is_time in OBSERVATION_SOURCES:
                v = brute.typed(doc.get(source), kinds[source])
                if is_time and v is not None:
                    v = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
                row.append(v)
            want.append(tuple(row))
    got = [tuple(r) for r in producer.backfill_observations_from_responses(spark, sf_odd).collect()]
    from tests.compare import same_rows

    ok, msg = same_rows(got, want)
    assert ok, msg


def test_flatten_json_matches_model(spark, sf_odd):
    want = set()
    for r in brute.rows(sf_odd, "poll_responses"):
        obj = brute.as_object(r["body"]) if r["status"] == 200 else None
        if obj is None:
            continue
        for k, v in brute.flatten(obj).items():
            want.add((r["request_id"], k, json.dumps(v, sort_keys=True)))
    got = {
        (r.request_id, r.key, json.dumps(json.loads(r.value_json), sort_keys=True))
        for r in producer.flatten_response_json(spark, sf_odd).collect()
    }
    assert got == want


def _struct_model(body):
    """Known-schema flatten of one body: last non-null value under lists."""
    obj = brute.as_object(body)
    fields = {n: KINDS[repr(t)] for n, t in WIRE_FIELDS if n != "region_name"}
    out = {n: None for n in fields}
    if obj is None:
        return out
    doc = brute.plain(obj)

    def as_list(v):
        if isinstance(v, dict):
            return [v]
        if isinstance(v, list) and all(isinstance(x, dict) or x is None for x in v):
            return [x for x in v if x is not None]
        return []

    items = as_list(doc.get("data"))
    weather = [w for it in items for w in as_list(it.get("weather"))]
    for name, kind in fields.items():
        if name.startswith("data_weather_"):
            src, key = weather, name[len("data_weather_"):]
        elif name.startswith("data_"):
            src, key = items, name[len("data_"):]
        else:
            out[name] = brute.typed(doc.get(name), kind)
            continue
        values = [brute.typed(x.get(key), kind) for x in src]
        values = [v for v in values if v is not None]
        out[name] = values[-1] if values else None
    return out


def test_flatten_struct_matches_model(spark, sf_odd):
    got = {r.request_id: r.asDict() for r in producer.flatten_response_struct(spark, sf_odd).collect()}
    n = 0
    for r in brute.rows(sf_odd, "poll_responses"):
        if r["status"] != 200:
            continue
        want = _struct_model(r["body"])
        row = got[r["request_id"]]
        for k, v in want.items():
            assert row[k] == v, (r["request_id"], k, row[k], v)
        n += 1
    assert n == len(got)


def test_one_failure_voids_the_cycle(spark):
    nets = spark.createDataFrame(
        [(1, "c", "wx.t", 900, [0, 660], "en", dt.datetime(2020, 1, 1), None)],
        "network_id long, code string, topic string, poll_every_s int, lags_s array<int>, lang string, "
        "active_from timestamp, active_to timestamp",
    )
    st = spark.createDataFrame(
        [(s, 1, f"S{s}", 10.0, 20.0, s, dt.datetime(2020, 1, 1)) for s in range(13)],
        "station_id long, network_id long, name string, latitude double, longitude double, list_pos int, added_at timestamp",
    )
    body = '{"lat":10.0,"lon":20.0,"data":[{"dt":1,"temp":20.5}]}'
    resp = [
        (s * 2 + lag_i, 1, s, 1704067200, lag, 1704067200 - lag, 500 if (s, lag) == (4, 660) else 200,
         body, dt.datetime(2024, 1, 1))
        for s in range(13)
        for lag_i, lag in enumerate([0, 660])
    ]
    pr = spark.createDataFrame(
        resp,
        "request_id long, network_id long, station_id long, cycle_epoch long, lag_s int, dt long, status int, "
        "body string, fetched_at timestamp",
    )
    assert acquire.keep_complete_pairs(pr, nets).count() == 24
    report = acquire.cycle_completeness_report(pr, st, nets).collect()[0]
    assert (report.expected, report.ok, report.failed, report.missing, report.complete_stations, report.accepted) == (
        26, 25, 1, 0, 12, False)
    assert acquire.publish_complete_cycles(pr, st, nets).count() == 0


def test_request_plan_urls(spark):
    nets = spark.createDataFrame(
        [(1, "c", "wx.t", 900, [0, 660, 660], "en", dt.datetime(2026, 3, 2, 0, 5), dt.datetime(2026, 3, 2, 1, 0))],
        "network_id long, code string, topic string, poll_every_s int, lags_s array<int>, lang string, "
        "active_from timestamp, active_to timestamp",
    )
    st = spark.createDataFrame(
        [(7, 1, "A", 34.0, -13.2693, 0, dt.datetime(2020, 1, 1)), (8, 9, "B", 1.0, 1.0, 0, dt.datetime(2020, 1, 1))],
        "station_id long, network_id long, name string, latitude double, longitude double, list_pos int, added_at timestamp",
    )
    plan = acquire.plan_poll_requests(nets, st).orderBy("cycle_epoch", "lag_s").collect()
    ticks = sorted({r.cycle_epoch for r in plan})
    assert ticks == [1772410500, 1772411400, 1772412300]
    assert len(plan) == 6 and {r.station_id for r in plan} == {7}
    assert plan[1].url == (
        "https://provider.invalid/data/3.0/onecall/timemachine?lat=34&lon=-13.2693&units=metric&dt=1772409840"
    )
    assert "appid" not in plan[1].url


def test_fetch_records_status_and_raised(spark):
    plan = spark.createDataFrame(
        [(1, s, 100, 0, 100 - s, f"http://x.invalid/?s={s}") for s in range(6)],
        "network_id long, station_id long, cycle_epoch long, lag_s int, dt long, url string",
    )

    class Fake:
        # made-up provider for the test: odd stations fail, station 4 raises
        def __call__(self, url):
            s = int(url.rsplit("=", 1)[1])
            if s == 4:
                raise TimeoutError("made up")
            return (200, "{}") if s % 2 == 0 else (503, "<html>busy</html>")

    got = {r.station_id: (r.status, r.body) for r in acquire.fetch_observations(plan, Fake, partitions=2).collect()}
    assert got[0] == (200, "{}") and got[1] == (503, "<html>busy</html>") and got[4] == (None, None)


def test_station_failure_rates_network_choice(spark):
    pr = spark.createDataFrame(
        [(i, net, 5, 0, 0, 0, st, None, dt.datetime(2024, 1, 1)) for i, (net, st) in
         enumerate([(2, 200), (1, 200), (2, None), (1, 429)])],
        "request_id long, network_id long, station_id long, cycle_epoch long, lag_s int, dt long, status int, "
        "body string, fetched_at timestamp",
    )
    r = acquire.station_failure_rates(pr).collect()[0]
    assert (r.network_id, r.requests, r.ok, r.failed, r.raised, r.ok_share) == (1, 4, 2, 1, 1, 0.5)


def test_tables_read(spark, sf_small):
    assert tables.networks(spark, sf_small).count() > 0


def test_a_folder_of_the_topic_gets_one_file_a_run(spark, scratch):
    cycles = spark.range(0, 40, 1, 4).select(
        (F.col("id") % 2).alias("network_id"), (F.col("id") * 900 + 1772409600).alias("cycle_epoch"),
        F.concat(F.lit("t"), F.col("id") % 2).alias("topic"), F.lit(1).alias("readings"), F.lit("[]").alias("value"))
    assert publish_envelopes(spark, cycles, f"{scratch}/topic") == 40
    assert len(glob.glob(f"{scratch}/topic/*/*/*.parquet")) == 2
