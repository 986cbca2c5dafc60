"""Permissive envelope parsing and the observation projection."""

import datetime as dt

from pyspark.sql import types as T

from stationstream.operators import ingest, quality
from stationstream.schemas import FEED_RECORD


def records(spark, values):
    rows = [
        ("t", 0, i, dt.datetime(2026, 3, 2, 0, 0, i), None, None if v is None else v.encode("utf-8"))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, FEED_RECORD)


def readings_per_record(spark, values):
    out = ingest.parse_envelopes(records(spark, values)).groupBy("offset").count().collect()
    got = {r["offset"]: r["count"] for r in out}
    return [got.get(i, 0) for i in range(len(values))]


def test_unusable_values_give_no_rows(spark):
    values = [None, "", "not json", "[", '[{"data_dt": 1}', "[]", '[{"data_dt": 1}, 5]']
    assert readings_per_record(spark, values) == [0] * len(values)


def test_bare_object_and_null_elements(spark):
    values = ['{"data_dt": 1}', "[{}]", "[null]", '[{"data_dt": 1}, null]']
    assert readings_per_record(spark, values) == [1, 1, 1, 2]


def test_mistyped_fields_are_null_neighbours_survive(spark):
    value = (
        '[{"data_dt": 1.5, "data_temp": 2.5, "region_name": "a"},'
        ' {"data_dt": 2147483648, "data_temp": "7", "region_name": 5},'
        ' {"DATA_DT": 9, "zz": 3, "data_temp": 3, "data_pressure": "NaN"}]'
    )
    rows = ingest.parse_envelopes(records(spark, [value])).orderBy("pos").collect()
    assert [(r.data_dt, r.data_temp, r.region_name) for r in rows] == [
        (None, 2.5, "a"),
        (None, None, "5"),
        (None, 3.0, None),
    ]
    assert rows[2].data_pressure is None


def test_epochs_past_2038_do_not_fit(spark):
    value = '[{"data_dt": 2147483647}, {"data_dt": 2147483648}]'
    obs = ingest.observations(records(spark, [value])).orderBy("pos").collect()
    assert obs[0].timestamp == dt.datetime(2038, 1, 19, 3, 14, 7)
    assert obs[1].timestamp is None


def test_observation_columns_and_times(spark):
    value = '[{"data_dt": 1704067200, "data_sunrise": 1704067200, "data_temp": 20.0, "region_name": " Port "}]'
    obs = ingest.observations(records(spark, [value]))
    assert obs.columns[:5] == ["topic", "partition", "offset", "pos", "arrival_ts"]
    assert obs.columns[-1] == "timestamp" and "data_clouds" not in obs.columns
    row = obs.collect()[0]
    assert row.timestamp == dt.datetime(2024, 1, 1) and row.region == " Port "
    doc = ingest.weather_documents(obs).collect()[0]
    assert doc.timestamp == "2024-01-01 00:00:00" and doc.sunset is None


def test_one_parse_per_record(spark):
    """The parse and the explode are one generator: one from_json in the plan."""
    obs = ingest.observations(records(spark, ['[{"data_dt": 1}]']))
    plan = obs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_quarantine_reasons(spark):
    values = [None, "[]", "{bad", '[{"data_dt": 1}]', '[1]']
    got = {r.offset: r.reason for r in quality.quarantine_bad_messages(records(spark, values)).collect()}
    assert got == {0: "null_value", 1: "empty_array", 2: "unparsable", 4: "unparsable"}


def test_invalid_utf8_is_replaced_in_archive(spark):
    from stationstream.streaming.archive import archive_rows

    # made-up bytes for the test: a Latin-1 'e acute' inside ASCII text
    df = spark.createDataFrame([("t", 0, 0, dt.datetime(2026, 3, 2), None, b"caf\xe9!")], FEED_RECORD)
    assert archive_rows(df).collect()[0].message == "caf�!"


def test_late_message_report(spark):
    base = 1772409600
    values = [
        f'[{{"data_dt": {base - 1300}}}, {{"data_dt": null}}]',
        f'[{{"data_dt": {base - 1200}}}]',
        "[{}]",
    ]
    df = spark.createDataFrame(
        [("t", 0, i, dt.datetime.fromtimestamp(base, dt.timezone.utc).replace(tzinfo=None), None, v.encode())
         for i, v in enumerate(values)],
        FEED_RECORD,
    )
    late = quality.late_message_report(df).collect()
    assert [(r.offset, r.lateness_s) for r in late] == [(0, 1300.0)]


def test_region_name_variants(spark):
    st = spark.createDataFrame(
        [(1, 1, "Port Velmora"), (2, 2, "Port Velmora "), (3, 3, "PORT VELMORA"), (4, 4, "Galria"), (5, 5, "Port Velmora")],
        "station_id long, network_id long, name string",
    )
    rows = quality.region_name_variants(st).collect()
    assert len(rows) == 1
    assert rows[0].variants == ["PORT VELMORA", "Port Velmora", "Port Velmora "] and rows[0].stations == 4


def test_schema_types(spark):
    obs = ingest.observations(records(spark, ["[]"]))
    types = dict((f.name, f.dataType) for f in obs.schema.fields)
    assert types["humidity"] == T.IntegerType() and types["timestamp"] == T.TimestampType()
    assert types["pos"] == T.IntegerType()


def _parses_per_node(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.count("from_json(") for line in plan.split("\n") if "from_json(" in line and "FileScan" not in line]


def test_record_checks_parse_once(spark):
    df = records(spark, ['[{"data_dt": 1}]', "[]"])
    for op in (quality.quarantine_bad_messages, quality.late_message_report, quality.message_quality_by_topic):
        assert _parses_per_node(op(df)) == [1], op.__name__


def test_reply_decoding_parses_each_text_once(spark):
    from stationstream.operators import predictions

    replies = spark.createDataFrame(
        [(1, 0, "R", dt.datetime(2026, 3, 2), 200, '{"predictions":[{"timestamp":"a"}]}')],
        "reply_id long, batch_id long, region string, sent_at timestamp, status int, body string",
    )
    assert _parses_per_node(predictions.decode_forecast_replies(replies)) == [1, 1]


def test_temperature_anomalies_flags_a_spike(spark):
    base = 1772409600
    # made-up readings for the test: a steady day with one implausible spike
    temps = [15.0 + 0.1 * (i % 5) for i in range(40)] + [95.0]
    value = "[" + ", ".join(
        f'{{"data_dt": {base + 900 * i}, "data_temp": {t}, "region_name": "R"}}' for i, t in enumerate(temps)) + "]"
    obs = ingest.observations(records(spark, [value]))
    got = quality.temperature_anomalies(obs).collect()
    assert [(r.pos, r.temp) for r in got] == [(40, 95.0)] and got[0].z > 4
