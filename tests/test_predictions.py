"""Forecast replies and the prediction store."""

import datetime as dt
import json

from stationstream.operators import predictions

REPLY = "reply_id long, batch_id long, region string, sent_at timestamp, status int, body string"
STORE = "doc_id string, region string, timestamp string, temperature double, lower double, upper double"
T0 = dt.datetime(2026, 3, 2, 1, 0)


def reply(rid, batch, region, preds, status=200):
    body = preds if isinstance(preds, str) else json.dumps({"predictions": preds, "model": "m"})
    return (rid, batch, region, T0 + dt.timedelta(seconds=rid), status, body)


def pred(ts, temp, note=None):
    return {"timestamp": ts, "temperature": temp, "lower": note, "upper": note}


def store_after(spark, stored_rows, reply_rows):
    stored = spark.createDataFrame(stored_rows, STORE)
    replies = spark.createDataFrame(reply_rows, REPLY)
    incoming = predictions.incoming_elements(predictions.decode_forecast_replies(replies))
    out = predictions.apply_predictions(stored, incoming)
    return sorted((r.temperature, r.lower) for r in out.collect())


def test_upsert_rules(spark):
    k = "2026-03-02 01:15:00"
    def row(i, t, note):
        return (f"d{i}", "R", k, t, note, note)

    assert store_after(spark, [], [reply(1, 0, "R", [pred(k, 20.0, 1.0)])]) == [(20.0, 1.0)]
    assert store_after(spark, [row(1, 20.0, 1.0)], [reply(1, 0, "R", [pred(k, 21.0, 2.0)])]) == [(21.0, 1.0)]
    assert store_after(spark, [row(1, 20.0, 1.0), row(2, 19.0, 2.0)], [reply(1, 0, "R", [pred(k, 21.0, 3.0)])]) == [
        (21.0, 1.0), (21.0, 2.0)]
    assert store_after(spark, [], [reply(1, 0, "R", [pred(k, 20.0, 1.0)]), reply(2, 0, "R", [pred(k, 22.0, 2.0)])]) == [
        (22.0, 1.0)]
    assert store_after(spark, [row(1, 20.0, 1.0)], [reply(1, 0, "R", [pred(k, None, 2.0)])]) == [(None, 1.0)]
    assert store_after(spark, [row(1, 20.0, 1.0)], []) == [(20.0, 1.0)]


def test_later_batch_wins_over_send_order(spark):
    k = "2026-03-02 01:15:00"
    rows = [reply(1, 5, "R", [pred(k, 5.0, 1.0)]), reply(2, 4, "R", [pred(k, 4.0, 2.0)])]
    assert store_after(spark, [], rows) == [(5.0, 2.0)]


def test_decode_skips_bad_bodies_and_non_objects(spark):
    rows = [
        reply(1, 0, "R", '{"predictions":[{"timestamp":"a","temperature":"x"}, 5, {"timestamp":"b"}],"model":"m"}'),
        reply(2, 0, "R", '{"predictions":[{"timestamp":"c","temperature":1}],"mod'),
        reply(3, 0, "R", [pred("d", 1.0)], status=500),
        reply(4, 0, None, [pred("e", 2.0)]),
        reply(5, 0, "R", '[{"predictions":[]}]'),
    ]
    got = predictions.decode_forecast_replies(spark.createDataFrame(rows, REPLY)).collect()
    assert sorted((r.reply_id, r.pos, r.timestamp, r.temperature) for r in got) == [
        (1, 0, "a", None), (1, 2, "b", None), (4, 0, "e", 2.0)]


def test_decode_skips_strings_that_hold_objects(spark):
    # Made-up replies: text that looks like a prediction beside real ones.
    real = {"timestamp": "2026-03-02 12:00:00", "temperature": 1.5}
    bodies = [json.dumps({"predictions": [text, real]}) for text in (json.dumps(real), " \n" + json.dumps(real), "{}", "x")]
    rows = [(i, 1, "A", dt.datetime(2026, 3, 2), 200, body) for i, body in enumerate([*bodies, bodies[0].replace("{", "\\u007b", 2).replace("\\u007b", "{", 1)])]
    replies = spark.createDataFrame(rows, "reply_id long, batch_id long, region string, sent_at timestamp, status int, body string")
    got = predictions.decode_forecast_replies(replies).select("reply_id", "pos", "temperature").collect()
    assert sorted(map(tuple, got)) == [(i, 1, 1.5) for i in range(5)]


def test_route_and_failed(spark):
    rows = [reply(1, 0, "R", []), reply(2, 0, "R", "{}", status=500), (3, 0, "R", T0, None, None)]
    df = spark.createDataFrame(rows, REPLY)
    assert {r.reply_id: r.route for r in predictions.route_forecast_replies(df).collect()} == {
        1: "ok", 2: "failed", 3: "failed"}
    assert sorted(r.reply_id for r in predictions.failed_replies(df).collect()) == [2, 3]


def test_apply_twice_is_idempotent(spark, sf_small):
    from stationstream.plans.store import apply_replies
    from stationstream.sources import tables

    stored = tables.stored_predictions(spark, sf_small)
    replies = tables.forecast_replies(spark, sf_small)
    once = apply_replies(stored, replies)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = apply_replies(once, replies)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_upsert_effects_sequential_model(spark, sf_small):
    """Batch-by-batch application in Python agrees with the set-based report."""
    from stationstream.sources import tables

    stored = tables.stored_predictions(spark, sf_small)
    decoded = predictions.decode_forecast_replies(tables.forecast_replies(spark, sf_small))
    incoming = predictions.incoming_elements(decoded).collect()
    store = {}
    for r in stored.collect():
        store[(r.region, r.timestamp)] = store.get((r.region, r.timestamp), 0) + 1
    want = {}
    for b in sorted({r.batch_id for r in incoming}):
        keys = {(r.region, r.timestamp) for r in incoming if r.batch_id == b}
        inserted = sum(1 for k in keys if store.get(k, 0) == 0)
        updated = sum(store.get(k, 0) for k in keys)
        for k in keys:
            store[k] = store.get(k, 0) or 1
        want[b] = (len(keys), inserted, updated)
    got = {r.batch_id: (r.keys, r.inserted, r.updated_rows)
           for r in predictions.upsert_effects_by_batch(stored, predictions.incoming_elements(decoded)).collect()}
    assert got == want
