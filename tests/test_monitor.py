"""Arrival monitoring over raw records."""

import datetime as dt
import random

from stationstream.operators import monitor

REC = "topic string, partition int, offset long, arrival_ts timestamp"
T0 = dt.datetime(2026, 3, 2)


def recs(spark, rows):
    return spark.createDataFrame(rows, REC)


def test_gap_threshold_is_strict(spark):
    ts = [T0, T0 + dt.timedelta(seconds=1200), T0 + dt.timedelta(seconds=2401), T0 + dt.timedelta(seconds=2401)]
    rows = [("t", i % 2, i, t) for i, t in enumerate(ts)]
    gaps = monitor.arrival_gaps(recs(spark, rows)).collect()
    assert [(g.prev_ts, g.arrival_ts, g.gap_s) for g in gaps] == [(ts[1], ts[2], 1201.0)]


def test_previous_arrival_across_buckets_matches_sorting(spark):
    rng = random.Random(1)
    rows = []
    for topic in ("a", "b"):
        t = T0
        for i in range(300):
            t += dt.timedelta(seconds=rng.choice([0, 5, 60, 900, 1300, 7200]), microseconds=rng.randrange(1000))
            rows.append((topic, rng.randrange(4), i, t))
    got = {(r.topic, r.arrival_ts, r.prev_ts) for r in monitor.previous_arrival(recs(spark, rows), bucket_us=600_000_000).collect()}
    want = set()
    for topic in ("a", "b"):
        ts = sorted(t for tp, _, _, t in rows if tp == topic)
        want |= {(topic, t, p) for p, t in zip([None] + ts[:-1], ts)}
    assert got == want


def test_stale_feed_alerts_as_of(spark):
    rows = [("a", 0, 0, T0), ("b", 0, 0, T0 + dt.timedelta(seconds=1500)), ("c", 0, 0, T0 + dt.timedelta(hours=5))]
    got = {r.topic: r.silent_s for r in monitor.stale_feed_alerts(recs(spark, rows)).collect()}
    assert got == {"a": 18000.0, "b": 16500.0}
    got = {r.topic: r.silent_s for r in monitor.stale_feed_alerts(recs(spark, rows), as_of="2026-03-02 00:45:00").collect()}
    assert got == {"a": 2700.0}


def test_arrival_volume_hours(spark):
    rows = [("a", 0, i, T0 + dt.timedelta(minutes=25 * i)) for i in range(6)]
    got = sorted((r.window_start, r.messages) for r in monitor.arrival_volume(recs(spark, rows)).collect())
    assert got == [(T0, 3), (T0 + dt.timedelta(hours=1), 2), (T0 + dt.timedelta(hours=2), 1)]


def test_network_ticks_respect_activity(spark):
    nets = spark.createDataFrame(
        [(1, "t1", 900, [0], dt.datetime(2026, 3, 8, 23, 20), None),
         (2, "t2", 900, [0], dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 2, 0, 30)),
         (3, "t3", 900, [0], dt.datetime(2026, 3, 10), None)],
        "network_id long, topic string, poll_every_s int, lags_s array<int>, active_from timestamp, active_to timestamp",
    )
    ticks = monitor.network_ticks(nets, "2026-03-02 00:00:00", "2026-03-09 00:00:00").collect()
    by_net = {}
    for r in ticks:
        by_net.setdefault(r.network_id, []).append(r.tick)
    assert len(by_net[1]) == 2 and min(by_net[1]) == 1773012600
    assert sorted(by_net[2]) == [1772409600, 1772410500] and 3 not in by_net
