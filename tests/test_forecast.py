"""Baseline trend forecast, backtest, learned model, payloads, summaries."""

import datetime as dt
import math
import random

import numpy as np

from stationstream.operators import forecast, summaries

OBS = "region string, timestamp timestamp, temp double"
T0 = dt.datetime(2024, 1, 1)


def obs(spark, rows):
    return spark.createDataFrame(rows, OBS)


def test_two_points_newest_first(spark):
    rows = [("R", T0, 21.1), ("R", T0 - dt.timedelta(seconds=660), 20.0)]
    out = forecast.forecast_temperature(obs(spark, rows)).orderBy("timestamp").collect()
    assert len(out) == 8
    assert out[0].timestamp == T0 + dt.timedelta(seconds=900)
    assert math.isclose(out[0].temperature, 21.1 + 1.1 / 660 * 900, rel_tol=1e-12)
    assert math.isclose(out[0].temperature, 22.6, abs_tol=1e-9)


def test_single_time_gives_mean_and_nulls_ignored(spark):
    rows = [("R", T0, 10.0), ("R", T0, 14.0), ("R", None, 99.0), ("R", T0, None), ("N", T0, None), (None, T0, 5.0)]
    out = forecast.forecast_temperature(obs(spark, rows)).collect()
    assert {r.region for r in out} == {"R"}
    assert all(r.temperature == 12.0 for r in out)


def test_matches_least_squares(spark):
    rng = random.Random(7)
    rows = [("R", T0 + dt.timedelta(seconds=rng.randrange(0, 86400)), rng.uniform(-5, 30)) for _ in range(200)]
    x = np.array([(t - T0).total_seconds() for _, t, _ in rows])
    y = np.array([v for _, _, v in rows])
    b, a = np.polyfit(x - x.max(), y, 1)
    got = forecast.forecast_temperature(obs(spark, rows)).orderBy("timestamp").collect()
    for k, r in enumerate(got, start=1):
        assert math.isclose(r.temperature, a + b * 900 * k, rel_tol=1e-9, abs_tol=1e-9)


def test_backtest_brute_force(spark):
    rng = random.Random(3)
    rows = [("R", T0 + dt.timedelta(minutes=15 * i), 10 + 3 * math.sin(i / 8) + rng.random()) for i in range(60)]
    rows += rows[:5]
    got = forecast.forecast_backtest(obs(spark, rows)).collect()[0]
    pts = [(t, v) for _, t, v in rows]
    seen = {}
    for t, v in pts:
        seen.setdefault(t, []).append(v)
    origins = sorted({t.replace(minute=0, second=0) + dt.timedelta(hours=h) for t, _ in pts for h in range(1, 7)})
    errs, used = [], set()
    for o in origins:
        win = [(t, v) for t, v in pts if o - dt.timedelta(hours=6) <= t < o]
        if not win:
            continue
        last = max(t for t, _ in win)
        xs = np.array([(t - last).total_seconds() for t, _ in win])
        ys = np.array([v for _, v in win])
        if len(set(xs)) == 1:
            a, b = ys.mean(), 0.0
        else:
            b, a = np.polyfit(xs, ys, 1)
        for k in range(1, 9):
            tk = last + dt.timedelta(seconds=900 * k)
            if tk in seen:
                errs.append(abs(a + b * 900 * k - np.mean(seen[tk])))
                used.add(o)
    assert (got.origins, got.points) == (len(used), len(errs))
    assert math.isclose(got.mae, float(np.mean(errs)), rel_tol=1e-9)


def test_learned_model_beats_trend_on_held_out_days(spark):
    """Daily cycle plus noise: fit on 6 days, score the next two hours."""
    rng = random.Random(11)
    rows, held = [], []
    for region, phase in (("A", 0.0), ("B", 2.0)):
        for i in range(6 * 96):
            t = T0 + dt.timedelta(minutes=15 * i)
            s = (t - T0).total_seconds()
            rows.append((region, t, 15 + 8 * math.sin(2 * math.pi * s / 86400 + phase) + rng.gauss(0, 0.3)))
        last = T0 + dt.timedelta(minutes=15 * (6 * 96 - 1))
        for k in range(1, 9):
            t = last + dt.timedelta(seconds=900 * k)
            s = (t - T0).total_seconds()
            held.append(((region, t), 15 + 8 * math.sin(2 * math.pi * s / 86400 + phase)))
    df = obs(spark, rows)
    truth = dict(held)
    learned = {(r.region, r.timestamp): r.temperature for r in forecast.forecast_learned_model(df).collect()}
    trend = {(r.region, r.timestamp): r.temperature for r in forecast.forecast_temperature(df).collect()}
    assert set(learned) == set(truth) == set(trend)
    def mae(p):
        return sum(abs(p[k] - truth[k]) for k in truth) / len(truth)

    assert mae(learned) < 0.5 < mae(trend)


def test_payload_order_and_coordinates(spark):
    rows = [
        ("R", 2.0, 2.0, T0 + dt.timedelta(hours=1), 5.0),
        ("R", 1.0, 9.0, T0, None),
        ("R", 3.0, 3.0, T0, 4.0),
        ("R", None, 1.0, None, 1.0),
        ("R", 4.0, 4.0, None, 7.0),
    ]
    df = spark.createDataFrame(rows, "region string, lat double, lon double, timestamp timestamp, temp double")
    p = forecast.build_forecast_payloads(df).collect()[0]
    assert (p.latitude, p.longitude) == (1.0, 9.0)
    assert [(d.ds, d.y) for d in p.data] == [
        ("2024-01-01 00:00:00", 4.0), ("2024-01-01 00:00:00", None), ("2024-01-01 01:00:00", 5.0),
        (None, 1.0), (None, 7.0)]


def test_quantiles_are_observed_values_within_rank_bound(spark):
    rng = random.Random(5)
    vals = [round(rng.gauss(10, 5), 2) for _ in range(5000)]
    df = spark.createDataFrame([("R", None, v) for v in vals], OBS)
    r = summaries.approx_temperature_quantiles(df).collect()[0]
    s = sorted(vals)
    n = len(s)
    for q, v in ((0.5, r.p50), (0.9, r.p90)):
        assert v in vals
        ranks = [i + 1 for i, x in enumerate(s) if x == v]
        assert any(abs(k - q * n) <= 0.01 * n for k in ranks)


def test_distinct_regions_estimate(spark):
    rows = [("t", f"region-{i % 700}") for i in range(20000)]
    df = spark.createDataFrame(rows, "topic string, region_name string")
    est = summaries.approx_distinct_regions_per_topic(df).collect()[0].regions_est
    assert abs(est - 700) <= 0.05 * 700


def test_model_comparison_trend_half_equals_backtest(spark, sf_odd):
    """The trend half rebuilds each fit from hourly raw sums; it agrees with the
    stable per-origin fit of the backtest up to the rounding of those sums."""
    from stationstream.operators import ingest
    from stationstream.sources import tables

    obs = ingest.observations_of(tables.feed_messages(spark, sf_odd), ["region", "timestamp", "temp"])
    cmp_rows = {r.region: r for r in forecast.forecast_model_comparison(obs).collect()}
    bt = {r.region: r for r in forecast.forecast_backtest(obs).collect()}
    assert set(cmp_rows) == set(bt)
    for k, r in bt.items():
        c = cmp_rows[k]
        assert (c.origins, c.points) == (r.origins, r.points)
        assert math.isclose(c.mae_trend, r.mae, rel_tol=1e-6)


def test_readings_seconds_apart_give_one_trend_in_both_backtests(spark):
    for gap in (1, 3):
        late = T0 + dt.timedelta(minutes=45)
        rows = [("R", late - dt.timedelta(seconds=gap), 10.0), ("R", late, 10.5), ("R", late + dt.timedelta(minutes=15), 11.0)]
        df = obs(spark, rows)
        backtest = forecast.forecast_backtest(df, window_hours=1).collect()[0]
        both = forecast.forecast_model_comparison(df, trend_hours=1).collect()[0]
        assert math.isclose(backtest.mae, abs(10.25 + 0.5 / gap * (900 + gap / 2) - 11.0), rel_tol=1e-6)
        assert math.isclose(both.mae_trend, backtest.mae, rel_tol=1e-9)


def test_learned_model_stays_near_a_short_history(spark):
    rng = random.Random(9)
    for hours in (1, 5, 20, 30):
        rows = [("R", T0 + dt.timedelta(minutes=15 * i), 12 + rng.random()) for i in range(4 * hours)]
        assert all(10 < r.temperature < 15 for r in forecast.forecast_learned_model(obs(spark, rows)).collect())


def test_model_comparison_prefers_seasonal_on_daily_cycle(spark):
    rng = random.Random(2)
    rows = [
        ("R", T0 + dt.timedelta(minutes=15 * i),
         15 + 8 * math.sin(2 * math.pi * i / 96) + rng.gauss(0, 0.2))
        for i in range(5 * 96)
    ]
    r = forecast.forecast_model_comparison(obs(spark, rows)).collect()[0]
    assert r.points > 0 and r.mae_learned < r.mae_trend
