"""Forecast intervals: what they may know, which rows there are, and how often they hold."""

import os

import numpy as np
from pyspark.sql import functions as F

from stationstream.operators import intervals
from stationstream.plans import forecasting


def series(days, seed=1):
    """A made-up daily course with gaps, drift and noise."""
    rng = np.random.default_rng(seed)
    us = np.sort(rng.choice(days * 96, days * 80, replace=False)) * intervals.STEP_US
    day = us / (24 * intervals.HOUR_US)
    return us, 12 + 4 * np.sin(2 * np.pi * day) + 0.5 * day + rng.normal(0, 0.5, len(us))


def test_forecasts_depend_on_earlier_observations_only():
    us, temp = series(4)
    whole = intervals.track_and_forecast(us, temp)
    for upto in (1, 2, 50, 200):
        known = intervals.track_and_forecast(us[:upto], temp[:upto])
        ready = whole["origin"] <= (us[upto] // intervals.HOUR_US) * intervals.HOUR_US
        for name in ("origin", "timestamp", "temperature", "lower", "upper"):
            n = min(ready.sum(), len(known[name]))
            assert np.array_equal(known[name][:n], whole[name][:n])


def test_one_spike_does_not_derail_the_forecast():
    us, temp = series(4)
    spiked = temp.copy()
    spiked[200] += 80
    before, after = (intervals.track_and_forecast(us, t)["temperature"] for t in (temp, spiked))
    assert np.abs(before - after).max() < 2


def test_feed_forecasts_hold_as_often_as_they_say(spark):
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = forecasting.forecast_intervals(spark, tables_dir).toPandas()
    assert not found.drop(columns="observed").isna().any().any() and not found.duplicated(["region", "origin", "timestamp"]).any()
    assert (found.lower <= found.temperature).all() and (found.temperature <= found.upper).all()

    points = forecasting.written_point_sums(spark, tables_dir).select("region", "timestamp", (F.col("sy_t") / F.col("c")).alias("temp")).toPandas()
    wanted = set()
    for region, at in zip(points.region, points.timestamp.dt.floor("h")):
        wanted |= {(region, at + np.timedelta64(h, "h")) for h in range(1, 7)}
    assert set(zip(found.region, found.origin)) == wanted and len(found) == 8 * len(wanted)

    found["k"] = (found.timestamp - found.origin).dt.total_seconds() // 900
    first = points.groupby("region").timestamp.min()
    later = found[(found.origin - found.region.map(first) >= np.timedelta64(24, "h")) & found.observed.notna()]
    assert len(later) >= 2000
    holds = ((later.observed >= later.lower) & (later.observed <= later.upper)).groupby(later.k).mean()
    assert holds.between(0.84, 0.96).all(), holds
    last = {region: own.sort_values("timestamp") for region, own in points.groupby("region")}
    naive = [last[r].temp.to_numpy()[last[r].timestamp.searchsorted(o) - 1] for r, o in zip(later.region, later.origin)]
    by_step = (later.observed - later.temperature).abs().groupby(later.k).mean()
    assert (by_step < (later.observed - naive).abs().groupby(later.k).mean()).all()
