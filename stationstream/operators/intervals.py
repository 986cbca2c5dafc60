"""Temperature forecasts with an interval, from a model that learns as it goes.

A region's temperature is a level and a daily course that both drift.  A
Kalman filter takes in one observation after another and knows at each moment
how sure it is of them, which gives every forecast a variance.  How far off
earlier forecasts turned out to be, as far as that is known by then, widens or
narrows the interval.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_US, STEP_US = 3_600_000_000, 900_000_000
#: Steps ahead, and hours before an origin of which one must have an observation.
HORIZON, RECENT_HOURS = 8, 6
#: Half the width of a 90 % interval in standard deviations.
REACH = 1.645
#: First guesses: standard deviations of level, daily course and a reading, in degrees.
UNSURE = np.array([20.0, 5, 5, 1.5, 1.5])
NOISE = 0.5
#: How far the level and the daily course drift in an hour, in the same unit.
DRIFT = np.array([0.25, 0.1, 0.1, 0.05, 0.05])
#: Weight of a new observation in the running noise, and of past errors that a forecast is held to be right before any is known.
FORGET, TRUST = 0.02, 20.0
#: Readings further off than this many standard deviations count as if they were so far off.
FARTHEST = 4.0

FORECAST_SCHEMA = "region string, origin timestamp, timestamp timestamp, temperature double, lower double, upper double, observed double"


def daily_course(us: np.ndarray) -> np.ndarray:
    """What level and two daily waves contribute at each time."""
    turn = 2 * np.pi * (us / (24 * HOUR_US) % 1)
    return np.stack([np.ones(len(us)), np.cos(turn), np.sin(turn), np.cos(2 * turn), np.sin(2 * turn)], 1)


def track_and_forecast(us: np.ndarray, temp: np.ndarray) -> dict[str, np.ndarray]:
    """Forecasts at every origin of one series with rising times; each depends on earlier observations only."""
    hours = us // HOUR_US
    origins = np.unique((np.unique(hours)[:, None] + np.arange(1, RECENT_HOURS + 1)).ravel())
    targets = origins[:, None] * HOUR_US + STEP_US * np.arange(1, HORIZON + 1)
    at = np.minimum(np.searchsorted(us, targets), len(us) - 1)
    observed = np.where(us[at] == targets, temp[at], np.nan)
    rows, ahead = daily_course(us), daily_course(targets.ravel()).reshape(*targets.shape, -1)
    lead = np.arange(1, HORIZON + 1) / 4

    mean, spread, noise, last = np.zeros(len(UNSURE)), np.diag(UNSURE**2), NOISE**2, us[0]
    mean[0] = temp[0]
    forecast, variance = np.empty(targets.shape), np.empty(targets.shape)
    done, known = 0, 0
    right = np.full(HORIZON, TRUST)  # sum of squared errors in units of their variance, against as many forecasts
    tried = np.full(HORIZON, TRUST)
    half = np.empty(targets.shape)
    for i, origin in enumerate(origins * HOUR_US):
        while done < len(us) and us[done] < origin:
            spread = spread + np.diag(DRIFT**2 * ((us[done] - last) / HOUR_US))
            last, row = us[done], rows[done]
            gain = spread @ row
            sure, off = row @ gain, temp[done] - row @ mean
            limit = FARTHEST * np.sqrt(sure + noise)
            off = min(max(off, -limit), limit)
            mean = mean + gain * (off / (sure + noise))
            spread = spread - np.outer(gain, gain) / (sure + noise)
            noise += FORGET * (max(off * off - sure, 0.01) - noise)
            done += 1
        # Forecasts whose last target lies before this origin have been put to the test.
        while known < i and targets[known, -1] < origin:
            tested = np.isfinite(observed[known])
            errors = (observed[known] - forecast[known]) ** 2 / variance[known]
            right += np.where(tested, np.minimum(errors, FARTHEST**2), 0)
            tried += tested
            known += 1
        wait = (origin - last) / HOUR_US + lead
        forecast[i] = ahead[i] @ mean
        variance[i] = ((ahead[i] @ spread) * ahead[i]).sum(1) + (ahead[i] ** 2 @ DRIFT**2) * wait + noise
        half[i] = REACH * np.sqrt(variance[i] * right / tried)
    return {"origin": np.repeat(origins * HOUR_US, HORIZON), "timestamp": targets.ravel(), "temperature": forecast.ravel(),
            "lower": (forecast - half).ravel(), "upper": (forecast + half).ravel(), "observed": observed.ravel()}


def _region_forecasts(points: pd.DataFrame) -> pd.DataFrame:
    points = points.sort_values("us")
    found = pd.DataFrame(track_and_forecast(points["us"].to_numpy(), points["temp"].to_numpy()))
    for name in ("origin", "timestamp"):
        found[name] = pd.to_datetime(found[name], unit="us", utc=True)
    found.insert(0, "region", points["region"].iloc[0])
    return found


def forecast_intervals(points: DataFrame) -> DataFrame:
    """Eight forecasts with a 90 % interval at every whole hour that follows an observation within six.

    ``points`` has one row per region and time (``point_sums``), so a task
    holds a region's distinct times, however many readings each stands for.
    ``observed`` is what the mean reading at that time turned out to be.
    """
    means = points.select("region", F.unix_micros("timestamp").alias("us"), (F.col("sy_t") / F.col("c")).alias("temp"))
    found = means.groupBy("region").applyInPandas(_region_forecasts, FORECAST_SCHEMA)
    return found.withColumn("observed", F.when(~F.isnan("observed"), F.col("observed")))
