"""Per-region forecasting from observations.

The baseline fits ``temp = a + b*x`` by least squares per group, with ``x``
the time relative to the group's latest point, and predicts ``horizon``
steps of ``step`` seconds after it.  All statistics are Spark aggregates
(``regr_slope`` keeps a numerically stable co-moment), so a group of any
size is reduced map-side and never gathered into one task.

The learned model is a per-region harmonic regression (trend plus daily
harmonics).  Its normal equations are built from co-moment aggregates in
Spark; only the small per-region systems are solved with numpy, one row per
region, on executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstream.functions.times import MICROS_PER_HOUR, epoch_seconds, utc_text

HORIZON = 8
STEP_S = 900


def region_counts(obs: DataFrame) -> DataFrame:
    """Observations per region; null is a group of its own."""
    return obs.groupBy("region").agg(F.count(F.lit(1)).alias("observations"))


def region_coordinates(obs: DataFrame, keys: tuple[str, ...] = ("region",)) -> DataFrame:
    """One (lat, lon) per region, both from its earliest observation with
    coordinates (null times last; ties to the smaller lat, then lon).
    ``keys`` may add columns that tell apart several series of a region."""
    ranked = obs.where(
        F.col("region").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(
        *keys,
        F.struct(
            F.col("timestamp").isNull().alias("no_ts"),
            F.col("timestamp").alias("ts"),
            F.col("lat").alias("lat"),
            F.col("lon").alias("lon"),
        ).alias("k"),
    )
    first = ranked.groupBy(*keys).agg(F.min("k").alias("k"))
    return first.select(
        *keys, F.col("k.lat").alias("lat"), F.col("k.lon").alias("lon"), F.col("k.ts").alias("first_ts")
    )


def build_forecast_payloads(obs: DataFrame, keys: tuple[str, ...] = ("region",)) -> DataFrame:
    """One forecast request per region (or per ``keys``) with coordinates.

    ``data`` is the region's whole series of ``{ds, y}``, ordered by ds then
    y, nulls last, repeats and null temperatures kept.  The payload is one
    value per region by definition, so its size follows the series length;
    feed it bounded frames (one micro-batch, or a lookback window).
    """
    ds = utc_text("timestamp")
    pts = obs.where(F.col("region").isNotNull()).select(
        *keys,
        F.struct(
            ds.isNull().alias("a"),
            ds.alias("b"),
            F.col("temp").isNull().alias("c"),
            F.col("temp").alias("d"),
        ).alias("p"),
    )
    series = pts.groupBy(*keys).agg(F.array_sort(F.collect_list("p")).alias("ps"))
    coords = region_coordinates(obs, keys)
    return coords.join(series, list(keys), "left").select(
        *keys,
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.coalesce(
            F.transform("ps", lambda p: F.struct(p["b"].alias("ds"), p["d"].alias("y"))),
            F.array().cast("array<struct<ds:string,y:double>>"),
        ).alias("data"),
    )


def payload_json(payloads: DataFrame, keys: tuple[str, ...] = ("region",)) -> DataFrame:
    """Payload rows as the JSON request body ``{latitude, longitude, data}``."""
    body = F.to_json(
        F.struct("latitude", "longitude", "data"), {"ignoreNullFields": "false"}
    )
    return payloads.select(*keys, body.alias("payload"))


def trend_fit(points: DataFrame, keys: list[str], ts: str = "timestamp", y: str = "temp") -> DataFrame:
    """Least-squares trend statistics per group of ``keys``.

    Rows with a null time or value are ignored.  Returns keys, ``n``,
    ``t_last`` (latest time, micros), ``x_mean`` (mean time, seconds),
    ``y_mean`` and ``slope`` (per second; 0 when every point shares one time).
    """
    clean = points.where(F.col(ts).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.unix_micros(F.col(ts)).alias("us"), epoch_seconds(ts).alias("x"), F.col(y).alias("y")
    )
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("us").alias("t_last"),
        F.avg("x").alias("x_mean"),
        F.avg("y").alias("y_mean"),
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
    )


def trend_predict(
    fit: DataFrame, keys: list[str], horizon: int = HORIZON, step_s: int = STEP_S, with_step: bool = False
) -> DataFrame:
    """Predictions ``horizon`` steps of ``step_s`` after each group's latest
    time; ``with_step`` keeps the 0-based step index as ``pos``."""
    k = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    stepped = fit.select(*keys, "t_last", "x_mean", "y_mean", "slope", k)
    target_us = F.col("t_last") + F.col("k").cast("long") * F.lit(step_s * 1_000_000)
    t_last_s = F.col("t_last").cast("double") / F.lit(1e6)
    x_rel = (t_last_s - F.col("x_mean")) + F.col("k").cast("double") * F.lit(float(step_s))
    return stepped.select(
        *keys,
        *([(F.col("k") - 1).cast("int").alias("pos")] if with_step else []),
        F.timestamp_micros(target_us).alias("timestamp"),
        (F.col("y_mean") + F.col("slope") * x_rel).alias("temperature"),
    )


def forecast_temperature(
    obs: DataFrame,
    keys: list[str] | None = None,
    horizon: int = HORIZON,
    step_s: int = STEP_S,
    with_step: bool = False,
) -> DataFrame:
    """Baseline forecast per non-null region (and any extra ``keys``)."""
    keys = ["region"] if keys is None else keys
    usable = obs.where(F.col("region").isNotNull())
    return trend_predict(trend_fit(usable, keys), keys, horizon, step_s, with_step)


def arrival_batches(obs: DataFrame, origin: str = "2026-03-02 00:00:00", width_s: int = 3600) -> Column:
    """Whole ``width_s`` periods from ``origin`` (UTC) to the record's arrival."""
    origin_us = F.unix_micros(F.to_timestamp(F.lit(origin)))
    return F.floor((F.unix_micros("arrival_ts") - origin_us) / F.lit(width_s * 1_000_000)).cast("long")


def forecast_per_arrival_hour(obs: DataFrame, origin: str = "2026-03-02 00:00:00") -> DataFrame:
    """The consumer's per-batch forecast replayed with one batch per hour of
    arrivals: each batch forecasts each region from that batch's rows only."""
    batched = obs.withColumn("batch_id", arrival_batches(obs, origin))
    return forecast_temperature(batched, keys=["batch_id", "region"])


def forecast_backtest(
    obs: DataFrame,
    window_hours: int = 6,
    horizon: int = HORIZON,
    step_s: int = STEP_S,
) -> DataFrame:
    """``trend_backtest`` of observations."""
    return trend_backtest(point_sums(obs), window_hours, horizon, step_s)


def trend_windows(points: DataFrame, hours: int) -> DataFrame:
    """Trend statistics per region and origin (a whole UTC hour, numbered),
    each over the ``hours`` before it.

    ``points`` come from ``point_sums``.  They are summed per hour, and each
    hour's sums go to the origins whose windows it lies in.  Times count from
    the hour's start there and from the origin afterwards: they stay small,
    so that readings a second apart still give an exact slope.
    """
    us = F.unix_micros("timestamp")
    hour = F.floor(us / F.lit(MICROS_PER_HOUR))
    x, c, y = F.col("x"), F.col("c"), F.col("sy_t")
    hourly = (
        points.select("region", hour.alias("hour"), us.alias("us"), "c", "sy_t", ((us - hour * MICROS_PER_HOUR) / 1e6).alias("x"))
        .groupBy("region", "hour")
        .agg(
            F.min("us").alias("t_first"), F.max("us").alias("t_last"), F.sum(c).alias("n"), F.sum(y).alias("sy"),
            F.sum(c * x).alias("sx"), F.sum(c * x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
        )
    )
    n, d = F.col("n"), F.col("back") * -3600.0
    fit = (
        hourly.withColumn("back", F.explode(F.sequence(F.lit(1), F.lit(hours))))
        .groupBy("region", (F.col("hour") + F.col("back")).alias("origin"))
        .agg(
            F.min("t_first").alias("t_first"), F.max("t_last").alias("t_last"), F.sum("n").alias("n"), F.sum("sy").alias("sy"),
            F.sum(F.col("sx") + d * n).alias("sx"),
            F.sum(F.col("sxx") + 2 * d * F.col("sx") + d * d * n).alias("sxx"),
            F.sum(F.col("sxy") + d * F.col("sy")).alias("sxy"),
        )
    )
    slope = F.try_divide(n * F.col("sxy") - F.col("sx") * F.col("sy"), n * F.col("sxx") - F.col("sx") * F.col("sx"))
    return fit.select(
        "region",
        "origin",
        "t_last",
        (F.col("sx") / n + F.col("origin") * 3600.0).alias("x_mean"),
        (F.col("sy") / n).alias("y_mean"),
        F.coalesce(F.when(F.col("t_first") < F.col("t_last"), slope), F.lit(0.0)).alias("slope"),
    )


def trend_backtest(points: DataFrame, window_hours: int = 6, horizon: int = HORIZON, step_s: int = STEP_S) -> DataFrame:
    """Rolling-origin backtest of the baseline per region, from ``point_sums``.

    Origins are whole UTC hours; each fits on the region's readings in
    [origin - window, origin).  The forecasts are scored against the mean
    observed temperature at exactly the same region and time; unobserved
    steps are skipped.
    """
    predicted = trend_predict(trend_windows(points, window_hours), ["region", "origin"], horizon, step_s)
    observed = points.select("region", "timestamp", (F.col("sy_t") / F.col("c")).alias("observed"))
    scored = predicted.join(observed, ["region", "timestamp"], "inner").select(
        "region", "origin", F.abs(F.col("temperature") - F.col("observed")).alias("err")
    )
    return scored.groupBy("region").agg(
        F.count_distinct("origin").alias("origins"),
        F.count(F.lit(1)).alias("points"),
        F.avg("err").alias("mae"),
    )


# --- learned seasonal model ------------------------------------------------

DAY_S = 86_400.0
HARMONICS = 2
# Epoch seconds subtracted from times before they become model features; a
# fixed origin near the data keeps the trend feature and its squares small.
_X0 = 1.7e9


def _features(x_seconds: Column, harmonics: int) -> list[Column]:
    feats = [x_seconds / F.lit(DAY_S)]
    for k in range(1, harmonics + 1):
        ang = x_seconds * F.lit(2.0 * math.pi * k / DAY_S)
        feats += [F.cos(ang), F.sin(ang)]
    return feats


def _np_features(x_seconds: np.ndarray, harmonics: int) -> np.ndarray:
    cols = [x_seconds / DAY_S]
    for k in range(1, harmonics + 1):
        ang = x_seconds * (2.0 * math.pi * k / DAY_S)
        cols += [np.cos(ang), np.sin(ang)]
    return np.stack(cols, axis=-1)


def seasonal_fit(obs: DataFrame, harmonics: int = HARMONICS, keys: list[str] | None = None) -> DataFrame:
    """Co-moment statistics of a trend + daily-harmonic regression per region.

    Returns one row per group with ``n``, ``t_last`` (micros), the feature
    means, ``y_mean``, and the population covariances ``c_i_j`` between
    features and ``c_i_y`` with the temperature.
    """
    keys = ["region"] if keys is None else keys
    clean = obs.where(
        F.col("region").isNotNull() & F.col("timestamp").isNotNull() & F.col("temp").isNotNull()
    )
    # Harmonics only depend on the time of day, so the shift does not move them.
    x = epoch_seconds("timestamp") - F.lit(_X0)
    feats = _features(x, harmonics)
    p = len(feats)
    rows = clean.select(
        *keys,
        F.unix_micros("timestamp").alias("us"),
        F.col("temp").alias("y"),
        *[f.alias(f"f{i}") for i, f in enumerate(feats)],
    )
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.min("us").alias("t_first"),
        F.max("us").alias("t_last"),
        F.avg("y").alias("y_mean"),
    ]
    aggs += [F.avg(f"f{i}").alias(f"m{i}") for i in range(p)]
    aggs += [
        F.covar_pop(f"f{i}", f"f{j}").alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)
    ]
    aggs += [F.covar_pop(f"f{i}", "y").alias(f"c{i}_y") for i in range(p)]
    return rows.groupBy(*keys).agg(*aggs)


def _supported_terms(span_s: np.ndarray, n: np.ndarray, terms: int, ahead_s: float) -> np.ndarray:
    """Which terms (trend, then daily ones) each history of ``span_s`` seconds and ``n`` readings can carry.

    The daily terms need half a day.  A trend is told from them after a day
    and a half; alone, it needs a history as long as the time it is drawn out.
    """
    daily = (span_s >= 0.5 * DAY_S) & (n > 2 * terms)
    trend = np.where(daily, span_s >= 1.5 * DAY_S, span_s >= ahead_s)
    return np.column_stack([trend, *[daily] * (terms - 1)])


def _solve_and_predict(harmonics: int, horizon: int, step_s: int, ridge: float, keys: list[str]):
    p = 1 + 2 * harmonics
    steps = np.arange(1, horizon + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                continue
            m = len(b)
            cov = np.empty((m, p, p))
            for i in range(p):
                for j in range(i, p):
                    cov[:, i, j] = cov[:, j, i] = b[f"c{i}_{j}"].to_numpy(dtype=float)
            cxy = np.stack([b[f"c{i}_y"].to_numpy(dtype=float) for i in range(p)], axis=1)
            means = np.stack([b[f"m{i}"].to_numpy(dtype=float) for i in range(p)], axis=1)
            t_last = b["t_last"].to_numpy(dtype=np.int64)
            used = _supported_terms((t_last - b["t_first"].to_numpy(dtype=np.int64)) / 1e6, b["n"].to_numpy(dtype=float), p, horizon * step_s)
            cov *= used[:, :, None] & used[:, None, :]
            scale = np.maximum(np.trace(cov, axis1=1, axis2=2), 1e-12)
            regular = cov + np.eye(p) * ((ridge * scale)[:, None] + ~used)[:, None, :]
            beta = np.linalg.solve(regular, (cxy * used)[:, :, None])[:, :, 0]
            target_us = t_last[:, None] + steps[None, :] * step_s * 1_000_000
            feats = _np_features(target_us / 1e6 - _X0, harmonics)
            yhat = b["y_mean"].to_numpy(dtype=float)[:, None] + np.einsum("mhp,mp->mh", feats - means[:, None, :], beta)
            out = {k: np.repeat(b[k].to_numpy(), horizon) for k in keys}
            out["timestamp"] = pd.to_datetime(target_us.reshape(-1), unit="us", utc=True)
            out["temperature"] = yhat.reshape(-1)
            yield pd.DataFrame(out)

    return run


def forecast_learned_model(
    obs: DataFrame,
    harmonics: int = HARMONICS,
    horizon: int = HORIZON,
    step_s: int = STEP_S,
    ridge: float = 1e-6,
) -> DataFrame:
    """Forecast each region with a trend + daily-harmonic regression.

    The fit is ordinary least squares on the centred normal equations, with
    a tiny ridge term.  A history under half a day is fitted by its trend
    alone, and one shorter than the forecast by its mean.  Output: region, timestamp, temperature at
    ``horizon`` steps after the region's latest observation.
    """
    stats = seasonal_fit(obs, harmonics)
    schema = "region string, timestamp timestamp, temperature double"
    return stats.mapInPandas(_solve_and_predict(harmonics, horizon, step_s, ridge, ["region"]), schema)


# --- remote scoring --------------------------------------------------------

def _scorer(transport_factory, keys: tuple[str, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport_factory()  # one client per task
        for b in batches:
            statuses: list = []
            bodies: list = []
            for payload in b["payload"]:
                try:
                    status, body = send(payload)
                    status = None if status is None else int(status)
                except Exception:  # the call raised: reported with a null status
                    status, body = None, None
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame(
                {
                    **{key: b[key].values for key in keys},
                    "status": pd.array(statuses, dtype="Int32"),
                    "body": pd.Series(bodies, dtype=object),
                }
            )

    return run


def score_remote(payloads: DataFrame, transport_factory, partitions: int | None = None, keys: tuple[str, ...] = ("region",)) -> DataFrame:
    """Send each region's payload (or each of ``keys``) to the forecast service once.

    Regions without coordinates are not sent.  Calls run in
    ``partitions`` parallel tasks (the bound on concurrent requests), one
    client per task; a raised exception gives a null status and body.
    Spark may rerun a task, so persist the replies before branching.
    """
    n = partitions or max(1, payloads.sparkSession.sparkContext.defaultParallelism)
    sendable = payload_json(
        payloads.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()), keys
    ).repartition(n)
    named = ", ".join(f"{key} {payloads.schema[key].dataType.simpleString()}" for key in keys)
    return sendable.mapInPandas(_scorer(transport_factory, keys), f"{named}, status int, body string")


# --- model comparison on rolling origins ----------------------------------

def point_sums(obs: DataFrame) -> DataFrame:
    """Per (region, timestamp): number of readings ``c`` and their
    temperature sum ``sy_t`` (rows with a null region, time or temperature
    are left out).  Repeated readings collapse here, map-side."""
    clean = obs.where(
        F.col("region").isNotNull() & F.col("timestamp").isNotNull() & F.col("temp").isNotNull()
    )
    return clean.groupBy("region", "timestamp").agg(
        F.count(F.lit(1)).cast("double").alias("c"), F.sum("temp").alias("sy_t")
    )


def hourly_moments(points: DataFrame, harmonics: int = HARMONICS) -> DataFrame:
    """Sufficient statistics per (region, UTC hour) from ``point_sums``:
    counts, first and latest time, and raw sums of the seasonal features,
    each point weighted by its readings.

    Sums add over hours, so any window of hours is a sum of these rows; the
    table has one row per region and hour, however many readings there are.
    """
    x = epoch_seconds("timestamp") - F.lit(_X0)
    feats = _features(x, harmonics)
    p = len(feats)
    rows = points.select(
        "region",
        F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_HOUR)).alias("hour"),
        F.unix_micros("timestamp").alias("us"),
        "c",
        "sy_t",
        *[f.alias(f"f{i}") for i, f in enumerate(feats)],
    )
    c = F.col("c")
    aggs = [
        F.sum(c).alias("n"),
        F.min("us").alias("t_first"),
        F.max("us").alias("t_last"),
        F.sum("sy_t").alias("sy"),
    ]
    aggs += [F.sum(c * F.col(f"f{i}")).alias(f"s{i}") for i in range(p)]
    aggs += [
        F.sum(c * F.col(f"f{i}") * F.col(f"f{j}")).alias(f"s{i}_{j}") for i in range(p) for j in range(i, p)
    ]
    aggs += [F.sum(F.col(f"f{i}") * F.col("sy_t")).alias(f"s{i}_y") for i in range(p)]
    return rows.groupBy("region", "hour").agg(*aggs)


def _window_sums(moments: DataFrame, hours: int, stats: list[str], origins: DataFrame) -> DataFrame:
    """For each (region, origin hour), the sums of ``stats`` over the data
    hours in [origin - hours, origin), and the latest time among them.

    Origin rows are added to the hourly table with empty statistics and a
    range window over the hour number does the sums; the window is
    partitioned by region over one row per hour, bounded by time, not by
    the number of readings.
    """
    data = moments.select("region", "hour", "t_first", "t_last", *stats, F.lit(False).alias("is_origin"))
    marks = origins.select(
        "region",
        F.col("origin").alias("hour"),
        F.lit(None).cast("long").alias("t_first"),
        F.lit(None).cast("long").alias("t_last"),
        *[F.lit(0.0).alias(s) for s in stats],
        F.lit(True).alias("is_origin"),
    )
    w = Window.partitionBy("region").orderBy("hour").rangeBetween(-hours, -1)
    summed = data.unionByName(marks).select(
        "region",
        F.col("hour").alias("origin"),
        "is_origin",
        F.min("t_first").over(w).alias("t_first"),
        F.max("t_last").over(w).alias("t_last"),
        *[F.sum(s).over(w).alias(s) for s in stats],
    )
    return summed.where(F.col("is_origin") & (F.col("n") > 0)).drop("is_origin")


def forecast_model_comparison(
    obs: DataFrame,
    trend_hours: int = 6,
    seasonal_hours: int = 48,
    harmonics: int = HARMONICS,
    horizon: int = HORIZON,
    step_s: int = STEP_S,
    ridge: float = 1e-6,
) -> DataFrame:
    """``model_comparison`` of observations."""
    return model_comparison(point_sums(obs), trend_hours, seasonal_hours, harmonics, horizon, step_s, ridge)


def model_comparison(
    points: DataFrame,
    trend_hours: int = 6,
    seasonal_hours: int = 48,
    harmonics: int = HARMONICS,
    horizon: int = HORIZON,
    step_s: int = STEP_S,
    ridge: float = 1e-6,
) -> DataFrame:
    """Rolling-origin backtest of the baseline trend (fit on the past
    ``trend_hours``) against the learned seasonal model (fit on the past
    ``seasonal_hours``), at the same whole-hour origins and target times.

    Origins are the hours with trend data; both models forecast ``horizon``
    steps after the latest point before the origin (the same point for both)
    and are scored against the mean temperature observed at exactly that
    region and time.  One row per region with a scored step.

    ``points`` come from ``point_sums``.  The fits are rebuilt from hourly
    sums, so the later work grows with region-hours rather than readings.
    """
    moments = hourly_moments(points, harmonics)
    p = 1 + 2 * harmonics
    trend = trend_windows(points, trend_hours)
    trend_pred = trend_predict(trend, ["region", "origin"], horizon, step_s).withColumnRenamed(
        "temperature", "trend"
    )
    seasonal_stats = ["n", "sy"] + [f"s{i}" for i in range(p)] + [
        f"s{i}_{j}" for i in range(p) for j in range(i, p)
    ] + [f"s{i}_y" for i in range(p)]
    seasonal = _window_sums(moments, seasonal_hours, seasonal_stats, trend.select("region", "origin"))
    n = F.col("n")
    m = [F.col(f"s{i}") / n for i in range(p)]
    cov = seasonal.select(
        "region",
        "origin",
        n.alias("n"),
        "t_first",
        "t_last",
        (F.col("sy") / n).alias("y_mean"),
        *[m[i].alias(f"m{i}") for i in range(p)],
        *[(F.col(f"s{i}_{j}") / n - m[i] * m[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)],
        *[(F.col(f"s{i}_y") / n - m[i] * F.col("sy") / n).alias(f"c{i}_y") for i in range(p)],
    )
    seasonal_pred = cov.mapInPandas(
        _solve_and_predict(harmonics, horizon, step_s, ridge, ["region", "origin"]),
        "region string, origin bigint, timestamp timestamp, temperature double",
    ).withColumnRenamed("temperature", "learned")
    observed = points.select("region", "timestamp", (F.col("sy_t") / F.col("c")).alias("observed"))
    scored = (
        trend_pred.join(seasonal_pred, ["region", "origin", "timestamp"], "inner")
        .join(observed, ["region", "timestamp"], "inner")
    )
    return scored.groupBy("region").agg(
        F.count_distinct("origin").alias("origins"),
        F.count(F.lit(1)).alias("points"),
        F.avg(F.abs(F.col("trend") - F.col("observed"))).alias("mae_trend"),
        F.avg(F.abs(F.col("learned") - F.col("observed"))).alias("mae_learned"),
    )
