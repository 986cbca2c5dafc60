"""Silent stations, feed outages and forecast errors on small made-up feeds."""

import datetime as dt

import pytest

from stationstream.operators import coverage, predictions

T0 = dt.datetime(2026, 3, 2)
TICK = 1772409600  # T0 in epoch seconds


@pytest.fixture(scope="module")
def stations(spark):
    rows = [(1, 7, "A", 1.0, 0.0, 0), (2, 7, "A", 5.0, 0.0, 1)]
    return spark.createDataFrame(rows, "station_id long, network_id long, name string, latitude double, longitude double, list_pos int")


def networks(spark, lags):
    """One network with five poll cycles."""
    return spark.createDataFrame(
        [(7, "t", 900, lags, T0, T0 + dt.timedelta(minutes=75))],
        "network_id long, topic string, poll_every_s int, lags_s array<int>, active_from timestamp, active_to timestamp",
    )


def test_readings_count_for_the_nearest_station_of_their_name(spark, stations):
    readings = spark.createDataFrame(
        [("t", "A", 1.1, 0.0, TICK), ("t", "A", 1.2, 0.0, TICK), ("t", "A", None, None, TICK + 900),
         ("t", "A", 4.9, 0.0, TICK + 240), ("t", "a", 4.9, 0.0, TICK), ("u", "A", 4.9, 0.0, TICK), ("t", "A", 4.9, 0.0, None)],
        "topic string, region_name string, lat double, lon double, data_dt int",
    )
    got = coverage.station_daily_coverage(networks(spark, [0, 660]), stations, readings).orderBy("station_id").collect()
    assert [tuple(r) for r in got] == [
        (1, 7, "A", T0.date(), 10, 2, 0.2, 0.15),
        (2, 7, "A", T0.date(), 10, 1, 0.1, 0.15),
    ]


def test_readings_are_placed_without_sorting_them(spark, stations):
    readings = spark.createDataFrame([("t", "A", 1.1, 0.0, TICK), ("t", "A", 1.1, 0.0, TICK)], "topic string, region_name string, lat double, lon double, data_dt int")
    placed = coverage.readings_by_station(readings, stations, networks(spark, [0]))
    assert [tuple(r) for r in placed.collect()] == [(1, TICK)]
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Sort" in line and "region_name" in line]


def test_a_reading_counts_for_every_request_that_asked_for_its_time(spark, stations):
    readings = spark.createDataFrame(
        [("t", "A", 1.0, 0.0, TICK + 900), ("t", "A", 1.0, 0.0, TICK - 900), ("t", "A", 1.0, 0.0, TICK + 1), ("t", "A", 1.0, 0.0, TICK + 4500)],
        "topic string, region_name string, lat double, lon double, data_dt int",
    )
    got = coverage.station_daily_coverage(networks(spark, [0, 900]), stations, readings).orderBy("station_id").collect()
    assert [(r.station_id, r.expected, r.observed) for r in got] == [(1, 10, 3), (2, 10, 0)]


def test_outages_are_unbroken_runs_with_their_reasons(spark, stations):
    # Cycle 0 complete but not on the topic, 1 received, 2 half failed, 3 without responses, 4 complete.
    answers = [(0, 1, 200), (0, 2, 200), (1, 1, 200), (1, 2, 200), (2, 1, 200), (2, 2, 500), (4, 1, 200), (4, 2, 200)]
    responses = spark.createDataFrame(
        [(i, 7, s, TICK + 900 * k, 0, TICK + 900 * k, T0, status, "{}") for i, (k, s, status) in enumerate(answers)],
        "request_id long, network_id long, station_id long, cycle_epoch long, lag_s int, dt long, fetched_at timestamp, status int, body string",
    )
    readings = spark.createDataFrame([("t", TICK + 900), ("u", TICK), ("t", None)], "topic string, data_dt int")
    got = coverage.feed_outages(networks(spark, [0]), stations, responses, readings).orderBy("first_cycle").collect()
    at = lambda k: T0 + dt.timedelta(minutes=15 * k)
    assert [tuple(r) for r in got] == [(7, "t", at(0), at(0), 1, 0, 1, 0), (7, "t", at(2), at(4), 3, 1, 1, 1)]
    assert coverage.feed_outages(networks(spark, [0]), stations, responses.limit(0), readings).count() == 0


def test_forecast_error_beside_the_last_observation(spark):
    decoded = spark.createDataFrame(
        [("R", T0, "2026-03-02 00:15:00", 11.0), ("R", T0, "2026-03-02T00:20:00", 9.0), ("R", T0, "2026-03-02 00:00:00", 1.0),
         ("R", T0, "2026-03-02", 1.0), ("R", T0, "2026-13-02 00:15:00", 1.0), ("R", T0, "2026-03-02 00:15:00", None),
         ("S", T0, "2026-03-02 00:15:00", 1.0), (None, T0, "2026-03-02 00:15:00", 1.0)],
        "region string, sent_at timestamp, timestamp string, temperature double",
    )
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    obs = spark.createDataFrame(
        [("R", at(-15), 50.0), ("R", at(0), 10.0), ("R", at(15), 12.0), ("R", at(15), 14.0), ("R", at(20), 9.0), ("S", at(15), 1.0), ("R", None, 3.0)],
        "region string, timestamp timestamp, temp double",
    )
    got = predictions.forecast_error_by_lead_time(decoded, obs).orderBy("lead_min").collect()
    assert [tuple(r) for r in got] == [("R", 15, 1, 2.0, 3.0), ("R", 30, 1, 0.0, 1.0)]
