"""Where readings went missing: silent stations and poll cycles that never arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstream.functions.times import utc_day
from stationstream.operators.acquire import PLAN_END, PLAN_START, RESPONSE_KEY, chosen_responses, cycle_completeness_report, plan_poll_requests
from stationstream.operators.monitor import network_ticks, tick_bounds
from stationstream.session import shuffle_width


def readings_by_station(readings: DataFrame, stations: DataFrame, networks: DataFrame) -> DataFrame:
    """Distinct (station_id, dt) of readings (topic, region_name, lat, lon, data_dt).

    A reading carries no station id.  It belongs to the station of the
    topic's network with exactly its region name; among several to the
    nearest, and at equal or unknown distance to the smallest id.  The
    stations that share a topic and a name travel as one list, so each
    reading stays one row.  The join hashes this small list instead of
    sorting the readings.
    """
    catalog = (
        stations.join(networks.select("network_id", "topic"), "network_id")
        .groupBy("topic", F.col("name").alias("region_name"))
        .agg(F.collect_list(F.struct("station_id", "latitude", "longitude")).alias("sites"))
    )

    def fit(site: Column) -> Column:
        north, east = site["latitude"] - F.col("lat"), site["longitude"] - F.col("lon")
        distance = north * north + east * east
        return F.struct(distance.isNull().alias("unknown"), distance.alias("distance"), site["station_id"].alias("station_id"))

    nearest = F.when(F.size("sites") == 1, F.col("sites")[0]["station_id"]).otherwise(F.array_min(F.transform("sites", fit))["station_id"])
    timed = readings.where(F.col("data_dt").isNotNull()).join(catalog.hint("shuffle_hash"), ["topic", "region_name"])
    placed = timed.select(nearest.alias("station_id"), F.col("data_dt").cast("long").alias("dt"))
    # Dealt by station, the rows need not move again to be counted per station.
    return placed.repartition(shuffle_width(readings.sparkSession), "station_id").distinct()


def observed_requests(seen: DataFrame, networks: DataFrame, stations: DataFrame, start: str, end: str) -> DataFrame:
    """The planned (station_id, cycle_epoch, lag_s) whose reading was ``seen`` (station_id, dt).

    They are worked out from each reading's time, so the plan is not joined to the readings row by row.
    """
    polls = tick_bounds(networks, start, end).select("network_id", F.array_distinct("lags_s").alias("lags"), "every", "first", "last")
    asked = seen.join(stations.select("station_id", "network_id").join(polls, "network_id").hint("shuffle_hash"), "station_id")
    cycles = asked.select("station_id", "dt", "every", "first", "last", F.explode("lags").alias("lag_s")).withColumn("cycle_epoch", F.col("dt") + F.col("lag_s"))
    planned = F.col("cycle_epoch").between(F.col("first"), F.col("last")) & (F.col("cycle_epoch") % F.col("every") == 0)
    return cycles.where(planned).select("station_id", "cycle_epoch", "lag_s")


def station_daily_coverage(
    networks: DataFrame, stations: DataFrame, readings: DataFrame, start: str = PLAN_START, end: str = PLAN_END
) -> DataFrame:
    """Per station and UTC day of the poll plan: readings expected and
    observed, their ratio, and that ratio for the station's whole network."""
    day = utc_day(F.timestamp_seconds("cycle_epoch")).alias("day")
    observed = observed_requests(readings_by_station(readings, stations, networks), networks, stations, start, end)
    per_day = (
        plan_poll_requests(networks, stations, start, end)
        .groupBy("station_id", day)
        .agg(F.count(F.lit(1)).alias("expected"))
        .join(observed.groupBy("station_id", day).agg(F.count(F.lit(1)).alias("observed")), ["station_id", "day"], "left")
        .withColumn("observed", F.coalesce("observed", F.lit(0)))
    )
    feed = Window.partitionBy("network_id", "day")
    return per_day.join(stations.select("station_id", "network_id", "name"), "station_id").select(
        "station_id",
        "network_id",
        "name",
        "day",
        "expected",
        "observed",
        (F.col("observed") / F.col("expected")).alias("coverage"),
        (F.sum("observed").over(feed) / F.sum("expected").over(feed)).alias("feed_coverage"),
    )


def missing_cycles(
    networks: DataFrame, stations: DataFrame, responses: DataFrame, readings: DataFrame, start: str = PLAN_START, end: str = PLAN_END
) -> DataFrame:
    """Poll cycles (network_id, topic, tick) that never reached their topic,
    with their ``place`` among the network's cycles and whether they were
    ``accepted`` (null without any stored response).

    ``readings`` holds (topic, data_dt).  Cycles are expected up to the latest
    one in ``responses``.
    """
    latest = responses.agg(F.max("cycle_epoch")).first()[0]
    seen = readings.select("topic", F.col("data_dt").cast("long").alias("tick")).distinct()
    by_tick = Window.partitionBy("network_id").orderBy("tick")
    ticks = network_ticks(networks, start, end).where(F.col("tick") <= F.lit(latest).cast("long"))
    numbered = ticks.select("network_id", "topic", "tick", F.row_number().over(by_tick).alias("place"))
    report = cycle_completeness_report(responses, stations, networks).select(
        "network_id", F.col("cycle_epoch").alias("tick"), "accepted"
    )
    return numbered.join(seen, ["topic", "tick"], "left_anti").join(report, ["network_id", "tick"], "left")


def feed_outages(
    networks: DataFrame, stations: DataFrame, responses: DataFrame, readings: DataFrame, start: str = PLAN_START, end: str = PLAN_END
) -> DataFrame:
    """Runs of successive poll cycles that never reached their network's topic.

    Each missing cycle counts as ``unlogged`` (no response is stored),
    ``lost`` (complete, so it should have been published) or ``rejected``.
    """
    missing = missing_cycles(networks, stations, responses, readings, start, end)
    by_tick = Window.partitionBy("network_id").orderBy("tick")
    # Within an unbroken run, a cycle's place among all and among the missing ones differ by the same number.
    runs = missing.withColumn("run", F.col("place") - F.row_number().over(by_tick))
    return runs.groupBy("network_id", "topic", "run").agg(
        F.timestamp_seconds(F.min("tick")).alias("first_cycle"),
        F.timestamp_seconds(F.max("tick")).alias("last_cycle"),
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if("accepted").alias("lost"),
        F.count_if(F.col("accepted").isNull()).alias("unlogged"),
    ).drop("run")


def plan_repair_requests(
    networks: DataFrame, stations: DataFrame, responses: DataFrame, readings: DataFrame, start: str = PLAN_START, end: str = PLAN_END
) -> DataFrame:
    """Requests to send again so that every missing poll cycle can be published.

    Of each cycle that never reached its topic, these are the requests whose
    chosen response is missing or no success, with how often they were tried
    and the last status.
    """
    missing = missing_cycles(networks, stations, responses, readings, start, end).select("network_id", F.col("tick").alias("cycle_epoch"))
    plan = plan_poll_requests(networks, stations, start, end).join(missing, ["network_id", "cycle_epoch"], "left_semi")
    tried = responses.groupBy(*RESPONSE_KEY).agg(F.count(F.lit(1)).alias("attempts"))
    last = chosen_responses(responses, bodies=False).select(
        *RESPONSE_KEY, F.col("network_id").alias("answered_for"), F.col("status").alias("last_status"), "ok")
    # A response that is stored for another network does not complete this one's cycle.
    succeeded = F.coalesce(F.col("ok") & (F.col("answered_for") == F.col("network_id")), F.lit(False))
    return plan.join(last, RESPONSE_KEY, "left").where(~succeeded).join(tried, RESPONSE_KEY, "left").select(
        "network_id", "station_id", "cycle_epoch", "lag_s", "dt", "url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status")
