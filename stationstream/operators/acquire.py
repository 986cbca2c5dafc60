"""Producer side: plan and fetch provider requests, gate complete cycles,
pack them into envelopes.

A network polls each of its stations every ``poll_every_s`` seconds at
every lag of ``lags_s`` (the instant asked for is ``tick - lag``).  A cycle
(network, tick) is published only if every catalog station answered every
lag; one failed request voids the whole cycle.  When a request was repeated,
the response fetched last (ties to the larger request_id) is the one used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationstream.functions.flatten import reading_json
from stationstream.functions.jsontext import is_json_object, parse_json
from stationstream.functions.numtext import shortest_decimal_text
from stationstream.functions.times import epoch_hour
from stationstream.operators.ingest import project_observations
from stationstream.operators.monitor import tick_bounds
from stationstream.schemas import WIRE_READING

DEFAULT_BASE_URL = "https://provider.invalid/data/3.0/onecall/timemachine"
PLAN_START = "2026-03-02 00:00:00"
PLAN_END = "2026-03-09 00:00:00"

RESPONSE_KEY = ["station_id", "cycle_epoch", "lag_s"]


def network_lags(networks: DataFrame) -> DataFrame:
    """Each network's distinct lags, sorted, and how many there are."""
    lags = F.array_sort(F.array_distinct("lags_s"))
    return networks.select(
        "network_id", "topic", lags.alias("lags"), F.coalesce(F.size(lags), F.lit(0)).alias("n_lags")
    )


def plan_poll_requests(
    networks: DataFrame,
    stations: DataFrame,
    start: str = PLAN_START,
    end: str = PLAN_END,
    base_url: str = DEFAULT_BASE_URL,
    partitions: int | None = None,
) -> DataFrame:
    """Every request of every network in [start, end): tick x station x lag.

    The URL carries lat, lon, units and dt; the API key is added by the
    transport at send time, so no credential enters a table.  Coordinates
    are rendered once per station; the (small) station x network catalog is
    spread over ``partitions`` tasks before each station expands into its
    ticks, so the plan is generated in parallel.
    """
    spark = stations.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    nets = tick_bounds(networks, start, end).select(
        "network_id", F.array_distinct("lags_s").alias("lags"), "every", "first", "last"
    )
    prefix = F.concat(
        F.lit(base_url),
        F.lit("?lat="),
        shortest_decimal_text(F.col("latitude")),
        F.lit("&lon="),
        shortest_decimal_text(F.col("longitude")),
        F.lit("&units=metric&dt="),
    )
    sites = (
        stations.select("station_id", "network_id", prefix.alias("prefix"))
        .join(nets, "network_id", "inner")
        .repartition(n, "station_id")
    )
    ticks = sites.select(
        "network_id", "station_id", "prefix", "lags",
        F.explode(F.sequence("first", "last", "every")).alias("cycle_epoch"),
    )
    lagged = ticks.select(
        "network_id", "station_id", "prefix", "cycle_epoch", F.explode("lags").alias("lag_s")
    )
    dt = F.col("cycle_epoch") - F.col("lag_s").cast("long")
    return lagged.select(
        "network_id",
        "station_id",
        "cycle_epoch",
        F.col("lag_s").cast("int").alias("lag_s"),
        dt.alias("dt"),
        F.concat(F.col("prefix"), dt.cast("string")).alias("url"),
    )


Transport = Callable[[str], tuple]


def _fetcher(transport_factory: Callable[[], Transport]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport_factory()  # one client per task
        for b in batches:
            statuses: list = []
            bodies: list = []
            fetched: list = []
            for url in b["url"]:
                try:
                    status, body = send(url)
                    status = None if status is None else int(status)
                except Exception:  # the request raised: no status, no body
                    status, body = None, None
                statuses.append(status)
                bodies.append(body)
                fetched.append(pd.Timestamp.now(tz="UTC"))
            out = b.copy()
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = pd.Series(bodies, dtype=object, index=b.index)
            out["fetched_at"] = pd.Series(fetched, index=b.index)
            yield out

    return run


def fetch_observations(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    partitions: int | None = None,
) -> DataFrame:
    """Send every planned request once (no retry) and keep status and body.

    ``transport_factory`` builds one client per task; the client takes a URL
    and returns ``(status, body)``.  A raised exception gives a null status
    and body.  Concurrency against the provider is bounded by the number of
    partitions.  Spark may rerun a task, so persist the result before
    branching on it.
    """
    n = partitions or max(1, requests.sparkSession.sparkContext.defaultParallelism)
    planned = requests.select(
        F.xxhash64("station_id", "cycle_epoch", "lag_s").alias("request_id"),
        "network_id",
        "station_id",
        "cycle_epoch",
        "lag_s",
        "dt",
        "url",
    ).repartition(n)
    schema = (
        "request_id bigint, network_id bigint, station_id bigint, cycle_epoch bigint, lag_s int, "
        "dt bigint, url string, status int, body string, fetched_at timestamp"
    )
    return planned.mapInPandas(_fetcher(transport_factory), schema)


def chosen_responses(responses: DataFrame, bodies: bool = True) -> DataFrame:
    """One response per (station, cycle, lag): the latest fetched (ties to
    the larger request_id), with ``ok`` = status 200 and a JSON-object body.

    Each response is graded where it is read (in parallel with the scan),
    then an aggregate over the key, combined map-side, keeps the winner.
    Without ``bodies`` their text stays out of the shuffle and ``body`` is null.
    """
    body = F.col("body") if bodies else F.lit(None).cast("string")
    ok = F.coalesce(F.col("status") == 200, F.lit(False)) & is_json_object(F.col("body"))
    graded = responses.select(
        *RESPONSE_KEY, "fetched_at", "request_id", "network_id", "dt", "status", body.alias("body"), ok.alias("ok")
    )
    latest = graded.groupBy(*RESPONSE_KEY).agg(
        F.max(
            F.struct(
                F.col("fetched_at"),
                F.col("request_id"),
                F.col("network_id"),
                F.col("dt"),
                F.col("status"),
                F.col("body"),
                F.col("ok"),
            )
        ).alias("r")
    )
    return latest.select(
        F.col("r.request_id").alias("request_id"),
        F.col("r.network_id").alias("network_id"),
        *RESPONSE_KEY,
        F.col("r.dt").alias("dt"),
        F.col("r.status").alias("status"),
        F.col("r.body").alias("body"),
        F.col("r.ok").alias("ok"),
    )


def keep_complete_pairs(responses: DataFrame, networks: DataFrame) -> DataFrame:
    """Chosen responses of (station, cycle) pairs whose every listed lag
    succeeded; responses for unlisted lags are left out."""
    lags = network_lags(networks).select("network_id", "lags", "n_lags")
    ch = chosen_responses(responses).join(lags, "network_id", "inner").where(
        F.array_contains("lags", F.col("lag_s"))
    )
    per_pair = Window.partitionBy("station_id", "cycle_epoch")
    flagged = ch.withColumn("_oks", F.count_if("ok").over(per_pair))
    return flagged.where(F.col("_oks") == F.col("n_lags")).select(
        "request_id", "network_id", "station_id", "cycle_epoch", "lag_s", "dt", "body"
    )


def catalog_responses(
    responses: DataFrame, stations: DataFrame, networks: DataFrame, chosen: DataFrame | None = None
) -> DataFrame:
    """Chosen responses of catalog stations of the network, at listed lags.

    ``chosen`` may pass in an already materialized ``chosen_responses``.
    """
    catalog = stations.select("station_id", "network_id", "name", "list_pos")
    lags = network_lags(networks).select("network_id", "lags", "n_lags")
    return (
        (chosen if chosen is not None else chosen_responses(responses))
        .join(catalog, ["station_id", "network_id"], "inner")
        .join(lags, "network_id", "inner")
        .where(F.array_contains("lags", F.col("lag_s")))
    )


def cycle_completeness_report(
    responses: DataFrame, stations: DataFrame, networks: DataFrame, chosen: DataFrame | None = None
) -> DataFrame:
    """Per (network, cycle) in the responses: expected, ok, failed and
    missing requests, complete stations, and whether it is published.

    A cycle is published if it is complete and any request was expected at all.
    """
    cycles = responses.select("network_id", "cycle_epoch").distinct()
    n_stations = stations.groupBy("network_id").agg(F.count(F.lit(1)).alias("n_stations"))
    lags = network_lags(networks).select("network_id", "n_lags")
    chosen = chosen_responses(responses, bodies=False) if chosen is None else chosen
    per_station = (
        catalog_responses(responses, stations, networks, chosen)
        .groupBy("network_id", "cycle_epoch", "station_id")
        .agg(F.count(F.lit(1)).alias("got"), F.count_if("ok").alias("oks"), F.first("n_lags").alias("nl"))
    )
    per_cycle = per_station.groupBy("network_id", "cycle_epoch").agg(
        F.sum("got").alias("got"),
        F.sum("oks").alias("oks"),
        F.count_if(F.col("oks") == F.col("nl")).alias("complete"),
    )
    j = (
        cycles.join(per_cycle, ["network_id", "cycle_epoch"], "left")
        .join(n_stations, "network_id", "left")
        .join(lags, "network_id", "left")
    )
    ns = F.coalesce("n_stations", F.lit(0)).cast("long")
    nl = F.coalesce("n_lags", F.lit(0)).cast("long")
    got = F.coalesce("got", F.lit(0)).cast("long")
    oks = F.coalesce("oks", F.lit(0)).cast("long")
    complete = F.when(nl == 0, ns).otherwise(F.coalesce("complete", F.lit(0)).cast("long"))
    return j.select(
        "network_id",
        "cycle_epoch",
        (ns * nl).cast("int").alias("expected"),
        oks.cast("int").alias("ok"),
        (got - oks).cast("int").alias("failed"),
        (ns * nl - got).cast("int").alias("missing"),
        complete.cast("int").alias("complete_stations"),
        ((complete == ns) & (ns * nl > 0)).alias("accepted"),
    )


def _ranked_readings(
    responses: DataFrame, stations: DataFrame, networks: DataFrame, accepted: DataFrame, chosen: DataFrame | None
) -> DataFrame:
    rank = Window.partitionBy("network_id").orderBy("list_pos", "station_id")
    ranked_catalog = stations.select(
        "station_id", "network_id", (F.row_number().over(rank) - 1).alias("station_rank")
    )
    rows = (
        catalog_responses(responses, stations, networks, chosen)
        .join(accepted, ["network_id", "cycle_epoch"], "left_semi")
        .join(ranked_catalog, ["station_id", "network_id"], "inner")
    )
    # Readings are grouped per cycle next; partitioning by the cycle now, with
    # an explicit count, keeps the flatten in parallel tasks (run-time
    # coalescing would merge a small input into one task) and lets the
    # grouping reuse this partitioning instead of shuffling again.
    spark = responses.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    rows = rows.repartition(n, "network_id", "cycle_epoch")
    lag_rank = F.array_position("lags", F.col("lag_s")) - 1
    return rows.select(
        "network_id",
        "cycle_epoch",
        "station_id",
        "lag_s",
        (F.col("station_rank") * F.col("n_lags") + lag_rank).cast("int").alias("pos"),
        F.col("n_lags"),
        reading_json(F.col("body"), F.col("name")).alias("reading"),
    )


def accepted_cycles(
    responses: DataFrame, stations: DataFrame, networks: DataFrame, chosen: DataFrame | None = None
) -> DataFrame:
    report = cycle_completeness_report(responses, stations, networks, chosen)
    return report.where("accepted").select("network_id", "cycle_epoch")


def cycle_readings(
    responses: DataFrame, stations: DataFrame, networks: DataFrame, chosen: DataFrame | None = None
) -> DataFrame:
    """The readings of accepted cycles, each with its place in the envelope.

    A reading is the response body flattened exactly as the producer does,
    tagged with the station's name.  ``pos`` orders stations by list_pos
    (then station_id) and each station's lags ascending; every accepted
    cycle has all stations and lags, so the places are dense.
    """
    accepted = accepted_cycles(responses, stations, networks, chosen)
    return _ranked_readings(responses, stations, networks, accepted, chosen)


def pack_envelopes(readings: DataFrame, networks: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """One JSON array per cycle, readings in envelope order.

    The envelope of a cycle holds stations x lags readings, bounded by the
    network's catalog, not by the volume of data.  ``cycles`` (network_id,
    cycle_epoch) lists cycles to publish even without readings.
    """
    packed = readings.groupBy("network_id", "cycle_epoch").agg(
        F.array_sort(F.collect_list(F.struct("pos", "reading"))).alias("rs")
    )
    if cycles is not None:
        packed = cycles.join(packed, ["network_id", "cycle_epoch"], "left")
    topics = networks.select("network_id", "topic")
    rs = F.coalesce(F.col("rs"), F.array().cast("array<struct<pos:int,reading:string>>"))
    return packed.join(topics, "network_id", "inner").select(
        "network_id",
        "cycle_epoch",
        "topic",
        F.size(rs).cast("int").alias("readings"),
        F.concat(F.lit("["), F.array_join(F.transform(rs, lambda r: r["reading"]), ", "), F.lit("]")).alias(
            "value"
        ),
    )


def publish_complete_cycles(
    responses: DataFrame, stations: DataFrame, networks: DataFrame, chosen: DataFrame | None = None
) -> DataFrame:
    """Envelopes of every accepted cycle: network, cycle, topic, readings, value."""
    accepted = accepted_cycles(responses, stations, networks, chosen)
    readings = _ranked_readings(responses, stations, networks, accepted, chosen)
    return pack_envelopes(readings, networks, accepted)


def rejected_cycles(
    responses: DataFrame, stations: DataFrame, networks: DataFrame, chosen: DataFrame | None = None
) -> DataFrame:
    """Cycles that are not published, with counts of failed and missing requests."""
    return cycle_completeness_report(responses, stations, networks, chosen).where(~F.col("accepted"))


def backfill_observations(
    responses: DataFrame, stations: DataFrame, networks: DataFrame, chosen: DataFrame | None = None
) -> DataFrame:
    """Observations of accepted cycles straight from stored responses.

    Each flattened reading is parsed with the wire schema (a value whose JSON
    type does not fit its field is null) and mapped to observation columns,
    identified by network, cycle and place in the envelope.
    """
    readings = cycle_readings(responses, stations, networks, chosen)
    parsed = readings.select(
        "network_id", "cycle_epoch", "pos", parse_json(F.col("reading"), WIRE_READING).alias("r")
    ).select("network_id", "cycle_epoch", "pos", "r.*")
    return project_observations(parsed, keep=["network_id", "cycle_epoch", "pos"])


def station_failure_rates(responses: DataFrame) -> DataFrame:
    """Per station: requests, successes (200), failures (other status),
    raised (null status), success share, and its most frequent network."""
    per_net = responses.groupBy("station_id", "network_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("failed"),
        F.count_if(F.col("status").isNull()).alias("raised"),
    )
    per_station = per_net.groupBy("station_id").agg(
        F.max(F.struct(F.col("c"), (-F.col("network_id")).alias("neg"), F.col("network_id"))).alias("top"),
        F.sum("c").alias("requests"),
        F.sum("ok").alias("ok"),
        F.sum("failed").alias("failed"),
        F.sum("raised").alias("raised"),
    )
    return per_station.select(
        "station_id",
        F.col("top.network_id").alias("network_id"),
        F.col("requests").cast("long").alias("requests"),
        F.col("ok").cast("long").alias("ok"),
        F.col("failed").cast("long").alias("failed"),
        F.col("raised").cast("long").alias("raised"),
        (F.col("ok").cast("double") / F.col("requests").cast("double")).alias("ok_share"),
    )


def rate_limit_bursts(responses: DataFrame) -> DataFrame:
    """Per network and UTC hour of the cycle: requests refused with 429."""
    return (
        responses.groupBy("network_id", epoch_hour("cycle_epoch").alias("hour_start"))
        .agg(
            F.count_if(F.col("status") == 429).alias("throttled"),
            F.count(F.lit(1)).alias("requests"),
        )
        .where(F.col("throttled") > 0)
    )
