"""Streaming jobs: stream equals batch, restarts, replays and alerts."""

import os

import pyarrow.parquet as pq
import pytest

from stationstream.operators import ingest, monitor
from stationstream.sources import tables
from stationstream.sources.topic import read_envelopes
from stationstream.streaming import aggregates, archive
from stationstream.streaming import consumer as sc
from stationstream.streaming.runner import drain, read_batches, start
from tests.compare import same_rows


def split_feed(tables_dir: str, folder: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in arrival order (a topic stand-in)."""
    t = pq.read_table(f"{tables_dir}/feed_messages.parquet").sort_by("arrival_ts")
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1772409600 + i,) * 2)  # streams read files by their times, which could be equal
        paths.append(path)
    return paths


def stream(spark, folder):
    return read_envelopes(spark, folder, options={"maxFilesPerTrigger": "1"})


def batch_obs(spark, tables_dir):
    return [tuple(r) for r in ingest.observations(tables.feed_messages(spark, tables_dir)).collect()]


def test_weather_stream_equals_batch_across_restart(spark, sf_odd, scratch):
    src = f"{scratch}/src"
    paths = split_feed(sf_odd, f"{scratch}/all", 5)
    os.makedirs(src)
    for p in paths[:2]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    drain(sc.start_weather_stream(stream(spark, src), f"{scratch}/weather", f"{scratch}/cp"))
    first = read_batches(spark, f"{scratch}/weather").select("batch_id").distinct().count()
    assert first == 2
    for p in paths[2:]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    drain(sc.start_weather_stream(stream(spark, src), f"{scratch}/weather", f"{scratch}/cp"))
    got = read_batches(spark, f"{scratch}/weather")
    assert got.select("batch_id").distinct().count() == 5
    ok, msg = same_rows([tuple(r) for r in got.select(*sc.OBSERVATION_TABLE_COLUMNS).collect()], batch_obs(spark, sf_odd))
    assert ok, msg


def test_crash_between_writes_then_restart(spark, sf_small, scratch):
    split_feed(sf_small, f"{scratch}/src", 3)
    weather, incoming, cp = f"{scratch}/weather", f"{scratch}/incoming", f"{scratch}/cp"
    normal = sc.forecast_upsert_writer(weather, incoming)

    def crashing(records, batch_id):
        if batch_id == 1:
            ingest.observations(records).write.mode("overwrite").parquet(f"{weather}/batch_id=1")
            raise RuntimeError("crash after the weather write")
        normal(records, batch_id)

    q = start(stream(spark, f"{scratch}/src"), cp, crashing)
    with pytest.raises(Exception):
        drain(q)
    drain(sc.start_forecast_upsert_stream(stream(spark, f"{scratch}/src"), weather, incoming, cp))
    got = [tuple(r) for r in read_batches(spark, weather).select(*sc.OBSERVATION_TABLE_COLUMNS).collect()]
    ok, msg = same_rows(got, batch_obs(spark, sf_small))
    assert ok, msg
    inc = read_batches(spark, incoming)
    assert sorted(r.batch_id for r in inc.select("batch_id").distinct().collect()) == [0, 1, 2]
    per_batch = inc.groupBy("batch_id", "region").count().collect()
    assert all(r["count"] == 8 for r in per_batch)
    store = sc.current_store(spark, tables.stored_predictions(spark, sf_small), incoming)
    assert store.count() >= tables.stored_predictions(spark, sf_small).count()


def test_a_backlog_is_forecast_per_file_in_few_batches(spark, sf_small, scratch):
    split_feed(sf_small, f"{scratch}/tables/feed_messages.parquet", 3)
    stored = tables.stored_predictions(spark, sf_small)
    stored.write.parquet(f"{scratch}/tables/stored_predictions.parquet")
    batches, writer = [], sc.forecast_upsert_writer

    def counting(*args):
        on_batch = writer(*args)
        return lambda records, batch_id: (batches.append(batch_id), on_batch(records, batch_id))[1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sc, "forecast_upsert_writer", counting)
        got = [tuple(r) for r in sc.stream_forecast_and_upsert(spark, f"{scratch}/tables").collect()]
    assert batches == [0]
    one_by_one = stream(spark, f"{scratch}/tables/feed_messages.parquet")
    drain(sc.start_forecast_upsert_stream(one_by_one, f"{scratch}/weather", f"{scratch}/incoming", f"{scratch}/cp"))
    ok, msg = same_rows(got, [tuple(r) for r in sc.current_store(spark, stored, f"{scratch}/incoming").collect()])
    assert ok, msg


def test_archive_restart_keeps_every_record_once(spark, sf_odd, scratch):
    src = f"{scratch}/src"
    paths = split_feed(sf_odd, f"{scratch}/all", 4)
    os.makedirs(src)
    for p in paths[:1]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    archive.start_archive(stream(spark, src), f"{scratch}/archive", f"{scratch}/cp").awaitTermination(600)
    for p in paths[1:]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    archive.start_archive(stream(spark, src), f"{scratch}/archive", f"{scratch}/cp").awaitTermination(600)
    got = archive.read_archive(spark, f"{scratch}/archive")
    feed = tables.feed_messages(spark, sf_odd)
    assert got.count() == feed.count()
    assert got.select("topic", "partition", "offset").distinct().count() == feed.select(
        "topic", "partition", "offset").distinct().count()


def test_aggregates_over_many_batches_equal_batch(spark, sf_odd, scratch):
    split_feed(sf_odd, f"{scratch}/src", 4)
    drain(aggregates.start_arrival_volume_stream(stream(spark, f"{scratch}/src"), f"{scratch}/vol", f"{scratch}/cp1"))
    drain(aggregates.start_hourly_temperature_stream(stream(spark, f"{scratch}/src"), f"{scratch}/hot", f"{scratch}/cp2"))
    feed = tables.feed_messages(spark, sf_odd)
    ok, msg = same_rows(
        [tuple(r) for r in aggregates.arrival_volume_view(spark, f"{scratch}/vol").collect()],
        [tuple(r) for r in monitor.arrival_volume(feed).collect()],
    )
    assert ok, msg
    obs = ingest.observations_of(feed, ["region", "timestamp", "temp"])
    want = [tuple(r) for r in obs.where("region is not null and timestamp is not null")
            .groupBy("region", aggregates.utc_hour("timestamp").alias("w"))
            .agg({"*": "count", "temp": "avg"}).select("region", "w", "count(1)", "avg(temp)").collect()]
    got = [tuple(r) for r in aggregates.hourly_temperature(spark, f"{scratch}/hot").collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_compacted_snapshot_gives_the_same_result(spark, sf_small, scratch):
    paths = split_feed(sf_small, f"{scratch}/all", 4)
    src = f"{scratch}/src"
    os.makedirs(src)
    for p in paths[:2]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    drain(aggregates.start_hourly_temperature_stream(stream(spark, src), f"{scratch}/parts", f"{scratch}/cp"))
    through = aggregates.compact_hourly_partials(spark, f"{scratch}/parts", None, f"{scratch}/snap1")
    assert through == 1
    for p in paths[2:]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    drain(aggregates.start_hourly_temperature_stream(stream(spark, src), f"{scratch}/parts", f"{scratch}/cp"))
    full = [tuple(r) for r in aggregates.hourly_temperature(spark, f"{scratch}/parts").collect()]
    with_snap = [tuple(r) for r in aggregates.hourly_temperature(spark, f"{scratch}/parts", f"{scratch}/snap1").collect()]
    ok, msg = same_rows(with_snap, full)
    assert ok, msg
    assert aggregates.compact_hourly_partials(spark, f"{scratch}/parts", f"{scratch}/snap1", f"{scratch}/snap2") == 3
    again = [tuple(r) for r in aggregates.hourly_temperature(spark, f"{scratch}/parts", f"{scratch}/snap2").collect()]
    ok, msg = same_rows(again, full)
    assert ok, msg
