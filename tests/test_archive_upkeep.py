"""The archive before, during and after upkeep: every record once, few files, and a volume that is up to date."""

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stationstream.operators.monitor import arrival_volume
from stationstream.sinks import versions
from stationstream.sources import tables
from stationstream.sources.topic import read_envelopes
from stationstream.streaming import archive, archive_upkeep
from stationstream.streaming.runner import drain


def same_rows(left, right):
    assert Counter(map(tuple, left.collect())) == Counter(map(tuple, right.select(left.columns).collect()))


def deliver(sf, folder, part, parts):
    """Every ``parts``-th record of the feed, so that each delivery touches most days."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(f"{sf}/feed_messages.parquet")
    pq.write_table(table.take(list(range(part, table.num_rows, parts))), f"{folder}/{part}.parquet")


def test_upkeep_between_deliveries(spark, sf_odd, scratch, monkeypatch):
    path = f"{scratch}/archive"
    take_in = lambda: drain(archive.start_archive(read_envelopes(spark, f"{scratch}/topic"), path, f"{scratch}/checkpoint", hourly=True), 120)
    deliver(sf_odd, f"{scratch}/topic", 0, 2)
    take_in()
    before = archive_upkeep.read_maintained_archive(spark, path)
    found = archive_upkeep.maintain_archive(spark, path, file_records=10).orderBy("day").collect()
    same_rows(before, archive.read_archive(spark, path))
    same_rows(archive_upkeep.read_maintained_archive(spark, path), archive.read_archive(spark, path))
    assert any(r.files_before > r.files for r in found)
    assert all(1 <= r.files <= -(-r.records // 10) for r in found)

    # Nothing new: nothing is written.
    table = archive_upkeep.merged_table(path)
    assert archive_upkeep.maintain_archive(spark, path).count() == len(found) and versions.newest_version(spark, table) == 1

    # Records that come later, and a run that ends before it is published.
    deliver(sf_odd, f"{scratch}/topic", 1, 2)
    take_in()
    everything = tables.feed_messages(spark, sf_odd)
    same_rows(archive_upkeep.read_maintained_archive(spark, path), archive.archive_rows(everything).drop("arrival_date"))
    with monkeypatch.context() as broken:
        broken.setattr(archive_upkeep, "publish", lambda *_: 1 / 0)
        try:
            archive_upkeep.maintain_archive(spark, path)
        except ZeroDivisionError:
            pass
    same_rows(archive_upkeep.read_maintained_archive(spark, path), archive.archive_rows(everything).drop("arrival_date"))
    last = archive_upkeep.maintain_archive(spark, path).collect()
    same_rows(archive_upkeep.read_maintained_archive(spark, path), archive.archive_rows(everything).drop("arrival_date"))
    same_rows(archive_upkeep.read_volume(spark, path), arrival_volume(everything))
    assert sum(r.records for r in last) == everything.count() and all(r.files == 1 for r in last)
    assert {r.day for r in last} == {r.day for r in everything.select(F.to_date("arrival_ts").alias("day")).distinct().collect()}
