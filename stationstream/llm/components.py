"""Connected components of a graph of any size, as DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstream.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for every end of the links (a, b).

    Each round points every node's larger neighbours at its smallest one, then
    each node's smaller neighbours at the smallest of them, until nothing
    moves: a number of rounds that grows with the logarithm of the longest
    chain.  Each round is written to the shared folder, so that a lost
    executor costs one round at the most.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def written(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        edges.where("a <> b").distinct().write.parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    # Always a > b.
    edges, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    for step in range(1, 100):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select(F.col("v").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(lowest.select("a", F.col("m").alias("b")))
        edges, after = written(smaller, str(step))
        if after == state:
            break
        state = after
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)


def joined_by_key(rows: DataFrame, values: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """``rows`` with the values of their key; ``values`` has one row for each key of the rows, and in ``n`` how many rows have it.

    Keys that hold over one in ``share`` of all rows are joined by broadcast:
    there are fewer than ``share`` of them.  Only rows with other keys are
    shuffled by key, so that no task gets the rows of a frequent one.
    """
    total = values.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * share > total
    often = F.broadcast(values.where(frequent).drop("n"))
    rare = rows.join(often.select(key), key, "left_anti").join(values.where(~frequent).drop("n"), key)
    return rows.join(often, key).unionByName(rare)
