"""Near-duplicate documents by an inverted join on MinHash signatures.

Every document's set of word shingles has a signature of coordinates; two
sets agree in each with a probability that is their Jaccard similarity.
Documents are posted under their coordinate-value pairs, and a pair of
documents counts its collisions.  Two that must collide often enough also
collide in one of their rarest coordinates, so only these are posted, and
common ones are skipped.  Candidates above the match threshold are gathered,
and their links are confirmed on whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationstream.llm import words as w
from stationstream.llm.buckets import bucket_count
from stationstream.llm.components import connected_components
from stationstream.session import run_folder, ship_package

COORDINATES = 64
#: Chance that two documents just similar enough are missed.
MISS = 1e-6
#: Documents that one task compares with one another; larger groups are dealt out in pairs of blocks.
BLOCK = 8192

_RNG = np.random.default_rng(6)
_FLIPS = _RNG.integers(0, 1 << 63, COORDINATES, dtype=w.U64)
_FACTORS = _RNG.integers(0, 1 << 63, COORDINATES, dtype=w.U64) | w.U64(1)


def least_matches(similarity: float, miss: float = MISS) -> int:
    """The most collisions that documents of this similarity fail to reach with a chance of ``miss`` at the most."""
    below, n = 0.0, 0
    while True:
        below += comb(COORDINATES, n) * similarity**n * (1 - similarity) ** (COORDINATES - n)
        if below > miss:
            return max(n, 1)
        n += 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in a row, sorted within it, and where each text's begin.

    A text with fewer words than a shingle has its whole word sequence as the only one.
    """
    found = w.find_words(w.LOWER[data], offsets)
    hashes = found.hashes()
    keys = w.grams(hashes, size)
    at = np.flatnonzero(w.gram_starts(found.first, size, len(keys)))
    keys, text = keys[at], found.text[at]
    counts = found.counts
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        whole = w.grams(hashes[found.first[i]:found.first[i + 1]], int(counts[i])) + w.U64(counts[i])
        keys, text = np.append(keys, whole), np.append(text, i)
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.searchsorted(text[new], np.arange(len(offsets)))


def signatures(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of coordinates for each text; zeros for a text without shingles."""
    out = np.zeros((len(first) - 1, COORDINATES), np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for i in range(COORDINATES):
            out[full, i] = np.minimum.reduceat(((keys ^ _FLIPS[i]) * _FACTORS[i]) >> w.U64(32), first[full])
    return out


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join whatever ``linked`` joins among ``n`` members, one for each member that is reached.

    ``linked(i, others)`` tells which of the others are linked with i.  A
    member that has been reached is not compared again with those reached.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        front, left = [int(left[0])], left[1:]
        while front and len(left):
            i = front.pop()
            hit = linked(i, left)
            if hit.any():
                reached = left[hit].tolist()
                links += [(i, j) for j in reached]
                front += reached
                left = left[~hit]
    return links


def dealt(members: DataFrame, group: str, id_col: str, buckets: int) -> DataFrame:
    """Members with ``bucket`` and ``part``: groups above ``BLOCK`` in every pair of their blocks, so that all meet."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(id_col, group), F.col("blocks")).cast("int")
    spread = members.join(sizes, group).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return spread.withColumn("part", part).withColumn("bucket", F.pmod("part", F.lit(buckets)).cast("int")).drop("blocks", "own", "other", group)


def parts(table: pa.Table) -> Iterator[np.ndarray]:
    """Rows of each part with two members or more."""
    part = table["part"].to_numpy()
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order])) + 1
    return (rows for rows in np.split(order, edges) if len(rows) > 1)


def as_links(ids: np.ndarray, found: list[np.ndarray]) -> pa.Table:
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def sketch(documents: DataFrame, shingle: int) -> DataFrame:
    """``id``, set size, set hash, signature and its last bytes (``marks``) of every row of (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in w.chunks(batch.column(1)):
                keys, first = shingle_sets(data, offsets, shingle)
                sums, signature = w.prefix_sums(w.mix(keys + w.U64(1))), signatures(keys, first)
                marks = pa.FixedSizeBinaryArray.from_buffers(pa.binary(COORDINATES), len(signature), [None, pa.py_buffer(signature.astype(np.uint8).tobytes())])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(signature) + 1) * COORDINATES, pa.int32()), pa.array(signature.ravel().view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows.start:rows.stop], pa.array(np.diff(first)), pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)), lists,
                     marks.cast(pa.binary())], names=["id", "n_shingles", "same", "signature", "marks"])

    return documents.mapInArrow(run, "id long, n_shingles long, same long, signature array<int>, marks binary")


def candidate_links(classes: DataFrame, matches: int, buckets: int) -> DataFrame:
    """Links that join all documents with at least ``matches`` equal coordinates, from rows of (id, signature, marks)."""
    prefix = COORDINATES - matches + 1
    exploded = classes.select("id", F.posexplode("signature").alias("at", "value"))
    postings = exploded.select("id", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value").cast("long") + (1 << 31)).alias("key"))
    lists = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # The rarest coordinates come first; those that no other document shares are rarest of all.
    rank = F.row_number().over(Window.partitionBy("id").orderBy("n", "key")) + COORDINATES - F.count("*").over(Window.partitionBy("id"))
    kept = postings.join(lists, "key").select("id", "key", rank.alias("rank")).where(F.col("rank") <= prefix)
    members = dealt(kept.select("id", "key"), "key", "id", buckets).join(classes.select("id", "marks"), "id")

    def link(bucket: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(bucket["marks"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        found = []
        for rows in parts(bucket):
            own = marks[rows]
            links = spanning_links(len(rows), lambda i, others: (own[others] == own[i]).sum(1) >= matches)
            if links:
                found.append(rows[np.array(links)])
        return as_links(bucket["id"].to_numpy(), found)

    return members.groupBy("bucket").applyInArrow(link, "a long, b long").distinct()


def confirmed_links(members: DataFrame, shingle: int, percent: int, buckets: int) -> DataFrame:
    """Links that join all rows of (id, group, text) in one group whose whole sets are similar enough."""
    def link(bucket: pa.Table) -> pa.Table:
        data, offsets = w.text_buffer(bucket["text"])
        found = []
        for rows in parts(bucket):
            texts = [data[offsets[i]:offsets[i + 1]] for i in rows]
            keys, first = shingle_sets(np.concatenate(texts), np.concatenate([[0], np.cumsum([len(x) for x in texts])]), shingle)
            kinds, keys = np.unique(keys, return_inverse=True)
            size, marked = np.diff(first), np.zeros(len(kinds), bool)

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                marked[keys[first[i]:first[i + 1]]] = True
                near = (100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i]))
                test = others[near]
                hit = np.zeros(len(others), bool)
                if len(test):
                    ends = np.cumsum(size[test])
                    take = np.arange(ends[-1]) + np.repeat(first[test] - (ends - size[test]), size[test])
                    common = np.add.reduceat(marked[keys[take]].astype(np.int64), ends - size[test])
                    hit[near] = 100 * common >= percent * (size[test] + size[i] - common)
                marked[keys[first[i]:first[i + 1]]] = False
                return hit

            links = spanning_links(len(rows), linked)
            if links:
                found.append(rows[np.array(links)])
        return as_links(bucket["id"].to_numpy(), found)

    return dealt(members, "group", "id", buckets).groupBy("bucket").applyInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Id, ``n_shingles`` and ``component_id`` (the smallest id reachable over links) of every row.

    Two rows are linked if their sets of ``shingle``-word shingles, without
    case, have a Jaccard similarity of ``percent`` or more.  A null or empty
    text has no shingles and no links.  Ids are integers; rows with one id
    are one document of all their texts' links, and rows without an id have
    no links and no component.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder, buckets = run_folder(spark, "near-duplicates"), bucket_count(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch(texts, shingle).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    # Equal sets are one class, so copies cost one row each from here on.
    classes = sketches.where("n_shingles > 0 and id is not null").groupBy("same").agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("marks").alias("marks"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    groups = connected_components(candidate_links(classes, least_matches(percent / 100), buckets)).withColumnRenamed("component", "group")
    links = confirmed_links(texts.join(groups.hint("shuffle_hash"), "id"), shingle, percent, buckets)
    copies = sketches.where("n_shingles > 0").join(classes.select("same", F.col("id").alias("b")), "same").select(F.col("id").alias("a"), "b").where("a <> b")
    components = connected_components(links.unionAll(copies))
    return sketches.join(components, "id", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles, and whether it is the one that stays."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
