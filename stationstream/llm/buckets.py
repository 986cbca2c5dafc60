"""Number pairs in buckets: a compact way to group billions of hashes.

Tasks sort their (key, doc) pairs into buckets and hand Spark one row per
bucket with both as lists.  Spark shuffles and groups the buckets; numpy
works on each.  How many buckets there are follows the number of shuffle
partitions, so a bucket stays small at any input size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SCHEMA = "bucket int, key array<long>, doc array<long>"
#: Buckets for each shuffle partition.
PER_PARTITION = 2


def bucket_count(spark: SparkSession) -> int:
    """A prime, so that ids with a common stride still spread."""
    n = max(2, PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))) | 1
    while any(n % k == 0 for k in range(3, int(n**0.5) + 1, 2)):
        n += 2
    return n


def id_bucket(id_col: str, buckets: int) -> Column:
    """The bucket of a row by its integer id."""
    return F.pmod(F.col(id_col).cast("long"), F.lit(buckets)).cast("int")


def deal(keys: np.ndarray, docs: np.ndarray, by: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pairs as one row for each bucket that ``by`` modulo ``buckets`` has."""
    bucket = (by % by.dtype.type(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=1))
    used = np.flatnonzero(np.diff(ends, prepend=0))
    edges = pa.array(np.concatenate([[0], ends[used]]) if len(used) else [0], pa.int32())
    as_lists = lambda x: pa.ListArray.from_arrays(edges, pa.array(x[order].view(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), as_lists(keys), as_lists(docs)], names=["bucket", "key", "doc"])


def pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys and documents of a bucket."""
    if not table.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    flat = lambda name: table[name].combine_chunks().flatten().to_numpy()
    return flat("key").view(np.uint64), flat("doc")


def least_doc(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in the order of their keys, with the least and greatest document of each one's key."""
    if not len(keys):
        return keys, docs, docs, docs
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    sizes = np.diff(starts, append=len(keys))
    return keys, docs, np.repeat(np.minimum.reduceat(docs, starts), sizes), np.repeat(np.maximum.reduceat(docs, starts), sizes)
