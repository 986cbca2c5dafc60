"""Embeddings turned into uncorrelated components of equal variance.

Vectors are put on a lattice of whole numbers, so that equal ones can be told
and sums are exact.  Mean and covariance are fitted to each distinct vector
once.  Only these two, whose size follows the dimension and not the data,
reach the driver; the components found there are broadcast and every vector
is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.llm.spectral import components
from stationstream.session import run_folder, ship_package

#: Lattice steps in one unit of an embedding.
STEPS = 64
#: Lattice values are held within 32 bits, and sums of their differences to the mean within 64.
FARTHEST, LARGEST_SUM = 2**31 - 1, 9.2e18
#: Partitions that merge the tasks' partial sums before the driver does.
MERGERS = 16


def lattice(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows whose vectors are neither null nor empty and have only finite entries, all their entries on the lattice, and the vectors' lengths."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    ends = np.cumsum(lengths)
    whole = (lengths > 0) & (bad[ends] == bad[ends - lengths])
    kept = entries[np.repeat(whole, lengths)]
    return np.flatnonzero(whole), np.clip(np.floor(STEPS * kept), -FARTHEST, FARTHEST).astype(np.int32), lengths[whole]


def summed(parts: DataFrame, kind: type) -> np.ndarray | None:
    """The sum of arrays of equal length, given as one binary column; None without any."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column(0):
                own = np.frombuffer(part.as_py(), kind)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    merged = parts.repartition(MERGERS).mapInArrow(merge, "part binary").collect()
    return sum(np.frombuffer(row["part"], kind) for row in merged) if merged else None


def covariance(points: DataFrame, dimension: int, turn: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The mean of the outer products of ``turn(points)``, which must have no mean of their own."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            turned = turn(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).reshape(-1, dimension))
            total = total + turned.T @ turned
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    flat = summed(points.mapInArrow(products, "part binary"), np.float64) / n
    return flat.reshape(int(np.sqrt(len(flat))), -1)


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 16) -> DataFrame:
    """Every vector's first ``most`` whitened components, in order of the variance they explain.

    Returns the id, ``whitened`` and ``explained`` (arrays by component),
    ``n`` (distinct vectors fitted to), ``deviation`` (exact sum of squares of
    n times the vector less the sum of all; null beyond 64 bits) and
    ``identity_error`` (how far the fitted vectors' whitened covariance is
    from the identity).  Rows whose vector is null, empty or not finite are
    left out, and so are those of another length than most distinct vectors
    have.  Repeated ids are separate rows.  A component without any variance
    has null as whitened value.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    kept = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    def to_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, entries, lengths = lattice(batch.column(0))
            ends = np.concatenate([[0], 4 * np.cumsum(lengths)]).astype(np.int64)
            points = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(entries)])
            yield pa.RecordBatch.from_arrays([points.cast(pa.binary())], names=["point"])

    folder = run_folder(spark, "whitening")
    kept.select("vector").mapInArrow(to_points, "point binary").distinct().write.parquet(folder)
    points = spark.read.schema("point binary").parquet(folder)
    lengths = points.groupBy(F.length("point").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    schema = f"id {kept.schema['id'].dataType.simpleString()}, whitened array<double>, deviation long"
    if lengths is None:
        fitted = spark.createDataFrame([], schema)
        return fitted.select(F.col("id").alias(id_col), "whitened", F.col("whitened").alias("explained"), F.lit(0).cast("long").alias("n"), "deviation", F.lit(None).cast("double").alias("identity_error"))
    dimension, n = lengths["bytes"] // 4, lengths["count"]
    points = points.where(F.length("point") == lengths["bytes"])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimension, np.int64)
        for batch in batches:
            total += np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).reshape(-1, dimension).sum(0, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    total = summed(points.mapInArrow(totals, "part binary"), np.int64)
    mean = total / n
    spread = covariance(points, dimension, lambda x: x - mean, n)
    variances, axes = components(spread, most)
    real = variances > dimension * np.finfo(float).eps * np.trace(spread)
    turn = axes / np.sqrt(np.where(real, variances, np.nan))
    explained = (np.maximum(variances, 0) / np.trace(spread)).tolist() if real.any() else [None] * len(real)
    error = None
    if real.any():
        error = float(np.abs(covariance(points, dimension, lambda x: (x - mean) @ turn[:, real], n) - np.eye(real.sum())).max())
    shared = spark.sparkContext.broadcast((total, turn))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, turn = shared.value
        for batch in batches:
            rows, entries, lengths = lattice(batch.column(1))
            fits = lengths == dimension
            x = entries[np.repeat(fits, lengths)].reshape(-1, dimension).astype(np.int64)
            from_mean = n * x - total
            near = (from_mean.astype(float) ** 2).sum(1) < LARGEST_SUM
            whitened = pa.array((from_mean / n @ turn).ravel(), from_pandas=True)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * turn.shape[1], pa.int32()), whitened)
            deviation = pa.array((from_mean * from_mean).sum(1), mask=~near)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[fits])), lists, deviation], names=["id", "whitened", "deviation"])

    return kept.mapInArrow(project, schema).select(
        F.col("id").alias(id_col), "whitened", F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(n).cast("long").alias("n"), "deviation", F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each embedding and whitened component."""
    found = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    each = found.select("vec_id", "n", "deviation", "identity_error", "explained", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error")
