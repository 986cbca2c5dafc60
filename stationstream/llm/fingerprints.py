"""Near-duplicate documents by fingerprints that keep what most shingles agree on.

Each bit of a document's fingerprint is what most hashes of its word
shingles have there, so texts that share most shingles differ in few bits.
Equal fingerprints are one class.  Any two that differ in few bits agree in
all but a few parts of them: classes are sorted by these parts, and those
that agree are compared bit plane by bit plane.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.llm import words as w
from stationstream.llm.bit_planes import links_within_groups, masks
from stationstream.llm.components import connected_components, joined_by_key
from stationstream.session import run_folder, ship_package

SEED = 42
#: Bytes of a text that are split into words at once, and shingles whose bits are counted at once.
PIECE_BYTES, COUNTED = 1 << 20, 1 << 17
_SPACE = re.compile(rb"[\x09-\x0D\x20]")


def pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of whole words."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        space = _SPACE.search(text, at + PIECE_BYTES)
        if space is None:
            break
        yield text[at:space.start()]
        at = space.start()
    yield text[at:] if at else text


def shingle_digests(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Hashes of every ``size`` consecutive words without case, repeats included; of all words together if they are fewer."""
    digest, held, any_ = xxhash.xxh64_digest, [], False
    for piece in pieces(text.lower()):
        found = held + piece.split()
        if len(found) >= size:
            joined, ends = b" ".join(found), list(accumulate(len(word) + 1 for word in found))
            yield [digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[size - 1:])]
            any_ = True
        held = found[max(0, len(found) - size + 1):]
    if held and not any_:
        yield [digest(b" ".join(held), SEED)]


def fingerprints(texts: list[bytes], size: int) -> np.ndarray:
    """Each text's fingerprint: bits set in over half of its shingles' hashes; zero for a text without words."""
    totals, counts = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    digests: list[bytes] = []
    firsts, owners = [], []

    def count() -> None:
        if digests:
            bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8), axis=1)
            np.add.at(totals, owners, np.add.reduceat(bits, firsts, axis=0, dtype=np.int32))
            digests.clear(), firsts.clear(), owners.clear()

    for i, text in enumerate(texts):
        for found in shingle_digests(text, size):
            firsts.append(len(digests))
            owners.append(i)
            digests += found
            counts[i] += len(found)
            if len(digests) >= COUNTED:
                count()
    count()
    return np.packbits(2 * totals > counts[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def near_links(classes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within the radius, from distinct ones.

    A task sees its fingerprints sorted by the parts that they share, and
    holds one batch and one group at a time.
    """
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for i, m in enumerate(masks(radius))])
    posted = classes.select(F.explode(keys).alias("key"), "fingerprint").repartition("key").sortWithinPartitions("key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held, last = [], [], None

        def links() -> pa.RecordBatch:
            a, b = links_within_groups(np.concatenate(held).view(np.uint64), np.concatenate(held_keys), radius)
            return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            if not batch.num_rows:
                continue
            key, value = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            # The batch's last group may go on in the next one.
            edge = int(np.searchsorted(key, key[-1]))
            if edge or key[-1] != last:
                held_keys.append(key[:edge])
                held.append(value[:edge])
                yield links()
                held_keys, held = [], []
            held_keys.append(key[edge:])
            held.append(value[edge:])
            last = key[-1]
        if held:
            yield links()

    return posted.mapInArrow(link, "a long, b long")


def similar_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, radius: int = 2) -> DataFrame:
    """Every row's id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the least id reachable over links.

    Rows are linked if their fingerprints differ in ``radius`` bits at the
    most.  A null text, or one without words, has a fingerprint of zero and is
    linked like any other.  Ids are integers; rows with the same id are
    compared each for itself, and a row without an id links others but never
    gives its group a name.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "fingerprints")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in w.chunks(batch.column(1)):
                whole = data.tobytes()
                found = fingerprints([whole[a:b] for a, b in zip(offsets[:-1], offsets[1:])], shingle)
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows.start:rows.stop], pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    kept = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kept.mapInArrow(run, "id long, fingerprint long").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count("*").alias("n")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    components = connected_components(near_links(classes, radius)).withColumnRenamed("id", "fingerprint")
    linked = classes.join(components, "fingerprint")
    roots = linked.groupBy("component").agg(F.min("least").alias("root"), F.count("*").alias("n"))
    named = joined_by_key(linked.select("fingerprint", "component"), roots, "component").select("fingerprint", "root")
    named = classes.join(named, "fingerprint", "left").select("fingerprint", "n", F.coalesce("root", "least").alias("component_id"))
    named.write.parquet(f"{folder}/named")
    every = joined_by_key(rows, spark.read.parquet(f"{folder}/named"), "fingerprint")
    return every.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint by three-word shingles and its group of similar ones."""
    return similar_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=3)
