"""Removal of passages that an earlier document already has.

A passage is repeated if each of its word windows also stands in a document
with a smaller id.  Each document's windows fall into blocks, cut where the
least hash of a few words changes, so that equal passages are cut alike
wherever they stand.  An index of all blocks tells which occur in several
documents.  Only in these is every single window looked up, so that none is
missed where passages overlap, and the words of all repeated windows are
removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.llm import words as w
from stationstream.llm.buckets import SCHEMA, bucket_count, deal, id_bucket, least_doc, pairs
from stationstream.session import ship_package

#: Words of the shortest passage that is removed.
PASSAGE_WORDS = 13
#: Words of the pieces whose least hash names a block.
PIECE_WORDS = 5
#: The id that rows without one have here: after all others.
NO_ID = np.iinfo(np.int64).max


def sliding_least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` consecutive values."""
    span, least = 1, values
    while 2 * span <= n:
        least = np.minimum(least[:len(least) - span], least[span:])
        span *= 2
    return np.minimum(least[:len(least) - (n - span)], least[n - span:]) if n > span else least


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[w.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts; each window's first word, hash and block."""
    found = w.find_words(data, offsets)
    hashes = found.hashes()
    keys = w.grams(hashes, PASSAGE_WORDS)
    at = np.flatnonzero(w.gram_starts(found.first, PASSAGE_WORDS, len(keys)))
    if not len(at):
        return found, at, keys[:0], keys[:0]
    blocks = sliding_least(w.grams(hashes, PIECE_WORDS), PASSAGE_WORDS - PIECE_WORDS + 1)
    return found, at, keys[at], blocks[at]


def pair_keys(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """One hash for each key in a document."""
    return w.mix(keys + w.mix(docs.view(w.U64)))


def concatenated(batches: list[pa.RecordBatch]) -> pa.Table:
    schema = pa.schema([("bucket", pa.int32()), ("key", pa.list_(pa.int64())), ("doc", pa.list_(pa.int64()))])
    return pa.Table.from_batches([b.cast(schema) for b in batches], schema)


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed``, ``kept_text`` hash and the spans removed from every row.

    A word goes if it lies in 13 consecutive words that also start in a row
    with a smaller id.  Ids are integers; rows with the same id do not count
    as earlier than each other, and a null id counts as the greatest.  A null
    or empty text has no words.  ``removed`` lists the spans as word numbers,
    end exclusive.
    """
    spark = documents.sparkSession
    ship_package(spark)
    n = bucket_count(spark)
    texts = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("id"), F.col(text_col).alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, docs = batch.column(0).to_numpy(), [], []
            for rows, data, offsets in w.chunks(batch.column(1)):
                found, at, _, blocks = windows(data, offsets)
                doc = ids[rows][found.text[at]]
                new = np.ones(len(at), bool)
                new[1:] = (blocks[1:] != blocks[:-1]) | (doc[1:] != doc[:-1])
                keys.append(blocks[new])
                docs.append(doc[new])
            if keys:
                keys = np.concatenate(keys)
                yield deal(keys, np.concatenate(docs), keys, n)

    def shared_blocks(bucket: pa.Table) -> pa.Table:
        keys, docs, least, greatest = least_doc(*pairs(bucket))
        several = least < greatest
        return concatenated([deal(keys[several], docs[several], docs[several], n)])

    def candidates(own: pa.Table, shared: pa.Table) -> pa.Table:
        known, out, ids = np.sort(pair_keys(*pairs(shared))), [], own["id"].to_numpy()
        for rows, data, offsets in w.chunks(own["text"].combine_chunks()):
            found, at, keys, blocks = windows(data, offsets)
            doc = ids[rows][found.text[at]]
            hit = w.among(pair_keys(blocks, doc), known)
            out.append(deal(keys[hit], doc[hit], keys[hit], n))
        return concatenated(out)

    def repeated_windows(bucket: pa.Table) -> pa.Table:
        keys, docs, least, _ = least_doc(*pairs(bucket))
        later = docs > least
        return concatenated([deal(keys[later], docs[later], docs[later], n)])

    def parse(own: pa.Table, repeated: pa.Table) -> pa.Table:
        known, ids = np.sort(pair_keys(*pairs(repeated))), own["id"].to_numpy()
        out = {"id": [], "n_words": [], "n_removed": [], "kept_sha256": [], "removed": []}
        for rows, data, offsets in w.chunks(own["text"].combine_chunks()):
            found, at, keys, _ = windows(data, offsets)
            hit = w.among(pair_keys(keys, ids[rows][found.text[at]]), known)
            gone = w.covered(at[hit], PASSAGE_WORDS, len(found.starts))
            removed = np.diff(w.prefix_sums(gone)[found.first])
            for i, n_removed in enumerate(removed):
                kept, spans = data[offsets[i]:offsets[i + 1]].tobytes().split(), []
                if n_removed:
                    own_gone = gone[found.first[i]:found.first[i + 1]]
                    kept = compress(kept, (~own_gone).tolist())
                    edges = np.flatnonzero(np.diff(own_gone, prepend=False, append=False)).tolist()
                    spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                out["kept_sha256"].append(hashlib.sha256(b" ".join(kept)).hexdigest())
                out["removed"].append(spans)
            out["id"].append(ids[rows])
            out["n_words"].append(found.counts)
            out["n_removed"].append(removed)
        numbers = {k: np.concatenate(out[k]) if out[k] else np.zeros(0, np.int64) for k in ("id", "n_words", "n_removed")}
        spans = pa.array(out["removed"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.table(numbers | {"kept_sha256": pa.array(out["kept_sha256"], pa.string()), "removed": spans})

    by_document = texts.withColumn("bucket", id_bucket("id", n)).groupBy("bucket")
    blocks = texts.mapInArrow(index, SCHEMA).groupBy("bucket").applyInArrow(shared_blocks, SCHEMA)
    found = by_document.cogroup(blocks.groupBy("bucket")).applyInArrow(candidates, SCHEMA).groupBy("bucket").applyInArrow(repeated_windows, SCHEMA)
    schema = "id long, n_words long, n_removed long, kept_sha256 string, removed array<struct<start: long, end: long>>"
    parsed = by_document.cogroup(found.groupBy("bucket")).applyInArrow(parse, schema)
    return parsed.withColumn("id", F.nullif("id", F.lit(int(NO_ID)))).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that no earlier document has in a passage of 13 words or more."""
    parsed = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return parsed.select("doc_id", "n_words", "n_removed", "kept_sha256")
