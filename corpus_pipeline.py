"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, then all but one of each group of near copies, then
documents that hold benchmark items.  Secrets in the rest are masked, and
their tokens are packed into sequences.  Rows may share an id or have none:
each has a key of its own, by which the stages decide.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.llm.contamination import find_leaks
from stationstream.llm.near_duplicates import near_duplicates
from stationstream.llm.packing import pack_documents
from stationstream.llm.secrets import redact_secrets
from stationstream.llm.toxicity import labelled_texts, score_toxicity
from stationstream.session import run_folder

#: Column with a row's key between the stages.
ROW_KEY = "_row_key"


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique key for each row, written so that every read sees the same keys; as they are if they have keys."""
    if ROW_KEY in docs.columns:
        return docs
    folder = run_folder(spark, "row-keys")
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, judged by all labels."""
    docs = with_row_keys(spark, docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    labelled = labelled_texts(docs, labels).withColumnRenamed("doc_id", ROW_KEY)
    toxic = score_toxicity(docs, labelled, ROW_KEY).where("score >= 0.5").select(ROW_KEY)
    return docs.join(toxic, ROW_KEY, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    docs = with_row_keys(spark, docs)
    copies = near_duplicates(docs, ROW_KEY).where(F.col(ROW_KEY) != F.col("component_id")).select(ROW_KEY)
    return docs.join(copies, ROW_KEY, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    docs = with_row_keys(spark, docs)
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ROW_KEY).select(ROW_KEY).distinct()
    return docs.join(leaks, ROW_KEY, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark and ``n_chars`` brought in line."""
    docs = with_row_keys(spark, docs)
    masked = redact_secrets(docs, run_folder(spark, "secrets-ledger"), ROW_KEY)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("ids_crc32")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each one's result is written before the next reads it."""
    folder, docs = run_folder(spark, "pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
