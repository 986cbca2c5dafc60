"""Log-likelihood of whole documents under language models of the corpus.

Word counts over all training documents give a unigram model.  A gated
recurrent model refines it: it predicts the frequent words and, for all
others, a group that shares their ending; within a group, words have their
corpus frequency, and unseen words the share that words seen once had.
Counts of rare words never leave the executors: documents meet them in a
join, and only words above a fixed share of the corpus are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.llm import recurrent as r
from stationstream.llm import words as w
from stationstream.llm.folds import fold
from stationstream.session import run_folder, ship_package

#: Words that the recurrent model knows one by one, and how many share a class.
HEAD_WORDS, CLASS_WORDS = 1024, 32
#: Groups of other words by their last two bytes; a power of two.
GROUPS = 64
#: Words with at least this share of all tokens are broadcast: at most its inverse in number.
COMMON_SHARE = 2.0**-20
#: Training rounds over parts of the windows; weights are averaged after each.
ROUNDS = 3
END = w.U64(0x5EED_0000_0000_0000)


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word and each text's end, and where each text's begin; a key's lowest bits are the word's group."""
    found = w.find_words(w.LOWER[data], offsets)
    last = found.data[found.ends - 1].astype(w.U64)
    before = np.where(found.ends - found.starts > 1, found.data[np.maximum(found.ends - 2, 0)], 0).astype(w.U64)
    group = w.mix(last * w.U64(256) + before) % w.U64(GROUPS)
    keys = found.hashes() & ~w.U64(GROUPS - 1) | group
    return np.insert(keys, found.first[1:], END), found.first + np.arange(len(found.first))


def count_words(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every word of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [word_keys(data, offsets)[0] for _, data, offsets in w.chunks(batch.column(0))]
            if keys:
                kinds, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": kinds.view(np.int64), "n": n.astype(np.int64)})

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Totals of the corpus and its common words; all of bounded size."""

    tokens: int
    kinds: int
    keys: np.ndarray  # of common words, sorted
    counts: np.ndarray
    head: np.ndarray  # a common word's number in the recurrent model, -1 for others
    group_tokens: np.ndarray  # tokens of each group outside the head
    group_once: np.ndarray  # of these, tokens of words seen once
    head_counts: np.ndarray

    @property
    def shape(self) -> r.Shape:
        return r.Shape(len(self.head_counts), CLASS_WORDS, GROUPS, 0)

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count if it is common, else 0, and its token in the recurrent model."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        common = self.keys[at] == keys
        tail = (keys % w.U64(GROUPS)).astype(np.int64) + len(self.head_counts)
        return np.where(common, self.counts[at], 0), np.where(common & (self.head[at] >= 0), self.head[at], tail)

    def unseen(self) -> np.ndarray:
        """In each group, the share of tokens that are new words."""
        return (self.group_once + 1) / (self.group_tokens + 2)

    def within_group(self, group: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Log probability of words in their groups, by count in the corpus."""
        unseen = self.unseen()[group]
        return np.where(count > 0, np.log((1 - unseen) * np.maximum(count, 1) / np.maximum(self.group_tokens[group], 1)), np.log(unseen))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals and common words of a table of counts.  Without any text, only the end of a text is known, seen never."""
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("kinds")).first()
    tokens = total["tokens"] or 0
    common = counts.where(F.col("n") >= max(1.0, tokens * COMMON_SHARE)).toArrow()
    keys, n = common["key"].to_numpy().astype(np.int64).view(w.U64), common["n"].to_numpy().astype(np.int64)
    if END not in keys:
        keys, n = np.append(keys, END), np.append(n, 0)
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    rank = np.lexsort((keys, -n, keys != END))[:HEAD_WORDS]  # the end of a text is token 0
    head = np.full(len(keys), -1)
    head[rank] = np.arange(len(rank))
    groups = counts.groupBy(F.col("key").bitwiseAND(GROUPS - 1).alias("g")).agg(F.sum("n").alias("n"), F.sum((F.col("n") == 1).cast("long")).alias("once"))
    group_tokens, group_once = np.zeros(GROUPS), np.zeros(GROUPS)
    for row in groups.collect():
        group_tokens[row["g"]], group_once[row["g"]] = row["n"], row["once"]
    np.subtract.at(group_tokens, (keys[rank] % w.U64(GROUPS)).astype(np.int64), n[rank])
    np.subtract.at(group_once, (keys[rank] % w.U64(GROUPS)).astype(np.int64), n[rank] == 1)
    return Vocabulary(tokens, total["kinds"], keys, n, head, group_tokens, group_once, n[rank])


def training_windows(texts: DataFrame, vocabulary) -> DataFrame:
    """All model tokens of every text in consecutive windows, each beginning with the token before it; a text's last window is padded."""
    size = r.TRAIN_STEPS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, done = vocabulary.value, TaskContext.get().partitionId()
        for batch in batches:
            for _, data, offsets in w.chunks(batch.column(0)):
                keys, first = word_keys(data, offsets)
                tokens = np.insert(known.lookup(keys)[1], first[:-1], known.shape.start).astype(np.int16)
                first = first + np.arange(len(first))
                n = -(-(np.diff(first) - 1) // r.TRAIN_STEPS)
                text = np.repeat(np.arange(len(n)), n)
                nth = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
                at = (first[text] + nth * r.TRAIN_STEPS)[:, None] + np.arange(size)
                windows = np.where(at < first[text + 1][:, None], tokens[np.minimum(at, len(tokens) - 1)], np.int16(r.PADDING))
                part = (done + np.arange(len(at))) % ROUNDS
                done += len(at)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), pa.array(windows.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(part), lists], names=["part", "tokens"])

    return texts.mapInArrow(run, "part long, tokens array<short>")


def train_recurrent(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights of the recurrent model.  In each round every task trains on its own windows, and Spark averages the results."""
    spark, shape = texts.sparkSession, vocabulary.shape
    folder = run_folder(spark, "language-model")
    training_windows(texts, spark.sparkContext.broadcast(vocabulary)).write.partitionBy("part").parquet(folder)
    windows, weights = spark.read.schema("tokens array<short>, part long").parquet(folder), r.initial_weights(shape, np.append(vocabulary.head_counts, vocabulary.group_tokens))
    for part in range(ROUNDS):
        start = spark.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own = [batch.column(0).flatten().to_numpy().reshape(-1, r.TRAIN_STEPS + 1) for batch in batches if batch.num_rows]
            if own:
                own = np.concatenate(own)
                trained = r.train(start.value, shape, own)
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(trained)), "weight": trained.astype(np.float64) * len(own), "n": np.full(len(trained), len(own))})

        trained = windows.where(F.col("part") == part).select("tokens").mapInArrow(run, "at long, weight double, n long")
        means = trained.groupBy("at").agg((F.sum("weight") / F.sum("n")).alias("weight")).toArrow()
        if means.num_rows:
            weights = np.empty(len(weights), np.float32)
            weights[means["at"].to_numpy()] = means["weight"].to_numpy()
    return weights


def score_likelihood(documents: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's tokens, those known, and its log10 probability under the unigram and the recurrent model.

    Both learn from all texts of ``training``.  A null text is empty, and
    every text ends with a token of its own.  Rows with the same id are
    scored each for itself.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "likelihood")
    texts = training.select(F.col(text_col).alias("text"))
    count_words(texts).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    known = read_vocabulary(counts)
    vocabulary, weights = spark.sparkContext.broadcast(known), spark.sparkContext.broadcast(train_recurrent(texts, known))
    kept = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, row = vocabulary.value, TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            tokens, firsts, columns = [], [np.zeros(1, np.int64)], {k: [] for k in ("n_tokens", "n_known", "base", "tail", "rare_at", "rare")}
            for _, data, offsets in w.chunks(batch.column(1)):
                keys, first = word_keys(data, offsets)
                count, token = words.lookup(keys)
                rare = (count == 0) & (keys != END)
                group = token - len(words.head_counts)
                in_group = np.where(group >= 0, words.within_group(np.maximum(group, 0), np.maximum(count, 1)), 0.0)
                sums = lambda x: np.add.reduceat(x, first[:-1])
                columns["n_tokens"].append(np.diff(first))
                columns["n_known"].append(sums((count > 0).astype(np.int64)))
                columns["base"].append(sums(np.where(rare, 0.0, np.log10(count + 1))))
                columns["tail"].append(sums(np.where(rare, 0.0, in_group)))
                columns["rare_at"].append(sums(rare.astype(np.int64)))
                columns["rare"].append(keys[rare].view(np.int64))
                tokens.append(token.astype(np.int32))
                firsts.append(first[1:] + firsts[-1][-1])
            if tokens:
                score = r.score_texts(weights.value, words.shape, np.concatenate(tokens), np.concatenate(firsts))
                columns = {k: np.concatenate(v) for k, v in columns.items()}
                edges = pa.array(np.concatenate([[0], np.cumsum(columns.pop("rare_at"))]), pa.int32())
                rare = pa.ListArray.from_arrays(edges, pa.array(columns.pop("rare")))
                names = ["row", "id", "rare", "model", *columns]
                yield pa.RecordBatch.from_arrays([pa.array(task + row + np.arange(len(score))), batch.column(0), rare, pa.array(score), *map(pa.array, columns.values())], names=names)
                row += len(score)

    schema = f"row long, id {kept.schema['id'].dataType.simpleString()}, rare array<long>, model double, n_tokens long, n_known long, base double, tail double"
    kept.mapInArrow(run, schema).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")

    # Rare words meet their counts where these are.
    rare = scores.select("row", F.explode("rare").alias("key")).join(counts, "key", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    group = F.col("key").bitwiseAND(GROUPS - 1).cast("int") + 1
    unseen, tokens = (F.element_at(F.array(*map(F.lit, x.tolist())), group) for x in (known.unseen(), np.maximum(known.group_tokens, 1)))
    in_group = F.when(F.col("n") > 0, F.log((1 - unseen) * F.col("n") / tokens)).otherwise(F.log(unseen))
    rest = rare.groupBy("row").agg(F.sum((F.col("n") > 0).cast("long")).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"), F.sum(in_group).alias("more_tail"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    every = scores.drop("rare").join(rest, "row", "left")
    base = F.col("base") + zero("more_base") - F.col("n_tokens") * float(np.log10(known.tokens + known.kinds + 1))
    return every.select(F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + zero("more_known")).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
                        base.alias("base_score"), ((F.col("model") + F.col("tail") + zero("more_tail")) / float(np.log(10))).alias("score"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-likelihood of every document, learned from six sevenths of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = score_likelihood(documents, documents.where(fold("doc_id", 7) != 2))
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
