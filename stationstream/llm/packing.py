"""Best-fit packing of tokenized documents into training sequences.

Documents are put into as few sequences of a fixed length as best-fit
decreasing finds: longest first, each into the open sequence with the least
room that still holds it.  Pieces of one length are interchangeable, so the
rule is run on the number of pieces of each length: a segment tree over the
room left finds the tightest open sequences in logarithmic time, and whole
runs of equal sequences are filled at once.  Its work depends on the sequence
length alone, however many documents there are.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationstream.llm import words as w
from stationstream.session import run_folder, ship_package

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Words whose ids a Python worker remembers before it starts anew; about 40 bytes each.
REMEMBERED_WORDS = 1_000_000
#: Words tokenized in one call: the tokenizer's answer takes about a kilobyte a word until it is read.
WORDS_AT_ONCE = 1000
ASCII_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
#: ASCII signs that may follow a letter in a word, but for the bar, which stands in the names of special tokens.
SIGN = np.isin(np.arange(256), [x for x in range(0x21, 0x7F) if not chr(x).isalnum() and chr(x) != "|"])


def with_marks(places: np.ndarray, more: np.ndarray, last: int) -> np.ndarray:
    """Two sets of places from 0 to ``last`` as one, in order."""
    marked = np.zeros(last + 1, bool)
    marked[places] = marked[more] = True
    return np.flatnonzero(marked)


class WordTokenizer:
    """Ids of whole texts, with each distinct word tokenized once.

    Right for tokenizers whose pieces never cross white space and that drop
    it, so that a text's ids are those of its words in a row.  Nor may a piece
    hold a letter and a sign after it: words are cut there, so that one
    with a comma or a bracket is not another word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, w.U64)
        self.at, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, texts: list[str], hashes: np.ndarray) -> None:
        """Add words by their sorted hashes."""
        parts = (texts[i:i + WORDS_AT_ONCE] for i in range(0, len(texts), WORDS_AT_ONCE))
        ids = [e.ids for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        at = np.cumsum(sizes) - sizes + len(self.ids)
        place = np.searchsorted(self.known, hashes)
        self.known, self.at, self.sizes = (np.insert(old, place, new) for old, new in ((self.known, hashes), (self.at, at), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end."""
        words = w.find_words(data, offsets)
        cuts = np.flatnonzero(ASCII_LETTER[data[:-1]] & SIGN[data[1:]]) + 1
        starts, ends = with_marks(words.starts, cuts, len(data)), with_marks(words.ends, cuts, len(data))
        kinds, sample, of = np.unique(w.hash_spans(data, starts, ends, words.sums), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        new = ~w.among(kinds, self.known)
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())
            self._learn([raw[a:b].decode("utf-8", "replace") for a, b in spans], kinds[new])
        place = np.searchsorted(self.known, kinds)[of]
        sizes = self.sizes[place]
        until = np.cumsum(sizes)
        take = np.arange(int(sizes.sum())) + np.repeat(self.at[place] - (until - sizes), sizes)
        return self.ids[take], np.concatenate([[0], until])[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps the words it knows from task to task."""
    return WordTokenizer(path)


PIECES = "piece int, start long, length long, ids_crc32 long, task int, nth long"


def token_pieces(documents: DataFrame, tokenizer_path: str, tokens: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's ids and an end id, cut only where longer than a sequence.

    ``task`` and ``nth`` number the pieces of each length over all tasks.
    """
    kept = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        met = np.zeros(tokens + 1, np.int64)
        for batch in batches:
            for rows, data, offsets in w.chunks(batch.column(1), w.SMALL_CHUNK_BYTES):
                ids, edges = tokenizer.encode(data, offsets)
                doc, piece, start, length, crc = [], [], [], [], []
                for i in range(len(edges) - 1):
                    own = np.append(ids[edges[i]:edges[i + 1]], np.uint32(END_ID)).astype("<u4")
                    for k in range(0, len(own), tokens):
                        cut = own[k:k + tokens]
                        doc.append(i)
                        piece.append(k // tokens)
                        start.append(k)
                        length.append(len(cut))
                        crc.append(zlib.crc32(cut.tobytes()))
                length = np.array(length)
                nth = met[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
                met += np.bincount(length, minlength=tokens + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows.start:rows.stop].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(crc), pa.array([task] * len(doc), pa.int32()), pa.array(nth)], names=[id_col, *(x.split()[0] for x in PIECES.split(", "))])

    return kept.mapInArrow(run, f"`{id_col}` {kept.schema['id'].dataType.simpleString()}, {PIECES}")


class RoomTree:
    """A segment tree over the room left in open sequences: the least room that is enough, in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = np.zeros(2 * self.leaves, bool)

    def mark(self, room: int, is_open: bool) -> None:
        i = room + self.leaves
        self.open[i] = is_open
        while i > 1:
            i //= 2
            self.open[i] = self.open[2 * i] or self.open[2 * i + 1]

    def tightest(self, size: int) -> int | None:
        """The least room of at least ``size`` that a sequence has."""
        i = size + self.leaves
        while not self.open[i]:
            while i & 1:  # a right child: go up until there is something to the right
                i //= 2
            if i <= 1:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.open[2 * i] else 2 * i + 1
        return i - self.leaves


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over pieces counted by length.

    Each entry (length, nth, n, sequence, offset) puts the pieces ``nth`` to
    ``nth + n - 1`` of that length into the ``n`` sequences from ``sequence``
    on, one each, at ``offset``.
    """
    tree, groups = RoomTree(capacity), defaultdict(deque)  # groups: (first sequence, how many) by room
    plan, sequences = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not groups[room]:
                tree.mark(room, True)
            groups[room].append((first, n))

    for size in sorted(counts, reverse=True):
        done, total = 0, counts[size]
        while done < total:
            room = tree.tightest(size)
            if room is None:
                each = capacity // size
                room, first, n = capacity, sequences, -(-(total - done) // each)
                sequences += n
            else:
                first, n = groups[room].popleft()
                if not groups[room]:
                    tree.mark(room, False)
            # The tightest sequence stays the tightest until no further piece fits.
            fits = room // size
            full = min(n, (total - done) // fits)
            for k in range(fits if full else 0):
                plan.append((size, done, full, first, capacity - room + k * size))
                done += full
            leave(room - fits * size, first, full)
            if full < n:
                part = total - done
                for k in range(part):
                    plan.append((size, done, 1, first + full, capacity - room + k * size))
                    done += 1
                leave(room - part * size, first + full, 1)
                if room < capacity or part == 0:
                    leave(room, first + full + 1, n - full - 1)
    return plan


def pack_documents(documents: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    A null text is empty and still has its end id.  Rows with the same id are
    packed each on its own.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "packing")
    token_pieces(documents, tokenizer_path, tokens, id_col, text_col).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row per length
    plan = np.array(plan_packing(counts, tokens), dtype=np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    numbered = pieces.join(ranks, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before")).drop("before", "task")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, nth, _, sequence, offset = shared.value.T
        span = int(nth.max()) + 1 if len(nth) else 1
        keys = size * span + nth
        for frame in frames:
            at = np.searchsorted(keys, frame["length"].to_numpy() * span + np.minimum(frame["nth"].to_numpy(), span - 1), side="right") - 1
            yield frame.drop(columns="nth").assign(sequence_id=sequence[at] + frame["nth"].to_numpy() - nth[at], offset=offset[at])

    columns = [F.col(id_col), "piece", "start", "length", "ids_crc32", "nth"]
    schema = numbered.select(*columns[:-1]).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.select(*columns).mapInPandas(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
