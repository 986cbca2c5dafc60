"""Language identification by prediction by partial matching.

One byte context tree per language, of orders 2, 1 and 0, is learned from
labelled texts and then frozen.  A text's code length under a tree is exact:
a byte unseen in its context costs an escape to the next shorter context,
from which the bytes already ruled out are excluded.  The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.llm import words as w
from stationstream.llm.folds import fold, sample_per_class
from stationstream.session import ship_package

UNKNOWN = "und"
#: Labelled texts that a language's tree is learned from, at the most.
TEXTS_PER_LANGUAGE = 3000

#: Bytes as symbols: letters without case, one symbol each for white space, digits and other ASCII, and every other byte.
_FOLDED = np.arange(256)
_FOLDED[:0x80] = 0x21
_FOLDED[:0x21] = 0x20
_FOLDED[0x30:0x3A] = 0x30
_FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)
SYMBOLS = np.searchsorted(np.unique(_FOLDED), _FOLDED)
SPACE, SIZE = int(SYMBOLS[0x20]), int(SYMBOLS.max()) + 1


def trigrams(symbols: np.ndarray, offsets: np.ndarray, size: int, space: int) -> np.ndarray:
    """Each symbol with the two before it in its text as one number; a text begins after two spaces."""
    before = np.concatenate([[space], symbols[:-1]])
    before2 = np.concatenate([[space, space], symbols[:-2]])[: len(symbols)]
    at = offsets[:-1][np.diff(offsets) > 0]
    before[at] = space
    before2[at] = space
    at = at[np.isin(at + 1, offsets, invert=True)] + 1
    before2[at] = space
    return (before2 * size + before) * size + symbols


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of each language over one partition of (lang, text)."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), dtype=object)
        for lang in set(langs):
            texts = batch.column(1).filter(pa.array(langs == lang))
            for _, data, offsets in w.chunks(texts):
                counts = totals.setdefault(lang, np.zeros(SIZE**3, np.int64))
                counts += np.bincount(trigrams(SYMBOLS[data], offsets, SIZE, SPACE), minlength=SIZE**3)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()), "gram": seen, "n": counts[seen]})


def escaping(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities of each symbol after each context, from counts there and the probabilities one order down."""
    seen = counts > 0
    kinds, total = seen.sum(-1, keepdims=True), counts.sum(-1, keepdims=True)
    rest = np.where(seen, 0, lower)
    left = rest.sum(-1, keepdims=True)
    escape = np.where(left > 0, kinds, 0)
    weight = np.maximum(total + escape, 1)
    return np.where(total > 0, counts / weight + escape / weight * rest / np.maximum(left, 1e-300), lower)


def frozen_tree(counts: np.ndarray) -> np.ndarray:
    """Bits that each symbol costs after each pair of symbols, from counts of the same shape."""
    size = counts.shape[-1]
    order0 = escaping(counts.sum((0, 1)), np.full(size, 1 / size))
    order1 = escaping(counts.sum(0), order0)
    return -np.log2(escaping(counts, order1))


class LanguageModel:
    """Frozen trees of some languages over the symbols that their training texts hold; others share one symbol."""

    def __init__(self, languages: list[str], grams: np.ndarray, lang_of: np.ndarray, n: np.ndarray):
        used = np.unique(np.concatenate([[SPACE], grams // SIZE**2, grams // SIZE % SIZE, grams % SIZE]))
        self.size = len(used) + 1
        place = np.full(SIZE, len(used))
        place[used] = np.arange(len(used))
        self.languages, self.symbols, self.space = languages, place[SYMBOLS], int(place[SPACE])
        at = (place[grams // SIZE**2], place[grams // SIZE % SIZE], place[grams % SIZE])
        self.bits = np.empty((self.size**3, len(languages)), np.float32)
        for i in range(len(languages)):
            counts = np.zeros((self.size,) * 3, np.int64)
            own = lang_of == i
            counts[at[0][own], at[1][own], at[2][own]] = n[own]
            self.bits[:, i] = frozen_tree(counts).ravel()

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of every text under every language."""
        grams = trigrams(self.symbols[data], offsets, self.size, self.space)
        return np.stack([np.diff(np.concatenate([[0.0], np.cumsum(self.bits[grams, i], dtype=np.float64)])[offsets])
                         for i in range(len(self.languages))], 1)


def learn_languages(labelled: DataFrame, lang_col: str, text_col: str, id_col: str, most: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Trees from at most about ``most`` texts of each non-null language.

    Counts are summed by Spark; what reaches the driver is one number per
    trigram and language, however long the texts are.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where("lang is not null")
    rows = sample_per_class(rows, "lang", "id", most).select("lang", "text")
    table = (rows.mapInArrow(count_trigrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))).toArrow()
    langs = np.array(table["lang"].to_pylist(), dtype=object)
    names = sorted(set(langs))
    of = np.searchsorted(names, langs) if names else np.zeros(0, int)
    return LanguageModel(names, table["gram"].to_numpy().astype(np.int64), of, table["n"].to_numpy().astype(np.int64))


def identify_language(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (its share of the probability of all languages) for every row.

    A text that is null or has no letter, or any text when no language was
    learned, is ``und`` with score 0.  Ties go to the first language in
    alphabetical order.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # bounded by languages and byte triples
    kept = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("worded"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = pa.array([*trees.languages, UNKNOWN])
        for batch in batches:
            for rows, data, offsets in w.chunks(batch.column(1)):
                pred, score = np.full(len(offsets) - 1, len(trees.languages)), np.zeros(len(offsets) - 1)
                if trees.languages:
                    bits = trees.code_lengths(data, offsets)
                    worded = batch.column(2)[rows.start:rows.stop].to_numpy(zero_copy_only=False)
                    pred = np.where(worded, bits.argmin(1), pred)
                    score = np.where(worded, 1 / np.exp2(np.minimum(bits.min(1, keepdims=True) - bits, 0)).sum(1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows.start:rows.stop], names.take(pa.array(pred)), pa.array(score)], names=[id_col, "lang_pred", "score"])

    return kept.mapInArrow(run, f"`{id_col}` {kept.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(documents.where(fold("doc_id", 5) != 0), "lang", "text", "doc_id")
    found = identify_language(documents, model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
