"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two places between its units (runs of ASCII letters, and
every other character by itself).  Where units end is worked out for eight
bytes at once, as the top bits of 64-bit words; counting these bits finds the
word that holds the n-th end, and adding them up within the word finds the
byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.llm import words as w
from stationstream.session import ship_package

U64 = np.uint64
#: One in every byte of a word, and every byte's top bit.
ONES, TOPS = U64(0x0101010101010101), U64(0x8080808080808080)
#: Marks before the parts of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentages of texts that are rearranged, and of these with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20


def as_words(data: np.ndarray) -> np.ndarray:
    """Bytes as little-endian words, filled up with zeros, and at least one zero byte at the end."""
    padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
    padded[:len(data)] = data
    return padded.view("<u8")


def letters(words: np.ndarray) -> np.ndarray:
    """Top bits of the bytes that are ASCII letters."""
    low = (words | ONES * U64(0x20)) & ~TOPS
    return (low + ONES * U64(0x80 - ord("a"))) & ~(low + ONES * U64(0x7F - ord("z"))) & ~words & TOPS


def continuations(words: np.ndarray) -> np.ndarray:
    """Top bits of the bytes that go on with a character."""
    return words & ~(words << U64(1)) & TOPS


def next_byte(marks: np.ndarray) -> np.ndarray:
    """Every byte with the mark of the byte after it."""
    out = marks >> U64(8)
    out[:-1] |= marks[1:] << U64(56)
    return out


def unit_ends(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Top bits of the bytes at which a unit ends; ``last`` are the last bytes of texts, where one always does."""
    words = as_words(data)
    letter = letters(words)
    # A letter ends its unit unless a letter follows, and any other byte unless its own character goes on.
    ends = TOPS & ~(letter & next_byte(letter)) & ~(~letter & next_byte(continuations(words)))
    np.bitwise_or.at(ends, last // 8, U64(0x80) << (U64(8) * (last % 8).astype(U64)))
    return ends


class Marks:
    """Marked bytes of a buffer, to count those before a byte and to find the n-th."""

    def __init__(self, marks: np.ndarray):
        self.marks, self.before = marks, np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes come before byte ``at``."""
        below = (U64(1) << (U64(8) * (at % 8).astype(U64))) - U64(1)
        return self.before[at // 8] + np.bitwise_count(self.marks[at // 8] & below)

    def select(self, n: np.ndarray) -> np.ndarray:
        """The byte with the n-th mark, counted from one."""
        word = np.searchsorted(self.before, n) - 1
        left = (n - self.before[word]).astype(U64)
        # Every byte of ``upto`` is the number of marks up to it; those with fewer than wanted come before the byte.
        upto = (self.marks[word] >> U64(7)) * ONES
        fewer = ((left * ONES | TOPS) - upto - ONES) & TOPS
        return 8 * word + np.bitwise_count(fewer).astype(np.int64)


def rearrange(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> dict[str, list]:
    """Output, form, number of units and lengths of prefix and middle for texts that lie one after another.

    ``draws`` holds four whole numbers for each text: two for the cuts, one
    for whether it is rearranged, and one for the order.
    """
    first, after = offsets[:-1], offsets[1:]
    ends = Marks(unit_ends(data, after[after > first] - 1))
    starts = Marks(TOPS & ~continuations(as_words(data)))
    before = ends.rank(first)
    n = ends.rank(after) - before
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    at = np.where(cuts > 0, ends.select(np.maximum(before[:, None] + cuts, 1)) + 1, first[:, None])
    characters = starts.rank(np.concatenate([first[:, None], at], 1))
    lengths = np.diff(characters, axis=1)
    out: dict[str, list] = {"output": [], "form": [], "n": n.tolist(), "prefix_chars": [], "middle_chars": []}
    whole, marks = data.tobytes(), [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = marks
    for i, (begin, (a, b), end) in enumerate(zip(first.tolist(), at.tolist(), after.tolist())):
        text = whole[begin:end]
        if not text or draws[i, 2] % 100 >= REARRANGED or any(mark in text for mark in marks):
            form, output, chars = "plain", text, (None, None)
        else:
            prefix, middle, suffix, chars = whole[begin:a], whole[a:b], whole[b:end], lengths[i].tolist()
            form = "spm" if draws[i, 3] % 100 < SUFFIX_FIRST else "psm"
            output = b"".join((s, suffix, p, prefix, m, middle) if form == "spm" else (p, prefix, s, suffix, m, middle))
        for name, value in zip(("output", "form", "prefix_chars", "middle_chars"), (output, form, *chars)):
            out[name].append(value)
    return out


def fill_in_middle(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = "1") -> DataFrame:
    """Every row's id, ``output``, ``form`` (plain, psm or spm), ``n`` (units) and characters of its prefix and middle.

    The cuts and the form follow from the seed and the id, so that every run
    gives the same.  A null text is empty.  Empty texts and those that hold
    one of the marks stay as they are.  Rows with the same id are cut by the
    same draws, those without an id like one with an empty id.
    """
    ship_package(documents.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    kept = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.unhex(F.substring(digest, 1, 32)).alias("draws"))
    schema = f"id {kept.schema['id'].dataType.simpleString()}, output string, form string, n long, prefix_chars long, middle_chars long"
    texts = pa.schema([("output", pa.string()), ("form", pa.string()), ("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in w.chunks(batch.column(1)):
                draws = np.frombuffer(b"".join(batch.column(2)[rows.start:rows.stop].to_pylist()), ">u4").reshape(-1, 4).astype(np.int64)
                found = rearrange(data, offsets, draws)
                columns = [pa.array(found.pop("output"), pa.binary()).view(pa.string()), *(pa.array(found[name], texts.field(name).type) for name in texts.names[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows.start:rows.stop], *columns], names=["id", *texts.names])

    return kept.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that a rearranged one was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    upto, beyond = (lambda text, mark: F.substring_index(text, mark, 1)), (lambda text, mark: F.substring_index(text, mark, -1))
    outer, middle = upto(output, MIDDLE), beyond(output, MIDDLE)
    psm = F.concat(beyond(upto(outer, SUFFIX), PREFIX), middle, beyond(outer, SUFFIX))
    spm = F.concat(beyond(outer, PREFIX), middle, beyond(upto(outer, PREFIX), SUFFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form and parts, and digests of its rearranged text and of the text rebuilt from that."""
    found = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(restored("output", "form")).alias("restored_sha256"))
