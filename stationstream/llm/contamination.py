"""Benchmark items that leaked into documents, edits included.

An item may differ from its copy in a document by a few edits.  Cut into one
piece more than that, at least one piece of it is left whole wherever it was
copied, so exact hits of all pieces, found in one pass over a text, give
every place worth a look.  There, Myers' bit-parallel algorithm computes the
edit distance of the whole item.  Items too short for an edit must occur as
they are, as whole words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.session import ship_package

#: Edits allowed for each character of an item.
EDIT_RATE = 0.05
#: Characters of scripts that put no space between words, where a word may begin and end anywhere.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Characters of benchmark text that are searched for at once.
BLOCK_CHARS = 4_000_000


def normalized(text: str) -> str:
    """Lower case, with one space for any white space."""
    return " ".join(text.lower().split())


def splits_word(text: str, at: int) -> bool:
    """Whether the place before ``text[at]`` lies within a word."""
    around = text[at - 1:at + 1] if at else ""
    return len(around) == 2 and all(unicodedata.category(c)[0] in "LMN" and not UNSPACED.match(c) for c in around)


def best_match(item: str, text: str, start: int, end: int) -> tuple[int, int]:
    """The least edit distance between the item and any part of ``text[start:end]``, and where the first such part ends."""
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best, at = distance, start
    for i in range(start, end):
        equal = where.get(text[i], 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rises, falls = down | ~(diagonal | up) & full, diagonal & up
        if rises & last:
            distance += 1
        elif falls & last:
            distance -= 1
            if distance < best:
                best, at = distance, i + 1
        rises, falls = rises << 1 & full, falls << 1 & full
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
    return best, at


class ItemSearch:
    """An index of the pieces of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.items = [(key, text, int(edit_rate * len(text))) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Each item in a normalized text once: its key, edit distance, and where it ends."""
        if not self.items:
            return
        begins: dict[int, list[int]] = {}
        exact: dict[int, int] = {}
        for last, places in self.automaton.iter(text):
            for n, offset in places:
                if self.items[n][2]:
                    begins.setdefault(n, []).append(last + 1 - offset)
                elif n not in exact and not splits_word(text, last + 1 - offset) and not splits_word(text, last + 1):
                    exact[n] = last + 1
        for n, end in exact.items():
            yield self.items[n][0], 0, end
        for n, starts in begins.items():
            key, item, edits = self.items[n]
            done = None
            for start in sorted(starts):
                if done is not None and start <= done:
                    continue
                # One look covers all copies that begin within the next few characters.
                done = start + edits
                distance, end = best_match(item, text, max(0, start - edits), min(len(text), done + len(item) + edits))
                if distance <= edits:
                    yield key, distance, end
                    break


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Normalized items of a benchmark in blocks of bounded size."""
    rows = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("item is not null and text is not null")
    chars = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    for block in range(blocks):
        items = [(r["item"], normalized(r["text"])) for r in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]
        yield [x for x in items if x[1]]


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", edit_rate: float = EDIT_RATE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``id``, ``item_id``, ``edits`` and ``end`` (in the normalized text) for every item that a row's text holds.

    An item counts if at most ``edit_rate`` of its characters would have to
    change; case and the amount of white space do not matter.  One too short for
    that counts where it stands unchanged as whole words.  Null texts hold
    nothing, and null or empty items are in none.  A benchmark is read in
    blocks, each against all documents.
    """
    spark = documents.sparkSession
    ship_package(spark)
    kept = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    schema = f"`{id_col}` {kept.schema['id'].dataType.simpleString()}, item_id long, edits int, end int"

    def leaks(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(shared.value, edit_rate)
            for batch in batches:
                found = [(i, *match) for i, text in enumerate(batch.column(1)) for match in search.matches(normalized(text.as_py()))]
                row, item, edits, end = zip(*found) if found else ((),) * 4
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(edits, pa.int32()), pa.array(end, pa.int32())],
                                                 names=[id_col, "item_id", "edits", "end"])

        return kept.mapInArrow(run, schema)

    blocks = [leaks(items) for items in item_blocks(benchmark, item_col, item_text_col, block_chars)]
    return reduce(DataFrame.unionAll, blocks) if blocks else spark.createDataFrame([], schema)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item in every document that holds it."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return find_leaks(read("documents"), read("benchmark"))
