"""Quality rules on repetition inside one document.

Pages that repeat themselves (menus, spam, broken scrapes) teach a language
model to loop.  Rolling hashes of several n-gram lengths find the repeated
word windows of a whole text, and the characters inside them, each counted
once, are compared with a limit per length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stationstream.llm import words as w
from stationstream.session import ship_package

#: Window length in words: the largest share of a text's word characters that repeated windows may cover.
#: Wide enough for a short article that closes with its opening line.
GRAM_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: The largest share of word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 20
#: Words of the window behind ``n_repeat_words``, and the largest percentage of words in repeated ones.
BASE_WINDOW, BASE_PERCENT = 8, 30
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, gram_share double, line_share double")


def repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more in their text, and which of these are not the first there."""
    keys = w.mix(hashes + w.mix(text.astype(w.U64) + w.U64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | later, later


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of each text of a buffer."""
    found = w.find_words(data, offsets)
    first, text, hashes = found.first, found.text, found.hashes()
    total = len(found.starts)
    points = w.prefix_sums((data & 0xC0) != 0x80)
    chars = points[found.ends] - points[found.starts]

    def per_text(values: np.ndarray, edges: np.ndarray = first) -> np.ndarray:
        return np.diff(w.prefix_sums(values)[edges])

    word_chars = per_text(chars)
    filled = np.maximum(word_chars, 1)
    gram_share, failed, n_repeat = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, bool), None
    for n, limit in GRAM_LIMITS.items():
        keys = w.grams(hashes, n)
        inside = np.flatnonzero(w.gram_starts(first, n, len(keys)))
        every, later = repeated(keys[inside], text[inside])
        if n == BASE_WINDOW:
            n_repeat = per_text(w.covered(inside[every], n, total))
        share = per_text(chars * w.covered(inside[later], n, total)) / filled
        gram_share, failed = np.maximum(gram_share, share), failed | (share > limit)

    breaks = np.zeros(256, bool)
    breaks[0x0A] = True
    lines = w.find_words(data, offsets, breaks)
    worded = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    starts, ends, line_text = lines.starts[worded], lines.ends[worded], lines.text[worded]
    _, later = repeated(w.hash_spans(data, starts, ends, lines.sums), line_text)
    letters = w.prefix_sums(chars)
    line_chars = letters[np.searchsorted(found.starts, ends)] - letters[np.searchsorted(found.starts, starts)]
    line_edges = np.searchsorted(starts, offsets)
    line_share = per_text(line_chars * later, line_edges) / filled

    n_words = found.counts
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > BASE_PERCENT * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": per_text(SYMBOLS[data], offsets),
            "n_dup_lines": per_text(later, line_edges), "n_repeat_words": n_repeat, "base_failed": base_failed,
            "kept": ~(base_failed | failed | (line_share > LINE_LIMIT)), "gram_share": gram_share, "line_share": line_share}


def repetition_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repetition measures and a verdict for every row, ids as they come.

    A null or empty text has no words and fails.  Repeated ids give a row
    each; other columns are neither read nor returned.
    """
    ship_package(documents.sparkSession)
    kept = documents.select(documents[id_col].alias("id"), documents[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in w.chunks(batch.column(1)):
                columns = {id_col: batch.column(0)[rows.start:rows.stop]} | measure(data, offsets)
                yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})

    return kept.mapInArrow(run, f"`{id_col}` {kept.schema['id'].dataType.simpleString()}, {SCHEMA}")


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether its quality allows keeping it."""
    return repetition_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
