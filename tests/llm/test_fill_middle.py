"""Fill-in-middle texts against a plain version that cuts with a regular expression."""

import hashlib
import random
import re

import numpy as np
import pytest

from stationstream.llm import fill_middle

SCHEMA = "doc_id long, text string, output string, form string, n int, draws string"
TEXTS = [None, "", " ", "a", "ab", "ab1", "Zz[@`{", "\n\r\n", "été à Zürich", "東京abc", "🙂🙂x🙂", "\x00a\x00", "half <P> mark", "<S>", "x<M", "<", "P>", "abcdefgh", "abcdefghi",
         "a" * 70_000 + "é" * 70_000, "word " * 60_000]


def plain(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    mixed = ["".join(rng.choice("abYZ 1,<>é東🙂\n") for _ in range(rng.randrange(40))) for _ in range(300)]
    return list(enumerate(TEXTS + mixed)) + [(None, "no id"), (5, "an id again"), (5, "an id again")]


def test_texts_are_cut_and_put_back_together(spark, rows):
    frame = spark.createDataFrame([(i, text, "x", "y", 1, "z") for i, text in rows], SCHEMA).repartition(3)
    found = fill_middle.fill_in_middle(frame).withColumn("text", fill_middle.restored("output", "form")).collect()
    key = lambda row: tuple("" if value is None else str(value) for value in row)
    got = [(r.doc_id, r.text, r.n, r.form, r.output, r.prefix_chars, r.middle_chars) for r in found]
    assert sorted(got, key=key) == sorted(((i, text or "", *plain(i, text)) for i, text in rows), key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_marked_bytes_are_found_by_number():
    marked = np.random.default_rng(1).random(1000) < 0.3
    places = np.flatnonzero(marked)
    marks = fill_middle.Marks(fill_middle.as_words(marked.astype(np.uint8) << 7))
    assert marks.select(np.arange(1, len(places) + 1)).tolist() == places.tolist()
    assert marks.rank(np.arange(1001)).tolist() == [0, *np.cumsum(marked).tolist()]
