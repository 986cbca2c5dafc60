"""Fingerprints and their groups against a plain version that compares all pairs."""

import random

import numpy as np
import pytest
import xxhash

from stationstream.llm import bit_planes, fingerprints

SCHEMA = "doc_id long, text string, id string, fingerprint int, component_id string, n int"


def reachable(values, near):
    """The least position that each value reaches over pairs for which ``near`` holds."""
    least = list(range(len(values)))
    for _ in values:
        least = [min(least[j] for j in range(len(values)) if near(values[i], values[j])) for i in range(len(values))]
    return least


def plain_fingerprint(text, size):
    own = (text or "").encode().lower().split()
    shingles = [b" ".join(own[i:i + size]) for i in range(len(own) - size + 1)] or [b" ".join(own)] * bool(own)
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=300) for _ in range(12)]
    texts = [" ".join(own) for own in base]
    for own in base[:8]:
        for _ in range(4):
            own = list(own)
            own[rng.randrange(300)] = "new"
            texts.append(" ".join(own))
    texts += [None, "", " \t\n", "one", "ONE", "two words", "two\n\nwords", "three little words", "é É", texts[0].upper(), texts[0], texts[0]]
    return [(i, text) for i, text in zip(rng.sample(range(1, 1000), len(texts)), texts)]


@pytest.mark.parametrize("piece, counted", [(fingerprints.PIECE_BYTES, fingerprints.COUNTED), (40, 7)])
def test_fingerprints_match_bit_by_bit_counts(rows, monkeypatch, piece, counted):
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", piece)
    monkeypatch.setattr(fingerprints, "COUNTED", counted)
    texts = [text for _, text in rows]
    for size in (1, 3, 5):
        got = fingerprints.fingerprints([(text or "").encode() for text in texts], size)
        assert got.tolist() == [plain_fingerprint(text, size) for text in texts]


def test_groups_match_all_pairs(spark, rows):
    got = {r.doc_id: r for r in fingerprints.similar_fingerprints(spark.createDataFrame([(*row, "x", 1, "y", 2) for row in rows], SCHEMA).repartition(3), shingle=3).collect()}
    ordered = sorted(rows)
    values = [plain_fingerprint(text, 3) for _, text in ordered]
    least = reachable(values, lambda a, b: (a ^ b).bit_count() <= 2)
    assert [(got[i].fingerprint, got[i].component_id) for i, _ in ordered] == [(f"{v:016x}", ordered[at][0]) for v, at in zip(values, least)]


def test_rows_without_or_with_the_same_id(spark):
    texts = [(None, "a b c"), (7, "a b c"), (7, "d e f"), (None, "x y z"), (3, "d e f")]
    got = fingerprints.similar_fingerprints(spark.createDataFrame([(*row, "x", 1, "y", 2) for row in texts], SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("3", "3"), ("7", "3"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert fingerprints.similar_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
@pytest.mark.parametrize("large", [bit_planes.LARGE, 16])
def test_no_near_pair_is_missed(monkeypatch, radius, large):
    monkeypatch.setattr(bit_planes, "LARGE", large)
    rng = np.random.default_rng(radius)
    flips = lambda: np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)
    middle = np.repeat(rng.integers(0, 1 << 63, 6, dtype=np.uint64), 10)
    values = np.unique(np.concatenate([middle, middle ^ flips(), middle ^ flips() ^ flips(), rng.integers(0, 1 << 63, 60, dtype=np.uint64)]))
    apart = np.bitwise_count(values[:, None] ^ values)
    a, b = bit_planes.near_pairs(values, np.array([0, len(values)]), radius)
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(zip(*(x.tolist() for x in np.nonzero(np.triu(apart <= radius, 1)))))
    left, right = [], []
    for mask in bit_planes.masks(radius):
        keys = values & np.uint64(mask)
        order = np.argsort(keys, kind="stable")
        links = bit_planes.links_within_groups(values[order], keys[order], radius)
        left.append(links[0])
        right.append(links[1])
    got = bit_planes.least_linked(len(values), *(np.searchsorted(values, np.concatenate(side)) for side in (left, right)))
    assert got.tolist() == reachable(range(len(values)), lambda i, j: apart[i, j] <= radius)
