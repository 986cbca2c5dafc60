"""Pairs of 64-bit fingerprints that differ in few bits, compared bit by bit for many pairs at once.

Fingerprints lie in lanes: plane b holds bit b of 64 fingerprints in each
word.  One fingerprint is compared with 64 others by one exclusive-or for
each plane, and their 64 distances are counted in a few words, one for each
binary digit, with the carry passed on from digit to digit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

U64 = np.uint64
NONE, ALL = U64(0), ~U64(0)
#: Comparisons (of one fingerprint with one word of lanes) that are held at once, and planes between two looks at which are still open.
SLICE, LOOK = 1 << 17, 8
#: Larger groups are split by further bits first.
LARGE = 2048
_BELOW = np.array([(1 << n) - 1 for n in range(65)], U64)


def masks(radius: int, bits: np.ndarray | None = None, parts: int | None = None) -> list[int]:
    """Sets of bits such that any two fingerprints within the radius agree in one of them: all but ``radius`` of some parts."""
    bits = np.arange(64) if bits is None else bits
    split = np.array_split(bits, parts or 2 * radius + 2)
    return [sum(1 << int(b) for part in kept for b in part) for kept in combinations(split, len(split) - radius)]


def planes(values: np.ndarray) -> np.ndarray:
    """Bit b of all values as row b, 64 values a word."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-len(values) // 64) * 64), np.uint8)
    padded[:, :len(values)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _compare(values: np.ndarray, lanes: np.ndarray, row: np.ndarray, word: np.ndarray, open_: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within the radius of each row and the open lanes of its word."""
    # The counters start so high that the one distance too far carries out of the last digit.
    digits = int(radius).bit_length()
    start = (1 << digits) - 1 - radius
    counters = [np.full(len(row), ALL if start >> d & 1 else NONE) for d in range(digits)]
    for b in range(64):
        carry = lanes[b][word] ^ (NONE - (values[row] >> U64(b) & U64(1)))
        for digit in counters:
            carry, digit[:] = digit & carry, digit ^ carry
        open_ = open_ & ~carry
        if b % LOOK == LOOK - 1:
            left = np.flatnonzero(open_)
            if len(left) < len(row):
                row, word, open_, counters = row[left], word[left], open_[left], [digit[left] for digit in counters]
    hits = np.unpackbits(open_.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(hits)
    return row[at], 64 * word[at] + lane


def near_pairs(values: np.ndarray, first: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of values within the radius in the same group; group g is ``values[first[g]:first[g + 1]]``."""
    lanes, end = planes(values), np.repeat(first[1:], np.diff(first))
    row = np.arange(len(values))
    counts = np.where(end > row + 1, (end - 1) // 64 - (row + 1) // 64 + 1, 0)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    ends, at = np.cumsum(counts), 0
    while at < len(row):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, side="right")))
        n = counts[at:to]
        own = np.repeat(row[at:to], n)
        word = (own + 1) // 64 + np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
        open_ = _BELOW[np.minimum(end[own] - 64 * word, 64)] & ~_BELOW[np.maximum(own + 1 - 64 * word, 0)]
        found.append(_compare(values, lanes, own, word, open_, radius))
        at = to
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (row, row)


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the least one that it reaches over the links."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        after = least.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        np.minimum.at(after, least[a], low)
        np.minimum.at(after, least[b], low)
        after = after[after]
        if np.array_equal(after, least):
            return least
        least = after


def links_within_groups(values: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values within the radius of one another in the same group, one for each value that is joined to an earlier one.

    Groups are numbers in rising order.  A large group is split by further
    bits, so that work grows with its size and not with its square.
    """
    first = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]]) if len(groups) else np.zeros(1, np.int64)
    sizes = np.diff(first)
    small = np.repeat((sizes > 1) & (sizes <= LARGE), sizes)
    own = values[small]
    a, b = near_pairs(own, np.concatenate([[0], np.cumsum(sizes[(sizes > 1) & (sizes <= LARGE)])]), radius)
    root = least_linked(len(own), a, b)
    joined = np.flatnonzero(root != np.arange(len(own)))
    left, right = [own[joined]], [own[root[joined]]]
    for g in np.flatnonzero(sizes > LARGE):
        members = np.unique(values[first[g]:first[g + 1]])
        differing = int(np.bitwise_or.reduce(members ^ members[0])) if len(members) > 1 else 0
        bits = np.array([b for b in range(64) if differing >> b & 1])
        for mask in masks(radius, bits) if len(members) > 1 else ():
            keys = members & U64(mask)
            order = np.argsort(keys, kind="stable")
            more = links_within_groups(members[order], keys[order], radius)
            left.append(more[0])
            right.append(more[1])
    return np.concatenate(left), np.concatenate(right)
