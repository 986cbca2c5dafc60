"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a symmetric matrix has its eigenvectors and the signs of
its eigenvalues.  That of the matrix less a shift therefore gives the
projector onto the eigenvectors above the shift; the matrix splits into one
part for each side, and each part is split again.  The polar factor comes
from the dynamically weighted Halley iteration, which takes about six steps.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without an eigenvalue of zero."""
    one, x, least = np.eye(len(a)), a / np.linalg.norm(a), EPS
    for _ in range(30):
        square = least * least
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square**2))
        up = root + np.sqrt(8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root)) / 2
        side = (up - 1) ** 2 / 4
        down = up + side - 1
        if down > 100:  # far from the end, where only orthogonal factors are accurate
            q = np.linalg.qr(np.concatenate([np.sqrt(down) * x, one]))[0]
            step = side / down * x + (up - side / down) / np.sqrt(down) * q[:len(a)] @ q[len(a):].T
        else:
            step = side / down * x + (up - side / down) * np.linalg.solve(one + down * x.T @ x, x.T).T
        step = (step + step.T) / 2
        moved, x = np.linalg.norm(step - x), step
        least = min(1.0, least * (up + side * square) / (1 + down * square))
        if moved < 1e-12 * len(a) and least > 1 - 1e-12:
            break
    return x


def upper_space(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal matrix whose first columns span the eigenvectors above a shift, and how many these are."""
    diagonal, n = np.diag(a), len(a)
    spread = np.linalg.norm(a - diagonal.mean() * np.eye(n)) / np.sqrt(n)
    # The median splits evenly.  The mean lies between the least and the greatest eigenvalue, so it always splits.
    for shift in (np.median(diagonal), diagonal.mean(), *(diagonal.mean() + spread * f / n for f in (0.1, -0.1, 0.01, -0.01))):
        sign = polar_factor(a - shift * np.eye(n))
        rank = int(round((np.trace(sign) + n) / 2))
        if 0 < rank < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-8 * n:
            above = (sign + np.eye(n)) / 2
            basis = above @ np.random.default_rng(n).normal(size=(n, rank))
            for _ in range(2):
                basis = np.linalg.qr(basis, mode="complete")[0]
                whole, basis = basis, above @ basis[:, :rank]
            return whole, rank
    raise ArithmeticError("no shift splits the spectrum")


def components(a: np.ndarray, most: int | None = None, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns; only the ``most`` greatest if given."""
    n = len(a)
    most, scale = n if most is None else min(n, most), np.linalg.norm(a) if scale is None else scale
    if n == 1 or np.linalg.norm(a - np.diag(np.diag(a))) <= 4 * EPS * np.sqrt(n) * scale:
        order = np.argsort(-np.diag(a), kind="stable")[:most]
        return np.diag(a)[order], np.eye(n)[:, order]
    basis, rank = upper_space(a)
    turned = basis.T @ a @ basis
    turned = (turned + turned.T) / 2
    values, vectors = components(turned[:rank, :rank], most, scale)
    vectors = basis[:, :rank] @ vectors
    if rank < most:
        lower, inner = components(turned[rank:, rank:], most - rank, scale)
        values, vectors = np.concatenate([values, lower]), np.concatenate([vectors, basis[:, rank:] @ inner], 1)
    return values, vectors
