"""A gated recurrent language model in numpy.

The next token's class is predicted from the state, then the token within
its class, so that no softmax is wider than a few hundred.  Training is by
backpropagation truncated to short windows; scoring carries the state from
window to window through whole documents.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

HIDDEN = 16
#: Steps of a training window, and of a scoring window.
TRAIN_STEPS, SCORE_STEPS = 32, 32
#: Fills a training window after its text's end; nothing is learned from it.
PADDING = -1
MAX_LANES = 1024
#: Training windows that one update learns from, and how far it goes.
BATCH, RATE = 128, 0.02
LIMIT = np.float32(60)


@dataclass
class Shape:
    """``heads`` tokens in classes of ``width``, and ``tails`` further tokens that are a class each; ``start`` begins a text."""

    heads: int
    width: int
    tails: int
    start: int

    @property
    def head_classes(self) -> int:
        return -(-self.heads // self.width)

    @property
    def classes(self) -> int:
        return self.head_classes + self.tails

    def class_of(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(tokens < self.heads, tokens // self.width, tokens - self.heads + self.head_classes)


def sizes(shape: Shape) -> dict[str, tuple[int, ...]]:
    padded = shape.head_classes * shape.width
    return {"inputs": (shape.heads + shape.tails, 3 * HIDDEN), "back": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN + 1, shape.classes), "tokens": (padded, HIDDEN + 1)}


def unpack(weights: np.ndarray, shape: Shape) -> dict[str, np.ndarray]:
    """Views of a flat weight vector by name."""
    out, at = {}, 0
    for name, dims in sizes(shape).items():
        n = int(np.prod(dims))
        out[name], at = weights[at:at + n].reshape(dims), at + n
    return out


def initial_weights(shape: Shape, counts: np.ndarray) -> np.ndarray:
    """Weights that predict the tokens' overall frequencies whatever the state."""
    rng = np.random.default_rng(2)
    weights = rng.normal(0, 0.1, sum(int(np.prod(d)) for d in sizes(shape).values())).astype(np.float32)
    w = unpack(weights, shape)
    w["classes"][:] *= 0.1
    w["tokens"][:] *= 0.1
    per_class = np.bincount(shape.class_of(np.arange(len(counts))), counts, minlength=shape.classes)
    w["classes"][-1] = np.log(per_class + 1) - np.log(per_class.sum() + shape.classes)
    w["tokens"][:, -1] = -30
    w["tokens"][:shape.heads, -1] = np.log(counts[:shape.heads] + 1)
    return weights


def step(w: dict[str, np.ndarray], state: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after one more token, and the gates behind it."""
    fed, back = w["inputs"][tokens], state @ w["back"]
    gates = 1 / (1 + np.exp(-(fed[:, :2 * HIDDEN] + back[:, :2 * HIDDEN])))
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    fresh = np.tanh(fed[:, 2 * HIDDEN:] + reset * back[:, 2 * HIDDEN:])
    return fresh + keep * (state - fresh), keep, reset, fresh, back[:, 2 * HIDDEN:]


def softmax(x: np.ndarray, at: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of the places ``at``, and every place's probability as its share of a row sum.  Overwrites ``x``.

    Exponents are held within ``LIMIT``, so that none overflows and no sum is zero.
    """
    np.clip(x, -LIMIT, LIMIT, out=x)
    chosen = x[at]
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], x.dtype)
    return chosen - np.log(sums), x, sums


def outputs(w: dict[str, np.ndarray], shape: Shape, states: np.ndarray, targets: np.ndarray, grads: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each target after its state; with ``grads``, also the loss gradient by state."""
    one = np.concatenate([states, np.ones((len(states), 1), np.float32)], 1)
    classes, rows = shape.class_of(targets), np.arange(len(targets))
    score, wrong, sums = softmax(one @ w["classes"], (rows, classes))
    by_state = None
    if grads is not None:
        wrong /= sums[:, None]
        wrong[rows, classes] -= 1
        grads["classes"] += one.T @ wrong
        by_state = wrong @ w["classes"].T
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(shape.head_classes + 1))
    for c in np.flatnonzero(np.diff(edges)):
        own, span = order[edges[c]:edges[c + 1]], slice(c * shape.width, (c + 1) * shape.width)
        states_of, at = one[own], (np.arange(len(own)), targets[own] - c * shape.width)
        logs, wrong, sums = softmax(states_of @ w["tokens"][span].T, at)
        score[own] += logs
        if grads is not None:
            wrong /= sums[:, None]
            wrong[at] -= 1
            grads["tokens"][span] += wrong.T @ states_of
            by_state[own] += wrong @ w["tokens"][span]
    return score, None if by_state is None else by_state[:, :HIDDEN]


def gradient(w: dict[str, np.ndarray], shape: Shape, windows: np.ndarray, grads: dict[str, np.ndarray]) -> None:
    """Adds the loss gradient over windows (one a row, first token read only) to ``grads``, backwards through all their steps; padding adds nothing."""
    state, tape, states = np.zeros((len(windows), HIDDEN), np.float32), [], []
    steps = windows.shape[1] - 1
    for t in range(steps):
        before = state
        state, *gates = step(w, state, windows[:, t])
        tape.append((before, *gates))
        states.append(state)
    targets = windows[:, 1:].T.ravel()
    real = np.flatnonzero(targets != PADDING)
    by_state, later = np.zeros((len(targets), HIDDEN), np.float32), np.zeros_like(state)
    by_state[real] = outputs(w, shape, np.concatenate(states)[real], targets[real], grads)[1]
    by_state, by_input = by_state.reshape(steps, len(windows), HIDDEN), np.empty((steps, len(windows), 3 * HIDDEN), np.float32)
    for t in reversed(range(steps)):
        before, keep, reset, fresh, back = tape[t]
        later = later + by_state[t]
        off, by = later * (1 - keep), by_input[t]
        by[:, 2 * HIDDEN:] = to_fresh = off * (1 - fresh * fresh)
        by[:, :HIDDEN] = off * (before - fresh) * keep
        by[:, HIDDEN:2 * HIDDEN] = to_fresh * back * reset * (1 - reset)
        to_back = by.copy()
        to_back[:, 2 * HIDDEN:] *= reset
        grads["back"] += before.T @ to_back
        later = later * keep + to_back @ w["back"].T
    read = windows[:, :-1].T.ravel()
    order = np.argsort(read, kind="stable")
    begins = np.flatnonzero(np.diff(read[order], prepend=PADDING - 1))
    grads["inputs"][read[order[begins]]] += np.add.reduceat(by_input.reshape(len(read), -1)[order], begins)


def train(weights: np.ndarray, shape: Shape, windows: np.ndarray, batch: int = BATCH, rate: float = RATE) -> np.ndarray:
    """Weights after Adam has seen every window once, in random order."""
    weights, order = weights.copy(), np.random.default_rng(len(windows)).permutation(len(windows))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for done, at in enumerate(range(0, len(order), batch), 1):
        own, flat = windows[order[at:at + batch]], np.zeros_like(weights)
        gradient(unpack(weights, shape), shape, own, unpack(flat, shape))
        flat /= np.count_nonzero(own[:, 1:] != PADDING)
        mean += 0.1 * (flat - mean)
        square += 0.01 * (flat * flat - square)
        weights -= rate * (mean / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.99**done)) + 1e-6)
    return weights


def score_texts(weights: np.ndarray, shape: Shape, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log probability of each text; text i is ``tokens[first[i]:first[i + 1]]``, and none is empty.

    Texts are read side by side in lanes, one after another in each.
    """
    w, counts = unpack(weights, shape), np.diff(first)
    n_lanes = int(max(1, min(MAX_LANES, len(tokens) // max(512, counts.max(initial=1)))))
    lanes, ends = [[] for _ in range(n_lanes)], [(0, i) for i in range(n_lanes)]
    for text in np.argsort(-counts, kind="stable").tolist():
        used, lane = heapq.heappop(ends)
        lanes[lane].append(text)
        heapq.heappush(ends, (used + int(counts[text]), lane))
    lanes.sort(key=lambda texts: -counts[texts].sum())
    lengths = np.array([counts[texts].sum() for texts in lanes])
    order = np.array([text for texts in lanes for text in texts])
    # Token positions lane by lane, and what each token follows: the start token at a text's begin.
    begins = np.concatenate([[0], np.cumsum(counts[order])])[:-1]
    position = np.arange(len(tokens)) + np.repeat(first[:-1][order] - begins, counts[order])
    targets = tokens[position]
    read = np.concatenate([[shape.start], targets[:-1]])
    read[begins] = shape.start
    opens = np.zeros(len(tokens), bool)
    opens[begins] = True
    lane_at = np.concatenate([[0], np.cumsum(lengths)])[:-1]

    scores, state = np.zeros(len(tokens)), np.zeros((n_lanes, HIDDEN), np.float32)
    for begin in range(0, int(lengths.max()), SCORE_STEPS):
        states, places = [], []
        for t in range(begin, min(begin + SCORE_STEPS, int(lengths.max()))):
            active = int(np.searchsorted(-lengths, -t))
            at = lane_at[:active] + t
            before = np.where(opens[at][:, None], np.float32(0), state[:active])
            state = step(w, before, read[at])[0]
            states.append(state)
            places.append(at)
        places = np.concatenate(places)
        scores[places] = outputs(w, shape, np.concatenate(states), targets[places])[0]
    out = np.zeros(len(first) - 1)
    out[order] = np.add.reduceat(scores, begins)
    return out
