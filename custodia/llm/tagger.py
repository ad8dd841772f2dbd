"""A character tagger: a bidirectional LSTM whose labels are scored by a conditional random field.

Both directions run side by side as one batch of matrix products. Sequences have one
fixed length, padded with character 0, whose label is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 16


@dataclass
class Tagger:
    """``read`` (2, characters, 4h) and ``keep`` (2, h, 4h) drive the two LSTMs, ``label`` (2h + 1, k) and ``move`` (k, k) score labels."""

    read: np.ndarray
    keep: np.ndarray
    label: np.ndarray
    move: np.ndarray

    @classmethod
    def untrained(cls, characters: int, labels: int, rng: np.random.Generator) -> Tagger:
        def draw(*shape, scale):
            return rng.normal(0, scale, shape).astype(np.float32)

        new = cls(draw(2, characters, 4 * HIDDEN, scale=0.3), draw(2, HIDDEN, 4 * HIDDEN, scale=0.25),
                  draw(2 * HIDDEN + 1, labels, scale=0.2), np.zeros((labels, labels), np.float32))
        new.read[:, :, HIDDEN:2 * HIDDEN] += 1  # remember until taught to forget
        return new

    def weights(self) -> list[np.ndarray]:
        return [self.read, self.keep, self.label, self.move]


def _squash(gates: np.ndarray) -> None:
    """The three sigmoid gates and the tanh candidate, in place."""
    h = HIDDEN
    gates[..., :3 * h] *= 0.5
    np.tanh(gates, out=gates)
    gates[..., :3 * h] += 1
    gates[..., :3 * h] *= 0.5


def _states(model: Tagger, text: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Both LSTMs' states (length, sequences, 2h + 1); the last one is a constant for the bias."""
    n, length = text.shape
    h = HIDDEN
    out = np.ones((length, n, 2 * h + 1), np.float32)
    state = cell = np.zeros((2, n, h), np.float32)
    for t in range(length):
        gates = state @ model.keep
        gates[0] += model.read[0, text[:, t]]
        gates[1] += model.read[1, text[:, length - 1 - t]]
        _squash(gates)
        before, cell_before = state, cell
        cell = gates[..., h:2 * h] * cell + gates[..., :h] * gates[..., 3 * h:]
        bent = np.tanh(cell)
        state = gates[..., 2 * h:3 * h] * bent
        out[t, :, :h], out[length - 1 - t, :, h:2 * h] = state
        if trace is not None:
            trace.append((gates, before, cell_before, bent))
    return out


def _spread(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Logarithm of exp(``scores``) times ``moves``."""
    top = scores.max(axis=-1, keepdims=True)
    return np.log(np.exp(scores - top) @ moves) + top


def _gradients(model: Tagger, text: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean negative log-likelihood of the labels, and its gradient for each weight."""
    n, length = text.shape
    h, k = HIDDEN, model.move.shape[0]
    trace: list = []
    states = _states(model, text, trace)
    scores = states @ model.label
    moves = np.exp(model.move)
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, length):
        ahead[t] = scores[t] + _spread(ahead[t - 1], moves)
    for t in range(length - 2, -1, -1):
        back[t] = _spread(scores[t + 1] + back[t + 1], moves.T)
    total = _spread(ahead[-1], np.ones((k, 1), np.float32))[:, 0]
    truth = np.eye(k, dtype=np.float32)[labels.T]

    def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

    d_scores = (np.exp(ahead + back - total[:, None]) - truth) / n
    after = scores[1:] + back[1:]
    top = after.max(axis=2, keepdims=True)
    pairs = moves * product(np.exp(ahead[:-1] + top - total[:, None]), np.exp(after - top))
    d_move = (pairs - product(truth[:-1], truth[1:])) / n
    loss = float(total.mean() - (scores * truth).sum() / n - model.move[labels[:, :-1], labels[:, 1:]].sum() / n)

    d_label = product(states, d_scores)
    d_states = d_scores @ model.label[:-1].T
    d_keep, d_all = np.zeros_like(model.keep), np.empty((2, length, n, 4 * h), np.float32)
    d_state = d_cell = np.zeros((2, n, h), np.float32)
    for t in range(length - 1, -1, -1):
        gates, before, cell_before, bent = trace[t]
        take, hold, show, new = np.split(gates, 4, axis=2)
        d_state = d_state + np.stack([d_states[t, :, :h], d_states[length - 1 - t, :, h:]])
        d_cell = d_cell + d_state * show * (1 - bent * bent)
        d_gates = np.concatenate([d_cell * new * take * (1 - take), d_cell * cell_before * hold * (1 - hold),
                                  d_state * bent * show * (1 - show), d_cell * take * (1 - new * new)], axis=2)
        d_keep += before.transpose(0, 2, 1) @ d_gates
        d_all[0, t], d_all[1, length - 1 - t] = d_gates
        d_state, d_cell = d_gates @ model.keep.transpose(0, 2, 1), d_cell * hold
    read = np.eye(model.read.shape[1], dtype=np.float32)[text.T]
    return loss, [np.stack([product(read, way) for way in d_all]), d_keep, d_label, d_move]


def train(text: np.ndarray, labels: np.ndarray, characters: int, kinds: int, steps: int = 250, batch: int = 64, rate: float = 0.03, seed: int = 0) -> Tagger:
    """A tagger fitted to labelled sequences by Adam, with a rate that falls to a tenth."""
    rng = np.random.default_rng(seed)
    model = Tagger.untrained(characters, kinds, rng)
    first, second = [np.zeros_like(w) for w in model.weights()], [np.zeros_like(w) for w in model.weights()]
    order = np.concatenate([rng.permutation(len(text)) for _ in range(-(-steps * batch // len(text)))])
    for done in range(1, steps + 1):
        rows = order[(done - 1) * batch:done * batch]
        _, gradients = _gradients(model, text[rows], labels[rows])
        size = np.sqrt(sum(float((g * g).sum()) for g in gradients))
        pace = rate * (1 - 0.9 * done / steps)
        for w, g, a, b in zip(model.weights(), gradients, first, second):
            g = g * min(1.0, 5 / (size + 1e-9))
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= pace * (a / (1 - 0.9 ** done)) / (np.sqrt(b / (1 - 0.99 ** done)) + 1e-6)
    return model


def best_labels(model: Tagger, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most likely label sequence of each row, and by how much each label beats label 0 in its place."""
    scores = _states(model, text) @ model.label
    length, n, _ = scores.shape
    came = np.empty(scores.shape, np.int8)
    best = scores[0]
    for t in range(1, length):
        paths = best[:, :, None] + model.move
        came[t] = paths.argmax(axis=1)
        best = paths.max(axis=1) + scores[t]
    labels = np.empty((n, length), np.int8)
    labels[:, -1] = best.argmax(axis=1)
    rows = np.arange(n)
    for t in range(length - 1, 0, -1):
        labels[:, t - 1] = came[t, rows, labels[:, t]]
    margin = np.take_along_axis(scores, labels.T[:, :, None].astype(np.int64), 2)[:, :, 0] - scores[:, :, 0]
    return labels, margin.T
