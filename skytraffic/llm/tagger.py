"""A bidirectional LSTM over characters with a CRF on top, in NumPy.

The network reads windows of text and gives each character a tag: outside, or
first or inner character of one of the kinds of span it has been trained on.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WIDTH = 96          # characters in a window
HIDDEN = 16         # cells per direction
STEPS = 240
BATCH = 48
RATE = 0.04
CLIP = 1           # greatest length of a step's gradient

# Letters of each case and digits share a class; other ASCII characters have
# their own, and non-ASCII ones share the last.
CLASS = np.arange(129)
CLASS[ord("0"):ord("9") + 1] = ord("0")
CLASS[ord("A"):ord("Z") + 1] = ord("A")
CLASS[ord("a"):ord("z") + 1] = ord("a")
CLASSES = len(CLASS)


def classes(windows: Sequence[str]) -> np.ndarray:
    """Character classes, one row per window, padded with class 0."""
    out = np.zeros((len(windows), WIDTH), np.int64)
    for row, text in zip(out, windows):
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        row[:len(codes)] = CLASS[np.minimum(codes, 128)]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SpanTagger:
    """Weights for `kinds` of span; tag 2k + 1 starts kind k, 2k + 2 goes on."""

    def __init__(self, kinds: Sequence[str], seed: int = 0):
        self.kinds, tags, draw = list(kinds), 2 * len(kinds) + 1, np.random.default_rng(seed)
        self.weights = {
            "input": draw.normal(0, 0.3, (2, CLASSES, 4 * HIDDEN)),
            "state": draw.normal(0, 0.3, (2, HIDDEN, 4 * HIDDEN)),
            "tag": draw.normal(0, 0.3, (2 * HIDDEN, tags)),
            "bias": np.zeros(tags),
            "move": np.zeros((tags, tags)),
        }
        self.weights["input"][:, :, HIDDEN:2 * HIDDEN] += 1  # remember at first
        self.allowed = np.ones((tags, tags), bool)
        for k in range(len(self.kinds)):  # an inner tag follows its own kind only
            self.allowed[:, 2 * k + 2] = False
            self.allowed[[2 * k + 1, 2 * k + 2], 2 * k + 2] = True

    def _run(self, codes: np.ndarray, keep: bool = False):
        """Hidden states (time, 2, window, cell), the second direction reversed."""
        both = np.stack([codes.T, codes.T[::-1]], axis=1)
        hidden = cell = np.zeros((2, len(codes), HIDDEN))
        states, steps = [], []
        for now in both:
            gates = np.stack([self.weights["input"][d][now[d]] for d in (0, 1)]) + hidden @ self.weights["state"]
            take, hold, show = (_sigmoid(gates[..., i * HIDDEN:(i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[..., 3 * HIDDEN:])
            before, last = cell, hidden
            cell = hold * before + take * new
            out = np.tanh(cell)
            hidden = show * out
            states.append(hidden)
            if keep:
                steps.append((now, take, hold, show, new, before, last, out))
        return np.stack(states), steps

    def _emissions(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        return features, features @ self.weights["tag"] + self.weights["bias"]

    def _moves(self) -> np.ndarray:
        return np.where(self.allowed, self.weights["move"], -1e4)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradients."""
        states, steps = self._run(codes, keep=True)
        features, scores = self._emissions(states)
        moves, truth, size = self._moves(), tags.T, len(codes)
        forward, backward = [scores[0]], [np.zeros_like(scores[0])]
        for now in scores[1:]:
            forward.append(now + _log_sum(forward[-1][:, :, None] + moves, 1))
        for after in scores[:0:-1]:
            backward.append(_log_sum(moves + (after + backward[-1])[:, None, :], 2))
        forward, backward = np.stack(forward), np.stack(backward[::-1])
        total = _log_sum(forward[-1], 1)
        share = np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[:-1, :, :, None] + moves + (scores[1:] + backward[1:])[:, :, None, :]
                       - total[:, None, None]).sum(axis=(0, 1))
        np.add.at(pairs, (truth[:-1], truth[1:]), -1)
        picked = np.take_along_axis(scores, truth[..., None], 2)[..., 0].sum(0) + moves[truth[:-1], truth[1:]].sum(0)
        np.put_along_axis(share, truth[..., None], np.take_along_axis(share, truth[..., None], 2) - 1, 2)
        share /= size
        slope = {"move": np.where(self.allowed, pairs, 0) / size, "bias": share.sum((0, 1)),
                 "tag": np.einsum("tbf,tbk->fk", features, share),
                 "input": np.zeros_like(self.weights["input"]), "state": np.zeros_like(self.weights["state"])}
        onto = share @ self.weights["tag"].T
        onto = np.stack([onto[..., :HIDDEN], onto[::-1, :, HIDDEN:]], axis=1)
        to_hidden = to_cell = np.zeros_like(states[0])
        for (now, take, hold, show, new, before, last, out), outer in zip(steps[::-1], onto[::-1]):
            to_hidden = to_hidden + outer
            to_cell = to_cell + to_hidden * show * (1 - out ** 2)
            gates = np.concatenate([to_cell * new * take * (1 - take), to_cell * before * hold * (1 - hold),
                                    to_hidden * out * show * (1 - show), to_cell * take * (1 - new ** 2)], axis=-1)
            for d in (0, 1):
                np.add.at(slope["input"][d], now[d], gates[d])
            slope["state"] += last.transpose(0, 2, 1) @ gates
            to_hidden, to_cell = gates @ self.weights["state"].transpose(0, 2, 1), to_cell * hold
        return float((total - picked).mean()), slope

    def train(self, windows: Sequence[str], tags: np.ndarray, steps: int = STEPS, seed: int = 0) -> list[float]:
        """Fit by Adam on random batches; returns the loss of each step."""
        codes, draw, losses = classes(windows), np.random.default_rng(seed), []
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(codes), BATCH)
            loss, slope = self.gradients(codes[chosen], tags[chosen])
            losses.append(loss)
            norm = np.sqrt(sum((g ** 2).sum() for g in slope.values()))
            for k, g in slope.items():
                g = g * min(1, CLIP / norm)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                rate = RATE * (1 - 0.9 * step / steps)
                self.weights[k] -= rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return losses

    def tags(self, windows: Sequence[str]) -> np.ndarray:
        """The most likely tag sequence of every window (Viterbi)."""
        codes, moves = classes(windows), self._moves()
        scores = self._emissions(self._run(codes)[0])[1]
        best, back = scores[0], []
        for now in scores[1:]:
            routes = best[:, :, None] + moves
            back.append(routes.argmax(axis=1))
            best = now + routes.max(axis=1)
        path = [best.argmax(axis=1)]
        for step in back[::-1]:
            path.append(step[np.arange(len(codes)), path[-1]])
        return np.stack(path[::-1], axis=1)
