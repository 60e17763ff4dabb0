"""A character tagger: bidirectional LSTM with a conditional random field over its tags.

Everything is numpy: training by gradient descent on the likelihood of whole tag sequences, and
decoding of many windows at once.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 129  # ASCII, and one for all other characters


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags fixed-length windows of characters (code points) with numbers below `tags`."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        shape = {"inputs": (2, SYMBOLS, 4 * hidden), "recurrent": (2, hidden, 4 * hidden),
                 "out": (2, hidden, tags), "bias": (tags,), "moves": (tags, tags)}
        self.weights = {name: rng.normal(0, 0.2, size).astype(np.float32) for name, size in shape.items()}
        self.weights["inputs"][:, :, hidden:2 * hidden] += 1  # remember at first
        self.hidden = hidden

    def _run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores (window, place, tag) before transitions; `keep` gets what training needs."""
        w, n = self.weights, self.hidden
        symbols = np.minimum(codes, SYMBOLS - 1)
        both = np.stack([symbols, symbols[:, ::-1]])
        h = np.zeros((2, len(codes), n), np.float32)
        c, states = h, []
        side = np.arange(2)[:, None]
        for t in range(codes.shape[1]):
            z = w["inputs"][side, both[:, :, t]] + h @ w["recurrent"]
            gates = _sigmoid(z[..., :3 * n])
            i, f, o, g = gates[..., :n], gates[..., n:2 * n], gates[..., 2 * n:], np.tanh(z[..., 3 * n:])
            before, last = c, h
            c = f * c + i * g
            level = np.tanh(c)
            h = o * level
            states.append(h)
            if keep is not None:
                keep.append((both[:, :, t], last, before, i, f, o, g, level))
        hidden = np.stack(states, 2)
        if keep is not None:
            keep.append(hidden)
        scores = hidden @ w["out"][:, None]
        return scores[0] + scores[1][:, ::-1] + w["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window."""
        scores, moves = self._run(codes), self.weights["moves"]
        best, back = scores[:, 0], []
        for t in range(1, codes.shape[1]):
            options = best[:, :, None] + moves
            back.append(options.argmax(1))
            best = options.max(1) + scores[:, t]
        tags = np.empty(codes.shape, np.int8)
        tags[:, -1] = last = best.argmax(1)
        for t in range(codes.shape[1] - 2, -1, -1):
            tags[:, t] = last = back[t][np.arange(len(codes)), last]
        return tags

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of `tags`."""
        w, n, (size, length) = self.weights, self.hidden, codes.shape
        keep: list = []
        scores, moves = self._run(codes, keep), w["moves"]
        hidden = keep.pop()
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t])
            behind.append(_log_sum(moves + (scores[:, length - t] + behind[-1])[:, None], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)[:, None]
        error = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None])
        out = {name: np.zeros_like(x) for name, x in w.items()}
        for t in range(1, length):
            joint = ahead[t - 1][:, :, None] + moves + (scores[:, t] + behind[t])[:, None]
            out["moves"] += np.exp(joint - total[:, :, None]).sum(0)
        np.subtract.at(out["moves"], (tags[:, :-1], tags[:, 1:]), 1)
        np.subtract.at(error, (np.arange(size)[:, None], np.arange(length)[None], tags), 1)
        out["bias"] = error.sum((0, 1))
        sides = np.stack([error, error[:, ::-1]])
        out["out"] = np.einsum("sbth,sbtk->shk", hidden, sides)
        from_out = sides @ w["out"].transpose(0, 2, 1)[:, None]
        dh, dc = np.zeros((2, size, n), np.float32), np.zeros((2, size, n), np.float32)
        side = np.arange(2)[:, None]
        for t in range(length - 1, -1, -1):
            symbols, last, before, i, f, o, g, level = keep[t]
            dh = dh + from_out[:, :, t]
            dc = dc + dh * o * (1 - level * level)
            dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                 dh * level * o * (1 - o), dc * i * (1 - g * g)], 2)
            np.add.at(out["inputs"], (side, symbols), dz)
            out["recurrent"] += last.transpose(0, 2, 1) @ dz
            dh, dc = dz @ w["recurrent"].transpose(0, 2, 1), dc * f
        return {name: x / size for name, x in out.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 32,
            rate: float = 0.01, seed: int = 1) -> None:
        """Adam over random batches of labelled windows."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(x) for name, x in self.weights.items()}
        square = {name: np.zeros_like(x) for name, x in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(codes), batch)
            for name, slope in self.gradients(codes[chosen], tags[chosen].astype(int)).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * (mean[name] / (1 - 0.9 ** step))
                                       / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
