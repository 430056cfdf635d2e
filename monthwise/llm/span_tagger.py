"""A character-level tagger: two LSTMs that read in both directions, then a CRF.

It is trained and run on windows of bytes. Tag 0 is outside; kind k begins with
tag 2k - 1 and goes on with 2k.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Weights by name; the first axis of ``bytes`` and ``state`` is the reading direction."""

    def __init__(self, kinds: int, width: int = 16, seed: int = 7):
        rng, self.width, self.tags = np.random.default_rng(seed), width, 2 * kinds + 1
        self.w = {
            "bytes": rng.normal(0, 0.3, (2, 256, 4 * width)), "state": rng.normal(0, width ** -0.5, (2, width, 4 * width)),
            "out": rng.normal(0, 0.2, (2 * width, self.tags)), "bias": np.zeros(self.tags), "moves": np.zeros((self.tags, self.tags)),
        }
        self.w["bytes"][:, :, width:2 * width] += 1  # remember at first
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def _read(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Scores of all tags at every byte of windows (n x length), and what training needs."""
        n, length, m = *x.shape, self.width
        both, steps = np.stack([x, x[:, ::-1]]), []
        h = c = np.zeros((2, n, m), np.float32)
        states = np.empty((length, 2, n, m), np.float32)
        for t in range(length):
            z = h @ self.w["state"]
            z[0] += self.w["bytes"][0, both[0, :, t]]
            z[1] += self.w["bytes"][1, both[1, :, t]]
            gates, new = _sigmoid(z[..., :3 * m]), np.tanh(z[..., 3 * m:])
            steps.append((h, c, gates, new))
            c = gates[..., m:2 * m] * c + gates[..., :m] * new
            h = gates[..., 2 * m:] * np.tanh(c)
            states[t] = h
        held = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        return held @ self.w["out"] + self.w["bias"], [both, steps, held]

    def _crf(self, scores: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss of the tag paths ``y`` (length x n) and its gradients by score and move."""
        length, n, k = scores.shape
        moves = self.w["moves"]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            back[t] = _log_sum((scores[t + 1] + back[t + 1])[:, None, :] + moves, 2)
        total = _log_sum(ahead[-1], 1)
        at, row = np.arange(length)[:, None], np.arange(n)
        by_score = np.exp(ahead + back - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.add.at(pairs, (y[:-1], y[1:]), -1)
        by_score[at, row, y] -= 1
        path = scores[at, row, y].sum() + moves[y[:-1], y[1:]].sum()
        return float(total.sum() - path) / n, by_score / n, pairs / n

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        scores, (both, steps, held) = self._read(x)
        loss, by_score, pairs = self._crf(scores, y.T)
        m = self.width
        g = {k: np.zeros_like(v) for k, v in self.w.items()} | {"moves": pairs, "bias": by_score.sum(axis=(0, 1)), "out": np.einsum("tnh,tnk->hk", held, by_score)}
        by_held = by_score @ self.w["out"].T
        outer = np.stack([by_held[..., :m], by_held[::-1, :, m:]], axis=1)
        h_grad = c_grad = np.zeros_like(outer[0])
        for t in range(len(steps) - 1, -1, -1):
            h, c, gates, new = steps[t]
            take, keep, show = gates[..., :m], gates[..., m:2 * m], gates[..., 2 * m:]
            shown = np.tanh(keep * c + take * new)
            h_grad = h_grad + outer[t]
            c_grad = c_grad + h_grad * show * (1 - shown ** 2)
            z = np.concatenate([c_grad * new * take * (1 - take), c_grad * c * keep * (1 - keep), h_grad * shown * show * (1 - show), c_grad * take * (1 - new ** 2)], axis=2)
            g["state"] += h.transpose(0, 2, 1) @ z
            for way in (0, 1):
                np.add.at(g["bytes"][way], both[way, :, t], z[way])
            h_grad, c_grad = z @ self.w["state"].transpose(0, 2, 1), c_grad * keep
        return loss, g

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02, seed: int = 7) -> Tagger:
        """Adam on random batches of windows ``x`` with tags ``y``."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            own = rng.integers(0, len(x), batch)
            _, g = self._gradients(x[own], y[own])
            size = np.sqrt(sum(float((v ** 2).sum()) for v in g.values()))
            for k, v in g.items():
                v = v * min(1, 5 / max(size, 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.99 * square[k] + 0.01 * v ** 2
                pace = rate * (1 - step / (steps + 1)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
                self.w[k] = (self.w[k] - pace * mean[k] / (1 - 0.9 ** step)).astype(np.float32)
        return self

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tag path of every window."""
        scores, _ = self._read(x)
        length, n, _ = scores.shape
        best, came = scores[0], np.zeros((length, n, self.tags), np.int8)
        for t in range(1, length):
            ways = best[:, :, None] + self.w["moves"]
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        path = np.empty((n, length), np.int8)
        path[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = came[t][np.arange(n), path[:, t]]
        return path
