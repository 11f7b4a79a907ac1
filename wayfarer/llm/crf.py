"""A two-label linear-chain conditional random field, fitted and applied to many chains at once."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def chains(sizes: np.ndarray, length: int) -> np.ndarray:
    """Cuts the rows of each of several sequences, laid end to end, into chains of up to `length` rows.

    Returns the row number at each place, -1 where a chain has ended; every row is in exactly one chain.
    """
    ends = np.cumsum(sizes)
    counts = -(-sizes // length)
    first = np.repeat(ends - sizes, counts) + length * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
    last = np.repeat(ends, counts)
    rows = first[:, None] + np.arange(length)
    return np.where(rows < last[:, None], rows, -1)


@dataclass
class ChainField:
    """Label 1's log-odds are `weights` times the features; `moves` are the log-potentials from label to label."""

    weights: np.ndarray
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def _passes(self, odds: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward messages, scaled to sum to one, by step, chain and label."""
        move = np.exp(self.moves)
        n, steps = odds.shape
        here = np.ones((steps, n, 2))
        here[:, :, 1] = np.exp(np.clip(odds.T, -30, 30))
        ahead, back = np.empty((steps, n, 2)), np.ones((steps, n, 2))
        ahead[0] = here[0]
        ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            ahead[t] = (ahead[t - 1] @ move) * here[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            message = (here[t + 1] * back[t + 1]) @ move.T
            message /= message.sum(axis=1, keepdims=True)
            back[t] = np.where(live[:, t + 1, None], message, 1.0)
        return ahead, back

    def marginals(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row; `rows` are the chains that `chains` made of them."""
        live, odds = rows >= 0, features @ self.weights
        out = np.zeros(len(features))
        if len(rows):
            ahead, back = self._passes(odds[rows] * live, live)
            both = ahead * back
            out[rows[live]] = (both[:, :, 1] / both.sum(axis=2)).T[live]
        return out

    @classmethod
    def fit(cls, features: np.ndarray, rows: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> ChainField:
        """Maximizes the penalized likelihood of the labels by Adam steps on its exact gradient."""
        n_features = features.shape[1]
        theta, mean, square = np.zeros(n_features + 4), np.zeros(n_features + 4), np.zeros(n_features + 4)
        live, label = rows >= 0, labels[rows]
        pairs = live[:, 1:] & live[:, :-1]
        seen = np.bincount((label[:, :-1] * 2 + label[:, 1:])[pairs].astype(int), minlength=4)
        for step in range(1, steps + 1):
            model = cls(theta[:n_features], theta[n_features:].reshape(2, 2))
            odds = (features @ model.weights)[rows] * live
            ahead, back = model._passes(odds, live)
            both = ahead * back
            p = (both[:, :, 1] / both.sum(axis=2)).T
            gap = np.zeros(len(features))
            gap[rows[live]] = (label - p)[live]
            right = back[1:].copy()
            right[:, :, 1] *= np.exp(np.clip(odds.T[1:], -30, 30))
            joint = ahead[:-1, :, :, None] * np.exp(model.moves) * right[:, :, None, :]
            joint /= joint.sum(axis=(2, 3), keepdims=True)
            expected = joint[pairs.T].sum(axis=0).ravel()
            slope = np.concatenate([gap @ features, seen - expected]) / max(1, live.sum()) - decay * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(theta[:n_features], theta[n_features:].reshape(2, 2))
