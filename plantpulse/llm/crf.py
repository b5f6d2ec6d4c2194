"""A linear-chain conditional random field with two labels, for very many or very long chains at once.

All chains of a batch lie one after another.  Messages are products of 2 x 2
matrices; as these products can be formed in any grouping, a whole batch is
passed over in blocks side by side instead of element by element.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sum_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.stack([a[0] * b[0] + a[1] * b[2], a[0] * b[1] + a[1] * b[3], a[2] * b[0] + a[3] * b[2], a[2] * b[1] + a[3] * b[3]])
    return out / out.max(0)


def _max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.stack([np.maximum(a[i] + b[j], a[i + 1] + b[j + 2]) for i in (0, 2) for j in (0, 1)])
    return out - out.max(0)


def prefix_products(m: np.ndarray, times, unit: tuple[float, ...]) -> np.ndarray:
    """Products m[:, 0] ... m[:, t] for every t; ``m`` holds 2 x 2 matrices as columns (row by row)."""
    n = m.shape[1]
    if n <= 1:
        return m.copy()
    length = max(2, int(np.sqrt(n) / 2))
    lanes = -(-n // length)
    padded = np.repeat(np.array(unit)[:, None], lanes * length, 1)
    padded[:, :n] = m
    blocks = np.ascontiguousarray(padded.reshape(4, lanes, length).transpose(2, 0, 1))
    for t in range(1, length):
        blocks[t] = times(blocks[t - 1], blocks[t])
    before = np.repeat(np.array(unit)[:, None], lanes, 1)
    before[:, 1:] = prefix_products(blocks[-1], times, unit)[:, :-1]
    for t in range(length):
        blocks[t] = times(before, blocks[t])
    return blocks.transpose(1, 2, 0).reshape(4, -1)[:, :n]


def _messages(steps: np.ndarray, times, unit) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of both labels at every element."""
    add, one = (np.maximum, 0.0) if times is _max_plus else (np.add, 1.0)
    forward = prefix_products(steps, times, unit)
    turned = steps[[0, 2, 1, 3], ::-1]
    back = prefix_products(turned, times, unit)[[0, 2, 1, 3], ::-1]
    backward = np.full((2, steps.shape[1]), one)
    backward[:, :-1] = np.stack([add(back[0], back[1]), add(back[2], back[3])])[:, 1:]
    return np.stack([add(forward[0], forward[2]), add(forward[1], forward[3])]), backward


@dataclass
class ChainCRF:
    """``weights`` score label 1 against label 0 from an element's features; ``moves[i, j]`` scores label j after label i."""

    weights: np.ndarray
    moves: np.ndarray

    def _steps(self, features: np.ndarray, first: np.ndarray, temperature: float = 1.0) -> np.ndarray:
        """Log potentials of each element's step; at the ``first`` element of a chain the label before it does not count."""
        score = np.clip(features @ self.weights, -30, 30)
        steps = np.repeat(self.moves.reshape(4, 1), len(score), 1)
        steps[:, first] = 0
        steps[1] += score
        steps[3] += score
        return steps * temperature

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 at every element."""
        if not len(features):
            return np.zeros(0)
        steps = self._steps(features, first)
        forward, backward = _messages(np.exp(steps - steps.max(0)), _sum_product, (1.0, 0.0, 0.0, 1.0))
        both = forward * backward
        return both[1] / both.sum(0)

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest label sequence (Viterbi), by comparing the best path through either label; ties give 1."""
        if not len(features):
            return np.zeros(0, bool)
        forward, backward = _messages(self._steps(features, first), _max_plus, (0.0, -1e9, -1e9, 0.0))
        both = forward + backward
        return both[1] >= both[0]

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 250, penalty: float = 1e-4) -> ChainCRF:
        """Maximise the likelihood of ``labels`` (0 or 1, or probabilities of 1) with Adam steps."""
        model = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        values = np.zeros(features.shape[1] + 4)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        inner = np.flatnonzero(~first)
        seen = np.stack([1 - labels, labels])
        seen_moves = np.array([(seen[i, inner - 1] * seen[j, inner]).sum() for i in (0, 1) for j in (0, 1)])
        for k in range(1, rounds + 1):
            steps = model._steps(features, first)
            potential = np.exp(steps - steps.max(0))
            forward, backward = _messages(potential, _sum_product, (1.0, 0.0, 0.0, 1.0))
            both = forward * backward
            node = both[1] / both.sum(0)
            edge = np.stack([forward[i, inner - 1] * potential[2 * i + j, inner] * backward[j, inner] for i in (0, 1) for j in (0, 1)])
            expected = (edge / edge.sum(0)).sum(1)
            slope = np.concatenate([(labels - node) @ features, seen_moves - expected]) / len(labels) - penalty * values
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            values = values + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
            model = cls(values[:-4], values[-4:].reshape(2, 2))
        return model


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last feature should be constant."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = logistic(features @ weights)
        curve = (features * (p * (1 - p) + 1e-6)[:, None]).T @ features + penalty * len(labels) * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, (labels - p) @ features - penalty * len(labels) * weights)
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))
