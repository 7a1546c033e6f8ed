"""A linear-chain conditional random field with two labels, in NumPy.

All texts of a block advance together, one line at a time, so the cost in
Python calls is that of the text with the most lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LineModel:
    """Weights of label 1 against label 0, and scores of label pairs in a row."""

    weights: np.ndarray
    pairs: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        unary = np.zeros((len(features), 2))
        unary[:, 1] = features @ self.weights
        return unary


def _steps(bounds: np.ndarray) -> list[np.ndarray]:
    """For each step, the positions of the texts that still have a line there."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, falling = bounds[:-1][order], -lengths[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(falling, -np.arange(longest), "left")
    return [starts[:k] + t for t, k in enumerate(active)]


def marginals(unary: np.ndarray, bounds: np.ndarray, pairs: np.ndarray):
    """Forward-backward: label probabilities, summed pair probabilities, log normaliser."""
    steps = _steps(bounds)
    forward, backward = unary.copy(), np.zeros_like(unary)
    for at in steps[1:]:
        before = forward[at - 1]
        forward[at] += np.logaddexp(before[:, :1] + pairs[0], before[:, 1:] + pairs[1])
    for at in reversed(steps[1:]):
        after = unary[at] + backward[at]
        backward[at - 1] = np.logaddexp(after[:, :1] + pairs[:, 0], after[:, 1:] + pairs[:, 1])
    both = forward + backward
    norm = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.concatenate(steps[1:]) if len(steps) > 1 else np.zeros(0, np.int64)
    joint = np.exp(
        forward[inner - 1][:, :, None] + pairs + (unary[inner] + backward[inner])[:, None, :]
        - norm[inner][:, None, None]
    )
    total = norm[steps[0]].sum() if steps else 0.0
    return np.exp(both - norm[:, None]), joint.sum(axis=0), total


def best_labels(unary: np.ndarray, bounds: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Viterbi: the most probable label sequence of each text; ties go to label 1."""
    steps = _steps(bounds)
    best, came_from = unary.copy(), np.zeros(unary.shape, np.int8)
    for at in steps[1:]:
        options = best[at - 1][:, :, None] + pairs
        came_from[at] = options[:, 1] >= options[:, 0]
        best[at] += options.max(axis=1)
    labels = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for at in reversed(steps[1:]):
        labels[at - 1] = came_from[at, labels[at]]
    return labels


def fit(features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, rounds: int = 300, decay: float = 1e-5) -> LineModel:
    """Maximum likelihood with weight decay, by gradient steps of adaptive size."""
    features = features.astype(np.float64)
    n = max(len(features), 1)
    weights, pairs = np.zeros(features.shape[1]), np.zeros((2, 2))
    inner = np.ones(len(features), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1], labels[at]), 1)
    state = np.zeros((2, len(weights) + 4))
    for k in range(1, rounds + 1):
        p, joint, _ = marginals(LineModel(weights, pairs).scores(features), bounds, pairs)
        slope = np.concatenate([features.T @ (labels - p[:, 1]), (seen - joint).ravel()]) / n
        slope -= decay * np.concatenate([weights, pairs.ravel()])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        step = 0.2 * (state[0] / (1 - 0.9**k)) / (np.sqrt(state[1] / (1 - 0.99**k)) + 1e-8)
        weights, pairs = weights + step[:-4], pairs + step[-4:].reshape(2, 2)
    return LineModel(weights, pairs)
