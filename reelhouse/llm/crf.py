"""Linear-chain conditional random fields over numeric features.

Sequences lie one after another in a feature matrix; ``first`` gives the row
where each begins, with one more entry for the end.  Training and decoding step
through all sequences at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _steps(first: np.ndarray):
    """For each position: the rows at that position of all sequences that reach it, longest sequence first."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins = first[:-1][order]
    reaching = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    for t, n in enumerate(reaching.tolist()):
        yield begins[:n] + t


@dataclass
class ChainModel:
    """Weights of the features for each label, and scores of label pairs in a row."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most probable label sequence of each sequence (Viterbi)."""
        scores = features @ self.weights
        back = np.zeros(scores.shape, dtype=np.int8)
        steps = list(_steps(first))
        best = scores[steps[0]] if steps else None
        for rows in steps[1:]:
            paths = best[: len(rows), :, None] + self.transitions
            back[rows] = paths.argmax(axis=1)
            best = np.concatenate([paths.max(axis=1) + scores[rows], best[len(rows) :]])
        labels = np.zeros(len(scores), dtype=np.int8)
        if steps:
            current = best.argmax(axis=1)
            for rows in reversed(steps):
                labels[rows] = current[: len(rows)]
                current[: len(rows)] = back[rows, current[: len(rows)]]
        return labels


def fit(
    features: np.ndarray, labels: np.ndarray, first: np.ndarray, *, kinds: int = 2, rounds: int = 150, decay: float = 1e-3
) -> ChainModel:
    """Maximise the conditional likelihood of sequences of ``kinds`` labels, numbered from 0, by gradient steps (Adam)."""
    n, k = len(features), kinds
    truth = np.eye(k)[labels]
    steps = list(_steps(first))
    inner = np.ones(n, dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    pairs = np.zeros((k, k))
    np.add.at(pairs, (labels[np.flatnonzero(inner) - 1], labels[inner]), 1)
    params = np.zeros((features.shape[1] + k, k))
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for r in range(1, rounds + 1):
        weights, transitions = params[:-k], params[-k:]
        scores = features @ weights
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        move = np.exp(transitions)
        ahead, scale = np.zeros((n, k)), np.ones((n, 1))
        for t, rows in enumerate(steps):
            now = emit[rows] if t == 0 else emit[rows] * (ahead[rows - 1] @ move)
            scale[rows] = now.sum(axis=1, keepdims=True)
            ahead[rows] = now / scale[rows]
        behind = np.ones((n, k))
        expected = np.zeros((k, k))
        for rows in reversed(steps[1:]):
            later = emit[rows] * behind[rows] / scale[rows]
            expected += move * (ahead[rows - 1].T @ later)
            behind[rows - 1] = later @ move.T
        posterior = ahead * behind
        posterior /= posterior.sum(axis=1, keepdims=True)
        gradient = np.concatenate([features.T @ (truth - posterior), pairs - expected]) / max(n, 1) - decay * params
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        params = params + 0.1 * (mean / (1 - 0.9**r)) / (np.sqrt(spread / (1 - 0.99**r)) + 1e-8)
    return ChainModel(params[:-k], params[-k:])
