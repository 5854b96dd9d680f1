"""A linear scorer on hashed text features, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np

SLOTS = 1 << 20


def hashed(feature: bytes) -> int:
    return crc32(feature) % SLOTS


@dataclass(frozen=True)
class LinearScorer:
    """``probability = sigmoid(bias + sum of the weights of the slots present + extra @ extra_weights)``."""

    weights: dict[int, float]
    bias: float
    extra_weights: np.ndarray

    def probability(self, present: set[int] | np.ndarray, extra: np.ndarray | None = None) -> float:
        get = self.weights.get
        total = self.bias + sum(get(slot, 0.0) for slot in present)
        if extra is not None:
            total += float(extra @ self.extra_weights)
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(rows: list[np.ndarray], target: np.ndarray, extra: np.ndarray | None = None, features: int = 1500,
        penalty: float = 1e-3, steps: int = 300) -> LinearScorer:
    """Logistic regression on the slots that tell the targets apart best.

    ``rows`` are each sample's distinct slots, ``target`` its probability of being positive and
    ``extra`` further dense inputs. Both classes weigh the same. Slots are ranked by the
    significance of their difference between the classes. No rows, or rows of one class only, give
    a scorer without weights.
    """
    extra = np.zeros((len(rows), 0)) if extra is None else extra
    positive, negative = target.sum(), (1 - target).sum()
    if min(positive, negative) < 0.5:
        return LinearScorer({}, 50.0 if positive > negative else -50.0, np.zeros(extra.shape[1]))
    slots = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    yes = np.bincount(slots, target[owner], SLOTS) / positive
    no = np.bincount(slots, 1 - target[owner], SLOTS) / negative
    spread = np.sqrt(yes * (1 - yes) / positive + no * (1 - no) / negative + (1 / positive + 1 / negative) ** 2)
    chosen = np.argsort(-np.abs(yes - no) / spread, kind="stable")[:features]
    chosen = chosen[(yes + no)[chosen] > 0]
    column = np.full(SLOTS, -1)
    column[chosen] = np.arange(len(chosen))
    inputs = np.zeros((len(rows), len(chosen) + extra.shape[1] + 1), np.float32)
    kept = column[slots] >= 0
    inputs[owner[kept], column[slots[kept]]] = 1
    inputs[:, len(chosen):-1] = extra
    inputs[:, -1] = 1
    share = (target / positive + (1 - target) / negative).astype(np.float32) / 2
    weights = _descend(inputs, target.astype(np.float32), share, penalty, steps)
    return LinearScorer(dict(zip(chosen.tolist(), weights.tolist())), float(weights[-1]),
                        weights[len(chosen):-1].astype(np.float64))


def _descend(inputs: np.ndarray, target: np.ndarray, share: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Accelerated gradient descent on the weighted logistic loss with a squared penalty."""
    bound = np.ones(inputs.shape[1], np.float32)
    for _ in range(20):  # the largest curvature, by power iteration
        bound = inputs.T @ (share * (inputs @ bound))
        top = float(np.linalg.norm(bound))
        bound /= top
    rate = 1 / (top / 4 + penalty)
    weights = ahead = np.zeros(inputs.shape[1], np.float32)
    for step in range(steps):
        error = share * (1 / (1 + np.exp(-np.clip(inputs @ ahead, -50, 50))) - target)
        moved = ahead - rate * (inputs.T @ error + penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights
