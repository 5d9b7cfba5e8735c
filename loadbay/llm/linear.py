"""Logistic regression on hashed features, trained with FTRL updates.

A text's value for a feature is the feature's share of all the text's
features, so a score is the mean weight over the text: long and short texts
are on one scale, and scoring adds up table look-ups without building a
feature vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Feature shares are small numbers; this brings the step sizes near 1.
SCALE = 30.0


class Model(NamedTuple):
    weights: np.ndarray  # float32 (features, outputs)
    bias: np.ndarray  # float32 (outputs,)


def shares(doc: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs with the feature's share of the text."""
    pairs, times = np.unique(doc.astype(np.int64) << 32 | feature.astype(np.int64), return_counts=True)
    owner = pairs >> 32
    return owner, (pairs & 0xFFFFFFFF).astype(np.int32), (times / np.bincount(doc)[owner]).astype(np.float32)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, features: int,
        row_weights: np.ndarray | None = None, passes: int = 3, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 0.01, l2: float = 0.01) -> Model:
    """Train one binary classifier per column of ``targets`` (0 or 1).

    ``rows`` holds each text's features and shares. Every text updates its own
    features with the follow-the-regularised-leader rule: ``z`` gathers the
    gradients, ``n`` their squares, and the weight is the closed-form minimum,
    0 while ``|z|`` is at most ``l1``.
    """
    outputs = targets.shape[1]
    z = np.zeros((features + 1, outputs))
    n = np.zeros((features + 1, outputs))

    def leader(at: np.ndarray) -> np.ndarray:
        pull = z[at]
        w = -(pull - np.sign(pull) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(pull) > l1, w, 0.0)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i][0], features)  # the last weight is the bias
            x = np.append(rows[i][1] * SCALE, 1.0)[:, None]
            w = leader(at)
            guess = 1 / (1 + np.exp(-np.clip((w * x).sum(axis=0), -30, 30)))
            step = (guess - targets[i]) * (1.0 if row_weights is None else row_weights[i]) * x
            z[at] += step - (np.sqrt(n[at] + step**2) - np.sqrt(n[at])) / alpha * w
            n[at] += step**2
    w = leader(np.arange(features + 1))
    return Model((w[:-1] * SCALE).astype(np.float32), w[-1].astype(np.float32))


def margins(model: Model, doc: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
    """Each text's raw scores, one column per output; a text without features
    gets the bias."""
    total = np.maximum(np.bincount(doc, minlength=texts), 1)
    out = np.empty((texts, len(model.bias)))
    for k, bias in enumerate(model.bias):
        out[:, k] = np.bincount(doc, model.weights[:, k][feature], minlength=texts) / total + bias
    return out


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
