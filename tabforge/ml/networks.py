"""Batch scoring with supplied network weights.

A dense stack without hidden activations is one affine map, so it is folded
on the driver (the weights are parameters, not data) into a single weight
vector and bias and evaluated as a JVM expression inside whole-stage code
generation. A recurrent layer has no SQL form; it runs as a vectorised NumPy
forward pass in an Arrow-batched pandas UDF, one batch of series at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_dense(weights: Sequence[np.ndarray], biases: Sequence[np.ndarray]) -> tuple[np.ndarray, float]:
    """Collapse layers y = W_k y + b_k (no activation between them) into w, b."""
    w = np.eye(np.asarray(weights[0]).shape[1])
    b = np.zeros(w.shape[0])
    for wk, bk in zip(weights, biases):
        wk = np.asarray(wk, dtype=float)
        w = wk @ w
        b = wk @ b + np.asarray(bk, dtype=float)
    if w.shape[0] != 1:
        raise ValueError("the last layer must have one output")
    return w[0], float(b[0])


def dense_probability(features: Column, weights: Sequence[np.ndarray], biases: Sequence[np.ndarray]) -> Column:
    """Sigmoid of the folded affine map of an array feature column; NULL
    when any feature is NULL."""
    w, b = fold_dense(weights, biases)
    z = F.lit(b)
    for i, wi in enumerate(w):
        z = z + F.lit(float(wi)) * features[i]
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


@dataclass(frozen=True)
class LstmWeights:
    """One LSTM layer and a dense output, in the common Keras layout.

    kernel: (inputs, 4H); recurrent: (H, 4H); bias: (4H,); gate blocks in the
    order input, forget, cell, output. dense: (H, 1); dense_bias: (1,).
    """

    kernel: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def lstm_forward(windows: np.ndarray, w: LstmWeights) -> np.ndarray:
    """Outputs for a batch of windows shaped (batch, steps, inputs)."""
    batch, steps, _ = windows.shape
    units = w.recurrent.shape[0]
    h = np.zeros((batch, units))
    c = np.zeros((batch, units))
    for t in range(steps):
        z = windows[:, t, :] @ w.kernel + h @ w.recurrent + w.bias
        i = _sigmoid(z[:, :units])
        f = _sigmoid(z[:, units : 2 * units])
        g = np.tanh(z[:, 2 * units : 3 * units])
        o = _sigmoid(z[:, 3 * units :])
        c = f * c + i * g
        h = o * np.tanh(c)
    return (h @ w.dense + w.dense_bias)[:, 0]


def lstm_scorer(weights: LstmWeights):
    """A pandas UDF mapping an array<double> window column to the network's output."""

    @F.pandas_udf(T.DoubleType())
    def score(windows: pd.Series) -> pd.Series:
        if len(windows) == 0:
            return pd.Series([], dtype="float64")
        arr = np.stack([np.asarray(x, dtype=float) for x in windows])[:, :, None]
        return pd.Series(lstm_forward(arr, weights))

    return score
