"""What the text classifiers share: bounded labelled samples and logistic loss."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.llm.tables import written


def logistic_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of the logistic loss with a ridge penalty, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        grad = x.T @ (p - y) + ridge * w
        hess = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hess, grad)
        w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fold_of(key: str, folds: int):
    """A row's fold: the checksum of its key, as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents, chosen by a hash of the key.

    Written to the shared folder, as fitting reads it more than once.  Rows
    with a null label or text do not take part.  A document counts once,
    however often its row or its label is repeated; of different texts with one
    key the first in order counts, and of different labels the highest.
    """
    labels = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(F.col(label).cast("int")).alias("label"))
    labels = labels.orderBy(F.xxhash64(key), key).limit(rows)
    found = docs.where(F.col(text).isNotNull()).select(key, F.col(text).cast("string").alias("text")).join(F.broadcast(labels), key)
    return written(found.groupBy(key).agg(F.min("text").alias("text"), F.first("label").alias("label")).select("text", "label"), "sample")
