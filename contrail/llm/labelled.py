"""Bounded samples of labelled documents, and logistic regression on a few features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_LABEL = 1500


def sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int = SAMPLE_PER_LABEL,
           id_column: str = "doc_id", text_column: str = "text") -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``per_label`` documents for each label, always the same ones."""
    order = F.xxhash64(F.col(id_column))
    known = labels.where(F.col(id_column).isNotNull())
    chosen = known.where(F.col(label) == 0).orderBy(order, id_column).limit(per_label).unionByName(
        known.where(F.col(label) == 1).orderBy(order, id_column).limit(per_label)).select(
        F.col(id_column).alias("_id"), F.col(label).cast("int").alias("_label"))
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text")).join(
        F.broadcast(chosen), "_id").select("_text", "_label").collect()
    rows.sort()
    return [r[0] for r in rows], np.array([r[1] for r in rows], dtype=float)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 50) -> np.ndarray:
    """Weights of the columns of ``x`` and, last, of a constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ w)
        size = np.abs(step).max()
        w += step * min(1.0, 5.0 / max(size, 1e-12))
        if size < 1e-6:
            break
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return sigmoid(x @ w[:-1] + w[-1])


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
