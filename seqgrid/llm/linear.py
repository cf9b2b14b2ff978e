"""Small pieces that the text classifiers share: a linear support vector machine, calibration and labelled samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train_svm(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, cost: np.ndarray,
              epochs: int = 12, seed: int = 1) -> np.ndarray:
    """Weights of a linear hinge-loss machine by dual coordinate descent.

    Each row is a pair of feature numbers and values.  ``labels`` are 1 and -1;
    ``cost`` bounds each row's multiplier.
    """
    weights, multipliers = np.zeros(size), np.zeros(len(rows))
    squares = np.array([max(float(v @ v), 1e-12) for _, v in rows])
    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            at, values = rows[i]
            slope = labels[i] * (weights[at] @ values) - 1
            new = min(max(multipliers[i] - slope / squares[i], 0.0), cost[i])
            if new != multipliers[i]:
                weights[at] += (new - multipliers[i]) * labels[i] * values
                multipliers[i] = new
    return weights


def logistic(columns: np.ndarray, labels: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Coefficients of a ridge logistic regression by Newton steps; the last one is the constant.  ``labels``: 0 and 1."""
    x = np.column_stack([columns, np.ones(len(columns))])
    ridge = np.diag([penalty] * columns.shape[1] + [1e-3])
    out = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = probability(x @ out)
        out = out + np.linalg.solve(x.T * (p * (1 - p)) @ x + ridge, x.T @ (labels - p) - ridge @ out)
    return out


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id",
                    text: str = "text", seed: int = 1) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents, half of them of either class if there are enough.

    The sample depends on ids and seed alone.  Rows with a NULL label are left
    out; an id that is labelled twice counts once.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(doc_id).agg(F.max(label).cast("int").alias("label"))
    draw = F.xxhash64(F.lit(seed), F.col(doc_id))
    parts = [known.where(F.col("label") == k).orderBy(draw, doc_id).limit(most // 2) for k in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    return docs.select(doc_id, F.col(text).alias("text")).join(chosen, doc_id).select("text", "label")
