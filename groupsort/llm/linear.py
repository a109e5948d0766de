"""Logistic regression and labelled samples, shared by the text classifiers."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_logistic(features: np.ndarray, target: np.ndarray, weight: np.ndarray | None = None,
                 ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge-penalized logistic regression, the intercept last.

    ``target`` may hold probabilities.  Solved by Newton's method; the
    intercept is not penalized.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.ones(len(x)) if weight is None else weight
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        gradient = x.T @ (w * (target - p)) - penalty * beta
        curvature = (x * (w * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        beta += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, unlabelled: int = 0,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``per_class`` texts of each label as ``(text, label)``, and ``unlabelled`` texts with a null label.

    Rows are taken in the order of a hash of their key, so the same tables give
    the same sample.  Only the chosen keys, a bounded number, are sent to the
    tasks that read the texts.
    """
    shuffled = [F.xxhash64(key), F.col(key)]
    known = labels.select(key, F.col(label).cast("int").alias("label")).where(f"{key} IS NOT NULL")
    chosen = [known.where(F.col("label") == c).orderBy(*shuffled).limit(per_class) for c in (0, 1)]
    if unlabelled:
        free = docs.select(key).where(f"{key} IS NOT NULL").orderBy(*shuffled).limit(unlabelled)
        labels_of = known.groupBy(key).agg(F.max("label").alias("_known"))
        chosen.append(free.join(labels_of, key, "left").where("_known IS NULL").select(key, F.lit(None).cast("int").alias("label")))
    keys = reduce(DataFrame.unionByName, chosen).groupBy(key).agg(F.max("label").alias("label"))
    return docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(keys), key).select("text", "label")


def label_weight(labels: DataFrame, label: str, sampled: np.ndarray) -> np.ndarray:
    """Weights that give each label in ``sampled`` its share among all rows of ``labels``.

    ``sampled`` holds 0, 1 or NaN; rows without a label weigh 1.
    """
    totals = {r.c: r["count"] for r in labels.groupBy(F.col(label).cast("int").alias("c")).count().collect()}
    weight = np.ones(len(sampled))
    for c in (0, 1):
        weight[sampled == c] = totals.get(c, 0) / max(1, (sampled == c).sum())
    return weight / weight.mean()
