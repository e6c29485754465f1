"""Bounded samples of labelled documents and logistic calibration, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents as ``doc_id, text, y, place``, the same ones on every run.

    ``usable`` tells which rows of ``labels`` may be learned from. Rows are
    taken in the order of a hash of their id; ``place`` is that hash. Repeated
    ids and repeated texts count once. The ids are few, so they are broadcast
    and the documents never move.
    """
    known = labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    taken = known.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(limit)
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(taken), "doc_id")
    return stored(found.dropDuplicates(["text"]), "labelled")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = ridge * max(len(y), 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))
