"""Quality classifier: regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over transformed
text statistics. Class covariances are shrunk towards the diagonal of the
pooled one, which keeps them invertible when a statistic hardly varies in a
class. A score is the logistic of the difference of the two log densities,
from Mahalanobis distances through Cholesky factors worked out once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollspark.llm.statistics import batch_statistics, features
from tollspark.llm.training import fold, labelled_statistics

TRAINING_ROWS = 20_000
SHRINKAGE = 0.02
THRESHOLD = 0.3
FOLDS = 5


def transform(x: np.ndarray) -> np.ndarray:
    """Square roots draw the long right tails of ratios in towards a bell shape."""
    return np.sqrt(np.maximum(x, 0))


@dataclass(frozen=True)
class Discriminant:
    """Per class: mean, inverse Cholesky factor, and the constant of its log
    density (with the class's share). Class 1 is the good one."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        z = transform(x)
        logs = [c - ((z - m) @ w.T) ** 2 @ np.full(z.shape[1], 0.5)
                for m, w, c in zip(self.mean, self.whiten, self.constant)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))


def fit_discriminant(x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit to labels 0 and 1; a class without rows borrows the other's shape,
    so that the score is then the smoothed share of label 1."""
    z = transform(x)
    groups = [z[y == c] if (y == c).any() else z for c in (0, 1)]
    width = z.shape[1]
    if not len(z):
        return Discriminant(np.zeros((2, width)), np.array([np.eye(width)] * 2), np.zeros(2))
    means = np.array([g.mean(axis=0) for g in groups])
    spreads = [(g - m).T @ (g - m) / len(g) for g, m in zip(groups, means)]
    pooled = np.diag(sum(np.diag(s) for s in spreads) / 2 + 1e-4)
    shares = np.log([((y == c).sum() + 1) / (len(y) + 2) for c in (0, 1)])
    factors = [np.linalg.cholesky((1 - shrinkage) * s + shrinkage * pooled) for s in spreads]
    constants = [p - np.log(np.diag(f)).sum() for p, f in zip(shares, factors)]
    return Discriminant(means, np.array([np.linalg.inv(f) for f in factors]), np.array(constants))


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS,
                folds: int = FOLDS) -> Discriminant:
    """Learn ``labels.quality`` from a bounded sample outside the held-out fold 0."""
    sample = labelled_statistics(documents, labels.where(fold("doc_id", folds) != 0), "quality", max_rows)
    return fit_discriminant(features(sample), sample["label"].to_numpy())


def score_documents(documents: DataFrame, model: Discriminant, threshold: float = THRESHOLD,
                    folds: int = FOLDS) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted label.

    Null and empty texts are scored as texts with no words. A null id is in
    no fold, so held_out is false for it.
    """
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(features(batch_statistics(texts))))

    return (documents.select("doc_id", F.pandas_udf(score, "double")("text").alias("score"))
            .select("doc_id", F.coalesce(fold("doc_id", folds) == 0, F.lit(False)).alias("held_out"),
                    "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
