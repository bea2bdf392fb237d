"""Quality rules: hard limits on document statistics, then boosted trees.

A document fails the base rules when it has fewer than ten words, or when
more than a fifth of its words lie in five-word windows that repeat inside
it. The rest is judged by gradient-boosted trees over the same statistics;
the trees are monotonic where the direction is known: more symbols, repeated
lines or repeated windows never raise the score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollspark.llm.boosting import Trees, fit_trees
from tollspark.llm.statistics import COLUMNS, FEATURES, SCHEMA, batch_statistics, features
from tollspark.llm.training import labelled_statistics

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Documents the trees score lower are rejected. Well under one half, because
# losing a clean document costs more than keeping a doubtful one.
MIN_SCORE = 0.3
# Labelled documents the trees are fitted on.
TRAINING_ROWS = 20_000
FALLING = ("symbols", "dup_lines", "repeats")


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Trees:
    """Learn ``labels.quality`` from the statistics of a bounded labelled sample."""
    sample = labelled_statistics(documents, labels, "quality", max_rows)
    signs = np.array([-1 if name in FALLING else 0 for name in FEATURES])
    return fit_trees(features(sample), sample["label"].to_numpy(np.float64), signs)


def verdict(text: Column, trees: Trees, min_score: float = MIN_SCORE) -> Column:
    """A struct of the text's statistics, ``base_failed``, ``score`` and ``kept``.

    Null and empty texts have no words, so they fail the base rules. The
    trees' arrays (some tens of kilobytes) travel with the function.
    """
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = batch_statistics(texts)
        repeated = 100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"]
        out["base_failed"] = (out["n_words"] < MIN_WORDS) | repeated
        out["score"] = trees.score(features(out[COLUMNS]))
        out["kept"] = ~out["base_failed"] & (out["score"] >= min_score)
        return out

    return F.pandas_udf(judge, f"{SCHEMA}, base_failed boolean, score double, kept boolean")(text)


def judge_documents(documents: DataFrame, trees: Trees) -> DataFrame:
    """One row per document: its id, statistics and verdict. Repeated rows and
    null ids are judged like any other; other columns are not read."""
    return (documents.select("doc_id", verdict(F.col("text"), trees).alias("v"))
            .select("doc_id", "v.*"))


def keep_good(documents: DataFrame, trees: Trees) -> DataFrame:
    """The documents that pass, with all their columns whatever their names."""
    return (documents.select(F.struct("*").alias("doc"), verdict(F.col("text"), trees).alias("v"))
            .where("v.kept").select("doc.*"))
