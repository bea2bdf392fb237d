"""Language identification by naive Bayes over character n-grams."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollspark.llm.ngram_bayes import ROWS_PER_CLASS, NgramBayes, fit_bayes
from tollspark.llm.training import fold

FOLDS = 3
HELD_OUT = 1
UNKNOWN = "und"


def fit_languages(documents: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT,
                  rows_per_class: int = ROWS_PER_CLASS) -> NgramBayes:
    """Learn the values of ``lang`` from the documents outside the held-out fold."""
    train = documents.where(fold("doc_id", folds) != held_out)
    return fit_bayes(train.select("text", F.col("lang").alias("label")), rows_per_class)


def identify(documents: DataFrame, model: NgramBayes, folds: int = FOLDS,
             held_out: int = HELD_OUT) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and its probability.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when the model knows no language. Only the text is looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        p = model.posteriors(texts)
        best = p.argmax(axis=1)
        return pd.DataFrame({"lang": np.array(model.classes, object)[best], "score": p[np.arange(len(p)), best]})

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.classes))
    guess = F.pandas_udf(predict, "lang string, score double") if model.classes else (
        lambda _: F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))
    return (documents.select("doc_id", readable.alias("readable"), guess(F.col("text")).alias("g"))
            .select("doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                    F.when(F.col("readable"), F.col("g.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("readable"), F.col("g.score")).otherwise(0.0).alias("score")))
