"""Bounded labelled samples that the classifiers are fitted on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollspark.llm.statistics import SCHEMA, batch_statistics


def fold(doc_id: str, folds: int) -> Column:
    """The fold (0 to folds - 1) of a document, from its id written as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % F.lit(folds)


def labelled_statistics(documents: DataFrame, labels: DataFrame, label: str,
                        max_rows: int) -> pd.DataFrame:
    """Text statistics and ``label`` of at most ``max_rows`` labelled documents.

    Rows with a null id or a label other than 0 and 1 are left out. The ids
    with the lowest hashes are taken, so the same tables give the same sample.
    The sample's ids are few enough to be broadcast against the documents.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    stats = F.pandas_udf(batch_statistics, SCHEMA)
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", stats("text").alias("s")).select("doc_id", "label", "s.*")
            .toPandas().sort_values(["doc_id", "n_words"], ignore_index=True))
