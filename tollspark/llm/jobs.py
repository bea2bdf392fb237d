"""The corpus jobs applied to the tables of a folder.

Each takes (spark, tables_dir), reads the whole tables it names and returns
its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.llm import (
    decontamination, language_id, line_dedup, mixing, quality_classifier, quality_rules, token_alignment,
)
from tollspark.llm.lexical_search import rank_documents
from tollspark.llm.similar_texts import similar_documents
from tollspark.llm.token_counts import count_tokens
from tollspark.session import checkpoint_root


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    documents = _read(spark, tables_dir, "documents")
    trees = quality_rules.fit_quality(documents, _read(spark, tables_dir, "labels"))
    return quality_rules.judge_documents(documents, trees)


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    documents = _read(spark, tables_dir, "documents")
    model = quality_classifier.fit_quality(documents, _read(spark, tables_dir, "labels"))
    return quality_classifier.score_documents(documents, model)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents' own labels."""
    documents = _read(spark, tables_dir, "documents")
    return language_id.identify(documents, language_id.fit_languages(documents))


def count_document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document. The model defaults to
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(_read(spark, tables_dir, "documents"), path)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, edited or not."""
    return decontamination.find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def mix_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that small languages weigh more."""
    checkpoint_root(spark)
    documents = _read(spark, tables_dir, "documents")
    mix = mixing.fit_mix(documents, documents.select("text", F.col("lang").alias("label")))
    return mixing.rate_documents(documents, mix)


def delete_repeated_lines(spark: SparkSession, tables_dir: str, min_chars: int = line_dedup.MIN_CHARS) -> DataFrame:
    """Every document without the passages that earlier documents hold. Shorter repeats
    than ``min_chars`` stay; with 1 every repeated line goes."""
    checkpoint_root(spark)
    return line_dedup.delete_repeats(_read(spark, tables_dir, "documents").select("doc_id", "text"), min_chars)


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    checkpoint_root(spark)
    return similar_documents(_read(spark, tables_dir, "documents"))


def align_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every
    document. The folder of both defaults to the one that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.compare_tokenizers(_read(spark, tables_dir, "documents"),
                                              os.path.join(folder, "byte_bpe_50k.json"),
                                              os.path.join(folder, "piece_bpe_32k.model"))


def rank_documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to every benchmark item by their words."""
    checkpoint_root(spark)
    return rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
