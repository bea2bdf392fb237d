"""Stages that turn a raw document table into a training corpus.

Each takes (spark, docs, tables_dir) and returns the documents that remain,
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollspark.llm import decontamination, line_dedup, mixing, quality_rules
from tollspark.llm.similar_texts import similar_documents, small
from tollspark.session import checkpoint_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labelled ones among them."""
    trees = quality_rules.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_rules.keep_good(docs, trees)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold. Those that held
    nothing else are dropped; texts that were empty or null before stay."""
    checkpoint_root(spark)
    return line_dedup.delete_repeats(docs, drop_emptied=True)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies, once
    even if its row is repeated with the same id and text. Documents without
    an id are in no group and stay."""
    checkpoint_root(spark)
    groups = similar_documents(docs)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("copy"))
    # Ids of several rows are few as a rule, so only their rows are shuffled for this.
    repeated = small(rows.where("copy is not null").groupBy("copy").agg(F.count("*").alias("n")).where("n > 1")
                     .select("copy").checkpoint())
    once = (rows.join(repeated, "copy", "left_semi").groupBy("copy", F.sha2("doc.text", 256).alias("digest"))
            .agg(F.first("doc").alias("doc")).select("copy", "doc"))
    rows = rows.join(repeated, "copy", "left_anti").unionByName(once)
    return rows.join(copies, "copy", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.where(decontamination.clean(F.col("text"), benchmark))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the language mix uses them, each at least once."""
    checkpoint_root(spark)
    return mixing.apply_mix(docs, mixing.fit_mix(docs, docs.select("text", F.col("lang").alias("label"))), least=1)
