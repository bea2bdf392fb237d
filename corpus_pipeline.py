"""From raw documents to a training corpus, stage by stage.

Every stage works on all that the one before it kept. Its result is written
as Parquet in the shared checkpoint folder and read again, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollspark.llm import stages
from tollspark.session import work_dir

STAGES = [
    ("quality rules", stages.keep_good_quality),
    ("line dedup", stages.cut_repeated_lines),
    ("near duplicates", stages.keep_one_of_similar),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("language mix", stages.mix_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus that the documents of ``tables_dir`` give."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
