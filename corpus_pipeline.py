"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the stage before it kept, and is written
as Parquet before the next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import benchmark, bpe, lines, quality, simhash
from roadtally.llm.common import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts later copies of repeated line runs, and drops documents that consist of nothing else."""
    cut = lines.drop_repeated_runs(docs)
    changed = F.col("removed_lines") > 0
    left = cut.where(~changed | (F.length("text") > 0))
    return left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return benchmark.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the bytes that they decode to."""
    return bpe.encode_documents(docs, bpe.read_ranks())


STAGES = [
    ("quality", good_quality),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_passages", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
