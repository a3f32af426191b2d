"""From raw documents to packed training sequences.

Toxic documents go first, then those of low quality, then all but one of each group of
near duplicates; what is left is packed into windows. Each stage reads what the one
before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stagecraft.llm import jaccard_join, packing, quality_classifier, toxicity
from stagecraft.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that are not toxic, by the labels of ``source_dir``."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def of_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents of good quality, by the labels of ``source_dir``."""
    return quality_classifier.keep_good(docs, quality_classifier.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs, new_work_dir(spark, "jaccard"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of the documents in training windows."""
    return packing.describe(packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the documents of ``source_dir`` through all stages."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
