"""The corpus pipeline on small tables to which the test adds copies."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_root


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, scratch):
    source = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    copies = docs.where("doc_id % 10 = 0 and length(text) > 200").withColumn("doc_id", F.col("doc_id") + 10**9)
    docs = docs.unionByName(copies)
    labels = {row.doc_id: row for row in spark.read.parquet(f"{source}/labels.parquet").collect()}
    ids = {row.doc_id for row in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, source)
        result.write.parquet(f"{scratch}/{name}")
        result = spark.read.parquet(f"{scratch}/{name}")
        left = {row.doc_id for row in result.select("doc_id").collect()}
        assert left <= ids
        if name in ("toxicity", "quality"):
            bad = {key for key in ids if key in labels and (labels[key].toxic == 1 if name == "toxicity" else labels[key].quality == 0)}
            good = {key for key in ids if key in labels} - bad
            assert len(good & left) > 0.95 * len(good) and len(bad - left) > 0.8 * len(bad)
        elif name == "near duplicates":
            assert any(key >= 10**9 for key in ids) and all(key < 10**9 or key - 10**9 not in ids for key in left)
        else:
            assert left == ids
        if name != "packing":
            assert result.columns == docs.columns
        docs, ids = result, left
