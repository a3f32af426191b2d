"""Toxicity of texts from character n-grams scaled by naive Bayes log-count ratios.

Each hashed n-gram has a ratio: the log of its share among toxic training texts over its
share among the others. A logistic regression learns weights on the features multiplied
by their ratios (Wang and Manning, "Baselines and Bigrams", 2012). Ratio and weight fold
into one number per feature, so scoring is one lookup per n-gram.

Scores lie between 0 and 1 and are never NULL: a NULL, empty or blank text gets the score
of a text without features. The result has one row per input row, repeated rows included,
and none for an empty table. Other columns of the input play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm.features import Features, collect_counts, in_fold, labelled_sample

FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5
SAMPLE_ROWS = 3000
NGRAMS = Features(bits=18, sizes=(3, 4, 5, 6), words=False, lower=True)


@dataclass(frozen=True)
class ToxicityModel:
    features: Features
    table: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        sums, number = self.features.totals(texts, self.table)
        return 1 / (1 + np.exp(-np.clip(sums / np.sqrt(np.maximum(number, 1)) + self.bias, -500, 500)))

    def column(self, text: str | Column) -> Column:
        """The score of a text column."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.score(texts))

        return toxicity(text)


def fit(pairs: list[np.ndarray], labels: np.ndarray, features: Features, epochs: int = 15, rate: float = 2.0, decay: float = 1e-5, seed: int = 1) -> ToxicityModel:
    """Learn ratios and weights from n-gram counts.

    Without examples of both labels the model scores every text with the share of toxic
    ones, or 0.5 without any example.
    """
    size = 1 << features.bits
    if len(np.unique(labels)) < 2:
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        return ToxicityModel(features, np.zeros(size), float(np.log(share / (1 - share))))
    seen = np.ones((2, size))
    for p, y in zip(pairs, labels):
        seen[int(y), p[:, 0]] += 1
    balance = np.sqrt((labels == 0).sum() / (labels == 1).sum())
    ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    weights, bias = np.zeros(size), 0.0
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(len(pairs)):
            buckets, times, y = pairs[i][:, 0], pairs[i][:, 1], float(labels[i])
            x = times / np.sqrt(max(times.sum(), 1)) * ratio[buckets]
            error = 1 / (1 + np.exp(-np.clip(weights[buckets] @ x + bias, -500, 500))) - y
            error *= balance if y else 1
            weights[buckets] -= step * (error * x + decay * weights[buckets])
            bias -= step * error
    return ToxicityModel(features, weights * ratio, bias)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, features: Features = NGRAMS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents outside the held-out fifth."""
    return fit(*collect_counts(labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, sample_rows), features), features)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on) of every document."""
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score less than ``threshold``, with all their columns."""
    return docs.where(model.column("text") < threshold)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the toxicity of every document of ``source_dir``, learning from its labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
