"""Document quality as the softmax of averaged, learned subword embeddings.

Every word and every character n-gram within a word is hashed to a small vector. The
vectors of a text are averaged and fed to a softmax over the two labels; both are learned
together by stochastic gradient descent, one document at a time, in numpy. The output is
linear in the average, so a trained model folds into one number per hashed feature and
scoring is one lookup and one mean per text.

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

FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7
SAMPLE_ROWS = 3000


@dataclass(frozen=True)
class QualityModel:
    features: Features
    table: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        sums, number = self.features.totals(texts, self.table)
        return 1 / (1 + np.exp(-(sums / np.maximum(number, 1) + self.bias)))

    def column(self, text: str | Column) -> Column:
        """The score of a text column."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.score(texts))

        return quality(text)


def fit(pairs: list[np.ndarray], labels: np.ndarray, features: Features, dims: int = 8, epochs: int = 6, rate: float = 2.0, seed: int = 1) -> QualityModel:
    """Learn the embeddings and the output layer from feature counts.

    Without examples of both labels the model scores every text with the share of good
    ones, or 0.5 without any example.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (1 << features.bits, dims)).astype(np.float32)
    output = np.zeros((dims, 2), np.float32)
    bias = np.zeros(2, np.float32)
    if len(np.unique(labels)) < 2:
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        return QualityModel(features, np.zeros(1 << features.bits), float(np.log(share / (1 - share))))
    examples = [(p, int(y)) for p, y in zip(pairs, labels) if len(p)]
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        pair, label = examples[order[step % len(examples)]]
        buckets, weights = pair[:, 0], (pair[:, 1] / pair[:, 1].sum()).astype(np.float32)
        mean = weights @ vectors[buckets]
        logits = mean @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        error *= rate * (1 - step / steps)
        back = output @ error
        output -= np.outer(mean, error)
        bias -= 0.05 * error
        vectors[buckets] -= weights[:, None] * back
    return QualityModel(features, (vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, features: Features = Features()) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents outside the held-out quarter."""
    return fit(*collect_counts(labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, sample_rows), features), features)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on) of every document."""
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return docs.where(model.column("text") >= threshold)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every document of ``source_dir``, learning from its labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
