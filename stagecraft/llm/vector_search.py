"""Exact top-k search by inner product, pruned with statistics of vector segments.

Each vector is cut into a few segments with a mean and a standard deviation. They give a
lower bound on the distance of two vectors, |q - x|^2 >= sum of n ((mq - mx)^2 + (sq - sx)^2),
which for the inner product is the upper bound sum of n (mq mx + sq sx). Bounds from few
segments discard candidates first, finer ones discard more, and exact products decide
among the survivors. Nothing is approximated: a candidate goes only if its bound is below
the k-th best exact score already found.

Vectors and queries are dealt into blocks by their id, every block of queries meets every
block of vectors, and each meeting sends on k rows a query. Vectors that are NULL or hold
a NULL, NaN or infinite component take no part, nor do NULL ids. Vectors are compared
only with those of the same length. Repeated rows of an id count once, with their
smallest vector. A query with fewer candidates than k gets them all. An empty
table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENTS = (4, 16)
VECTOR_BLOCK = 8192
QUERY_BLOCK = 2048
CHUNK = 32


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations, whose inner products bound those of the vectors."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges[:-1], edges[1:])]
    return np.concatenate([np.stack([np.sqrt(p.shape[1]) * p.mean(1), np.sqrt(p.shape[1]) * p.std(1)], 1) for p in parts], 1)


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The k best (query, vector, score) of one block, ties to smaller ids, own rows left out."""
    order = np.argsort(vector_ids)
    vectors, vector_ids = vectors[order], vector_ids[order]
    peak = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    exact = np.float64 if peak < 2**53 else np.int64
    exact_queries, exact_vectors = queries.astype(exact), vectors.astype(exact)
    levels = [(segment_statistics(queries.astype(float), n), segment_statistics(vectors.astype(float), n)) for n in SEGMENTS]
    slack = 1e-9 * peak + 1e-6
    found = []
    for at in range(0, len(queries), CHUNK):
        part = slice(at, at + CHUNK)
        own = query_ids[part, None] == vector_ids
        left = np.arange(len(vectors))
        floor = np.full(len(own), -np.inf)
        for of_queries, of_vectors in levels:
            bounds = of_queries[part] @ of_vectors[left].T
            bounds[own[:, left]] = -np.inf
            if len(left) > 4 * k:
                best = np.argpartition(-bounds, k - 1, axis=1)[:, :k]
                scores = np.einsum("qd,qkd->qk", exact_queries[part], exact_vectors[left[best]]).astype(float)
                scores[np.isneginf(np.take_along_axis(bounds, best, 1))] = -np.inf
                floor = np.maximum(floor, scores.min(1))
            left = left[(bounds >= floor[:, None] - slack).any(0)]
        scores = exact_queries[part] @ exact_vectors[left].T
        for query, row, mine in zip(query_ids[part], scores, own[:, left]):
            others = np.flatnonzero(~mine)
            if len(others) > k:
                others = others[row[others] >= np.partition(row[others], -k)[-k]]
            for i in others[np.argsort(-row[others], kind="stable")[:k]]:
                found.append((int(query), int(vector_ids[left[i]]), int(row[i])))
    return found


def usable(vectors: DataFrame, key: str, vector: Column) -> DataFrame:
    """(id, vector) of the rows that take part, one row an id."""
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(key).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & good)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def fixed_point(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component as a double, so that products can be exact."""
    return F.transform(vector, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale).cast("double")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query among the other vectors.

    Both inputs hold (id, vector) with whole-numbered components, as ``usable`` returns
    them. Returns query_id, rank, vec_id and score.
    """
    n_vectors, n_queries = (-(-df.count() // size) or 1 for df, size in ((vectors, VECTOR_BLOCK), (queries, QUERY_BLOCK)))
    length = F.size("vector").alias("length")
    of_vectors = F.pmod(F.xxhash64("id"), F.lit(n_vectors)).alias("vector_block")
    of_queries = F.pmod(F.xxhash64("id"), F.lit(n_queries)).alias("query_block")
    every = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    keys = ["length", "vector_block", "query_block"]
    left = queries.select("id", "vector", length, of_queries, every(n_vectors, "vector_block")).groupBy(*keys)
    right = vectors.select("id", "vector", length, of_vectors, every(n_queries, "query_block")).groupBy(*keys)

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        return flat.astype(np.int64).reshape(len(table), -1), table["id"].to_numpy()

    def meet(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = block_top_k(*matrix(asked), *matrix(there), k) if len(asked) and len(there) else []
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = left.cogroup(right).applyInArrow(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """For each ``every``-th embedding of ``source_dir``, the k others with the highest product."""
    vectors = usable(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", fixed_point("embedding", scale))
    return top_k(vectors, vectors.where(F.col("id") % every == 0), k)
