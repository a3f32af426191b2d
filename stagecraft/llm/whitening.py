"""Whitening of embeddings with distributed block matrices.

The centred rows are cut into blocks of an MLlib ``BlockMatrix``. Its transpose times
itself gives the scatter, whose eigenvectors are found locally, as it is only as large as
the number of dimensions squared. Multiplied by the whitening matrix, the blocks give
every row's whitened components.

``BlockMatrix`` brings all pairs of blocks that add to one cell of a product into one task,
and a tall matrix has a single cell. So its blocks are dealt over a grid of ``side`` x
``side`` cells. In one layout the column of a block tells its row in this grid, in the other
its column there; the cells of the one's transpose times the other add up to the scatter.
The whitening matrix is repeated along a diagonal, which meets each block once.

Vectors become whole numbers first, so that sums, counts and each row's deviation are
exact. Rows whose vector is NULL, or holds a NULL, NaN or infinite component, take no part;
nor do vectors of another length than the most frequent one (the longer, if two are).
Repeated rows and NULL ids are kept. Components without variance can't be whitened and are
left out. An empty table gives no rows. Only the id and vector columns play a part.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from stagecraft.operators.keys import number_tuples
from stagecraft.session import new_work_dir

BLOCK_ROWS = 1024
TASK_BLOCKS = 16
COMPONENTS = 8
FLAT = 1e-12  # share of the largest variance below which a component counts as constant
SCHEMA = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def fixed_point(vector: Column, scale: int, shift: int) -> Column:
    """floor(scale * x) + shift of every component, NULL for a vector with an unusable one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long") + shift))


def numbered_vectors(vectors: DataFrame) -> DataFrame:
    """row (0, 1, ...), id and x of the rows whose vector takes part."""
    there = vectors.where(F.size("x") > 0)
    lengths = there.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return number_tuples(there.where(F.size("x") == (lengths[0] if lengths else 0)), ["id"], "row", 0, "long", carry=["x"]).df


def deviation(x: str, n: int, sums: list[int]) -> Column:
    """Exact sum over the dimensions of (n * x - sum)^2, NULL where no long can hold it.

    With sum = n * q + r it is n^2 * sum((x - q)^2) - 2 * n * sum((x - q) * r) + sum(r^2),
    whose own sums stay small.
    """
    parts = F.array(*[F.struct(F.lit(s // n).alias("q"), F.lit(s % n).alias("r")) for s in sums])
    total = lambda term: F.aggregate(F.zip_with(x, parts, term), F.lit(0).cast("long"), lambda a, b: a + b).cast("decimal(19,0)")
    whole = lambda value: F.lit(str(value)).cast("decimal(38,0)")
    squares = total(lambda v, p: (v - p["q"]) * (v - p["q"]))
    mixed = total(lambda v, p: (v - p["q"]) * p["r"])
    terms = (whole(n * n) * squares).cast("decimal(38,0)") - (whole(2 * n) * mixed).cast("decimal(38,0)") + whole(sum((s % n) ** 2 for s in sums))
    return terms.cast("decimal(38,0)").try_cast("long")


def centred_blocks(rows: DataFrame, means: np.ndarray) -> DataFrame:
    """(block, size, cells): the centred rows, ``BLOCK_ROWS`` a block, column by column."""

    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), -1) - means
        return pa.table({"block": table["block"][:1], "size": pa.array([len(table)]), "cells": pa.array([x.tobytes("F")], pa.binary())})

    block = F.floor(F.col("row") / BLOCK_ROWS).alias("block")
    return rows.select(block, "row", "x").groupBy("block").applyInArrow(cut, "block long, size long, cells binary")


def block_matrix(blocks: DataFrame, dimensions: int, side: int, across: bool) -> BlockMatrix:
    """The blocks below each other, each in the column of its row or column in the grid of cells."""

    def place(row) -> tuple[tuple[int, int], DenseMatrix]:
        column = row.block % side if across else row.block // side % side
        return (row.block, column), DenseMatrix(row.size, dimensions, np.frombuffer(row.cells))

    count = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    return BlockMatrix(blocks.rdd.map(place), BLOCK_ROWS, dimensions, count * BLOCK_ROWS, side * dimensions)


def whiten(vectors: DataFrame, folder: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of whole-numbered vectors (id, x), fitted on all of them.

    Returns for each row and component (from 1, by falling variance): id, component, n,
    deviation, whitened, explained (share of all variance) and identity_error, the largest
    absolute entry of the whitened components' covariance minus the identity. Tables
    between go to ``folder``.
    """
    spark = vectors.sparkSession
    rows = numbered_vectors(vectors)
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return spark.createDataFrame([], SCHEMA)
    n, totals = sums[0].n, [row.total for row in sums]
    means = np.array([total // n + total % n / n for total in totals])
    dimensions = len(totals)
    centred_blocks(rows, means).write.parquet(f"{folder}/blocks")
    cells = -(-n // (BLOCK_ROWS * TASK_BLOCKS))
    side = math.isqrt(cells - 1) + 1
    blocks = spark.read.parquet(f"{folder}/blocks").repartition(side * side, "block")
    down, over = (block_matrix(blocks, dimensions, side, across) for across in (False, True))
    products = down.transpose().multiply(over).blocks
    scatter = products.map(lambda block: block[1].toArray()).treeReduce(np.add)
    variances, axes = np.linalg.eigh(scatter / n)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > FLAT * max(variances.max(), 0)]
    if not len(order):
        return spark.createDataFrame([], SCHEMA)
    whitening = axes[:, order] / np.sqrt(variances[order])
    diagonal = [((i, i), DenseMatrix(*whitening.shape, whitening.ravel("F"))) for i in range(side)]
    turn = BlockMatrix(spark.sparkContext.parallelize(diagonal), dimensions, len(order), side * dimensions, side * len(order))

    def spread(block: tuple[tuple[int, int], DenseMatrix]) -> list[tuple]:
        first = block[0][0] * BLOCK_ROWS
        return [(first + i, *values) for i, values in enumerate(block[1].toArray().tolist())]

    names = [f"w{i}" for i in range(len(order))]
    schema = StructType([StructField("row", LongType()), *[StructField(name, DoubleType()) for name in names]])
    spark.createDataFrame(over.multiply(turn).blocks.flatMap(spread), schema).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    covariance = whitened.agg(*[F.covar_pop(a, b) for a, b in pairs]).first()
    error = max(abs(value - (a == b)) for value, (a, b) in zip(covariance, pairs))
    explained = variances[order] / np.trace(scatter / n)
    each = F.array(*[
        F.struct(F.lit(i + 1).alias("component"), F.col(name).alias("whitened"), F.lit(float(explained[i])).alias("explained"))
        for i, name in enumerate(names)
    ])
    found = rows.select("row", "id", deviation("x", n, totals).alias("deviation")).join(whitened, "row")
    return found.select("id", "deviation", F.inline(each)).select(
        "id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(float(error)).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, source_dir: str, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """The first whitened components of every embedding of ``source_dir``."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), fixed_point(F.col("embedding"), scale, shift).alias("x"))
    return whiten(vectors, new_work_dir(spark, "whitening")).withColumnRenamed("id", "vec_id")
