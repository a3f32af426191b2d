"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star operations (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) until the edge set stops changing.
At that point every component is a star around its smallest node, which becomes the
component label. Each round is a few joins and aggregations over edges; the edge set
is checkpointed every round so lineage stays short, and the number of rounds grows
with the logarithm of the component diameter, not with the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stagecraft.session import checkpoint_root


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as (u, v) with u < v, self-loops dropped, duplicates removed."""
    return (
        edges.select(F.least(F.col(a), F.col(b)).alias("u"), F.greatest(F.col(a), F.col(b)).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of x to the smallest node around x."""
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(e.select(F.col("v").alias("x"), F.col("u").alias("y")))
    smallest = both.groupBy("x").agg(F.min("y").alias("lowest")).select("x", F.least("x", "lowest").alias("m"))
    linked = both.join(smallest, "x").where(F.col("y") > F.col("x"))
    return _canonical(linked.select("y", "m"), "y", "m")


def _small_star(e: DataFrame) -> DataFrame:
    """Link v and all its smaller neighbours to the smallest of them."""
    smallest = e.groupBy("v").agg(F.min("u").alias("m"))
    linked = e.join(smallest, "v")
    neighbours = linked.select(F.col("u").alias("a"), F.col("m").alias("b"))
    centre = smallest.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(neighbours.unionByName(centre), "a", "b")


def _fingerprint(e: DataFrame) -> Row:
    """Count and two 64-bit hashes of the distinct edges: tells a change without a join."""
    return e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u", F.lit(1)))).first()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that has at least one edge; component is the smallest node."""
    checkpoint_root(edges.sparkSession)
    e = _canonical(edges, src, dst).checkpoint(eager=True)
    before = _fingerprint(e)
    while True:
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    members = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    centres = e.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return members.unionByName(centres).distinct()
