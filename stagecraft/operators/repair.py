"""Corrections that make a broken dependency hold with the fewest changed rows.

Rows that agree on the determinant form a group, and the values that most of them carry
replace the others. Groups are reduced to counts before they are shuffled, so a frequent
determinant costs no more than a rare one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.functions.columns import is_missing, null_safe_match
from stagecraft.operators.profile import Dependency


def proposed_values(df: DataFrame, dependency: Dependency) -> DataFrame:
    """For every determinant and other tuple found with it, the tuple proposed instead.

    Columns: those of the dependency as found, ``to_<dependent>`` for the proposal, ``rows``
    that carry the found tuple and ``proposed_rows`` that carry the proposed one. A tuple with
    a missing value (NULL or '') is proposed only if the group has no other; among equally
    frequent ones the first in ascending order is, NULL last.
    """
    determinant, dependents = list(dependency.determinant), list(dependency.dependents)
    counted = df.groupBy(*determinant, *dependents).agg(F.count("*").alias("rows"))
    incomplete = reduce(Column.__or__, [is_missing(df, c) for c in dependents])
    order = [F.struct(F.col(c).isNull().alias("absent"), F.col(c).alias("value")).alias(c) for c in dependents]
    best = counted.groupBy(*determinant).agg(
        F.min(F.struct(incomplete.alias("incomplete"), (-F.col("rows")).alias("fewer"), *order)).alias("best"), F.count("*").alias("tuples")
    )
    broken = best.where("tuples > 1").select(
        *[F.col(c).alias(f"__{c}") for c in determinant], *[F.col(f"best.{c}.value").alias(f"to_{c}") for c in dependents],
        (-F.col("best.fewer")).alias("proposed_rows"),
    )
    found = counted.join(broken, null_safe_match(counted, broken, determinant, [f"__{c}" for c in determinant]))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"to_{c}")) for c in dependents])
    return found.where(~same).drop(*[f"__{c}" for c in determinant])


def apply_proposals(df: DataFrame, dependency: Dependency, proposals: DataFrame) -> DataFrame:
    """The table with the proposed values in place of those found; other rows stay as they are."""
    on = [*dependency.determinant, *dependency.dependents]
    changes = proposals.select(F.lit(True).alias("__change"), *[F.col(c).alias(f"__{c}") for c in on], *[f"to_{c}" for c in dependency.dependents])
    joined = df.join(changes, null_safe_match(df, changes, on, [f"__{c}" for c in on]), "left")
    return joined.select(*[F.when(F.col("__change"), F.col(f"to_{c}")).otherwise(F.col(c)).alias(c) if c in dependency.dependents else F.col(c) for c in df.columns])
