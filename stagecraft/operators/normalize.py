"""Normalization operators: dimensions, sub-entities, unknown members, placeholders, facts.

They are generic over table specs; the retail model in :mod:`stagecraft.plans.model`
is only configuration for them. Every step is a lazy DataFrame transformation, so a
whole load compiles to one plan per output table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.functions.columns import flag_to_boolean
from stagecraft.sources.tables import conform
from stagecraft.spec import TableSpec


def extract_dimension(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per key with its attributes (distinct tuples)."""
    return df.select(key, *attributes).distinct()


def split_subentity(df: DataFrame, key: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Move ``columns`` to their own table, leaving only ``key`` in the parent.

    The dimension is de-duplicated, so entities shared by several parent rows (a
    household's address) are held once.
    """
    return df.drop(*columns), extract_dimension(df, key, columns)


def conform_dimension(df: DataFrame, spec: TableSpec, flags: Mapping[str, str] | None = None) -> DataFrame:
    """Select the spec's columns, converting text flags to booleans by exact token match."""
    flags = dict(flags or {})
    converted = df.select(
        *[flag_to_boolean(F.col(c), flags[c]).alias(c) if c in flags else F.col(c) for c in spec.names]
    )
    return conform(converted, spec)


def _literal_row(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """A one-row frame with df's schema, built from literals cast to each column's type."""
    spark = df.sparkSession
    exprs = [F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    return spark.range(1).select(*exprs)


def add_unknown_member(dimension: DataFrame, key: str, key_value: object, defaults: Mapping[str, object]) -> DataFrame:
    """Add the placeholder row ``key = key_value`` unless the dimension already has that key."""
    row = _literal_row(dimension, {key: key_value, **defaults})
    existing = dimension.select(F.col(key).alias("__existing")).where(F.col("__existing") == F.lit(key_value))
    missing = row.join(existing, row[key] == existing["__existing"], "left_anti")
    return dimension.unionByName(missing)


def infer_missing_members(
    dimension: DataFrame, fact: DataFrame, on: str, defaults: Mapping[str, object], fact_on: str | None = None
) -> DataFrame:
    """Placeholder dimension rows for every non-NULL fact key the dimension lacks.

    Returns only the new rows. The fact side is reduced to distinct keys before the
    anti-join, so a hot key contributes one row to the shuffle. The distinct keys of both
    sides are dealt out alike, so they are merged where they are and never broadcast.
    """
    fact_on = fact_on or on
    used = fact.where(F.col(fact_on).isNotNull()).select(F.col(fact_on).alias(on)).distinct()
    known = dimension.select(F.col(on).alias("__known")).distinct()
    orphans = used.hint("merge").join(known, used[on] == known["__known"], "left_anti")
    return orphans.select(
        *[(F.col(on) if f.name == on else F.lit(defaults[f.name])).cast(f.dataType).alias(f.name) for f in dimension.schema.fields]
    )


def placeholder_members(keys: DataFrame, spec: TableSpec, key: str, defaults: Mapping[str, object]) -> DataFrame:
    """One placeholder row of ``spec`` per key value in ``keys``, other columns from ``defaults``."""
    return keys.select(
        *[(F.col(key) if c.name == key else F.lit(defaults[c.name])).cast(c.data_type).alias(c.name) for c in spec.columns]
    )


def load_fact(df: DataFrame, spec: TableSpec, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Fact rows with the spec's columns: ``renames`` maps target column to source column."""
    renames = dict(renames or {})
    return conform(df.select(*[F.col(renames.get(c, c)).alias(c) for c in spec.names]), spec)
