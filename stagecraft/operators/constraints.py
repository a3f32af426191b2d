"""Constraint checks that Parquet tables do not enforce: keys, NOT NULL, references, sizes.

Each check returns its violations as a DataFrame; an empty result means the table is
valid. :func:`validate_tables` runs all of them over a set of tables described by
:class:`~stagecraft.spec.TableSpec` and returns one row per broken rule, so a writer
can refuse to write anything when it is non-empty.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stagecraft.functions.columns import count_where, trimmed_length
from stagecraft.spec import TableSpec

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "violations"]


class ConstraintViolation(RuntimeError):
    """Raised when a table set breaks its model and nothing may be written."""

    def __init__(self, violations: list) -> None:
        self.violations = violations
        listed = "; ".join(f"{v.table_name}.{v.column_name} {v.rule}: {v.violations}" for v in violations[:20])
        super().__init__(f"{len(violations)} broken constraint(s): {listed}")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that are NULL (in any part) or occur in several rows, with their row counts."""
    key = list(key)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | any_null)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count of every listed column, zero counts included; '' is not NULL."""
    agg = df.agg(*[count_where(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)]
    return agg.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")


def check_foreign_key(child: DataFrame, parent: DataFrame, on: Sequence[str], parent_on: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose key is fully non-NULL and has no parent row.

    Rows with a NULL key are left to the NOT NULL check. The anti-join is planned by
    Spark: broadcast when adaptive execution measures a small parent, else a shuffle.
    """
    on = list(on)
    parent_on = list(parent_on or on)
    keyed = child.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on]))
    parents = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(parent_on)]).distinct()
    cond = reduce(lambda a, b: a & b, [keyed[c] == parents[f"__p{i}"] for i, c in enumerate(on)])
    return keyed.join(parents, cond, "left_anti")


def count_orphan_rows(child: DataFrame, parent: DataFrame, on: Sequence[str], parent_on: Sequence[str] | None = None) -> DataFrame:
    """One-row count of child rows whose fully non-NULL key has no parent.

    The child is first reduced to one row per key with its row count (map-side
    partial aggregation), so a key holding a large share of the rows costs one row
    in the anti-join's shuffle instead of all of its rows. Both sides are then dealt out
    by key already: broadcasting the parents would save no shuffle, but would hold all of
    their keys in the driver where the size of a compressed table looks small.
    """
    on = list(on)
    per_key = (
        child.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on]))
        .groupBy(*on)
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    missing = check_foreign_key(per_key.hint("merge"), parent, on, parent_on)
    return missing.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("violations"))


def check_type_limits(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Per text column: longest value in code points, the limit, and values over it.

    A value is over the limit when its length after dropping trailing spaces exceeds
    ``varchar(n)``, the way a SQL varchar column counts it.
    """
    cols = list(limits)
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.max(F.length(F.col(c))).cast("int").alias(f"m{i}"))
        aggs.append(count_where(trimmed_length(F.col(c)) > F.lit(limits[c])).alias(f"o{i}"))
    agg = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"m{i}").alias("max_length"),
            F.lit(limits[c]).cast("int").alias("declared_limit"),
            F.col(f"o{i}").alias("over_limit"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")


def _violation(table: str, rule: str, column: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col("violations")
    )


def validate_tables(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """One row per broken (table_name, rule, column_name) with its offending row count.

    Rules: ``primary_key`` (rows whose key is NULL or repeated), ``not_null``,
    ``foreign_key`` (child rows without a parent), ``length`` (text over its varchar
    limit after dropping trailing spaces) and ``precision`` (decimals that do not fit
    the declared precision and scale). No rows means every table is valid.
    """
    frames = []
    for name, spec in specs.items():
        df = tables[name]
        if spec.primary_key:
            pk = check_primary_key(df, spec.primary_key).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
            frames.append(_violation(name, "primary_key", ",".join(spec.primary_key), pk))
        checks = []
        for c in spec.required_columns:
            checks.append(("not_null", c, count_where(F.col(c).isNull())))
        for c, limit in spec.length_limits.items():
            checks.append(("length", c, count_where(trimmed_length(F.col(c)) > F.lit(limit))))
        for c, dtype in spec.decimal_columns.items():
            fits = F.col(c).try_cast(dtype)
            checks.append(("precision", c, count_where(F.col(c).isNotNull() & (fits.isNull() | (fits != F.col(c))))))
        if checks:
            agg = df.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
            entries = [
                F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(f"v{i}").alias("violations"))
                for i, (rule, c, _) in enumerate(checks)
            ]
            frames.append(agg.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*"))
        for fk in spec.foreign_keys:
            orphans = count_orphan_rows(df, tables[fk.parent], fk.columns, fk.parent_columns)
            frames.append(_violation(name, "foreign_key", ",".join(fk.columns), orphans))
    return _union(frames).where(F.col("violations") > 0).select(*VIOLATION_COLUMNS)


def assert_valid(violations: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if the violation report has any row."""
    found = violations.collect()
    if found:
        raise ConstraintViolation(found)


def assert_primary_key(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise if the key is NULL or repeated anywhere (one aggregation, at most a few rows back)."""
    bad = check_primary_key(df, key).limit(5).collect()
    if bad:
        raise ConstraintViolation(
            [Row(table_name=table_name, rule="primary_key", column_name=",".join(key), violations=r["rows"]) for r in bad]
        )
