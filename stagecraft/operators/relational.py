"""Relational building blocks: projections, filters, joins, set operations, sorts.

Each is a thin, declarative composition of DataFrame calls so Catalyst keeps full
freedom: filters and projections reach the Parquet scan, equalities become hash-join
keys, and set differences become anti-joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.functions.columns import ascending_nulls_last, is_blank


class DuplicateMatchError(ValueError):
    """An update source holds several rows for one target key."""


# --- projections and filters -------------------------------------------------------


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows where the column equals the value; reaches the scan as a pushed filter."""
    return df.where(F.col(column) == F.lit(value))


def filter_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def filter_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text is NULL or exactly ''; nothing is trimmed."""
    return df.where(is_blank(F.col(column)))


def add_column_default(df: DataFrame, name: str, dtype: str, default: object) -> DataFrame:
    """Append a column filled with a typed default value."""
    return df.withColumn(name, F.lit(default).cast(dtype))


# --- aggregates ------------------------------------------------------------------


# --- sorts and set operations ------------------------------------------------------


def order_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Global ascending sort, NULL last, strings by code point."""
    return df.orderBy(*ascending_nulls_last(columns))


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """SQL EXCEPT: distinct left rows absent from right, NULL matching NULL."""
    return left.subtract(right)


# --- joins ---------------------------------------------------------------------------


def conflict_pairs(
    df: DataFrame,
    same: Sequence[str],
    differs: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Ordered row pairs equal on ``same`` and different on ``differs``, SQL-style.

    Equivalent to the self-join ``a.same = b.same and a.differs != b.differs`` (a NULL
    in any compared column on either side excludes the pair), but never builds the
    equal-value pairs: it first pairs up the distinct ``differs`` values of each group,
    then expands only those value pairs to row pairs, so the work is bounded by the
    output. Output: the ``same`` columns, then ``left_``/``right_`` copies of
    ``carry`` and ``differs``.
    """
    comparable = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*same, differs]]))
    rows = comparable.select(*same, differs, *carry)
    values = rows.select(*same, differs).distinct()
    lv = values.select(*[F.col(c).alias(f"__g_{c}") for c in same], F.col(differs).alias("__lv"))
    rv = values.select(*[F.col(c).alias(f"__h_{c}") for c in same], F.col(differs).alias("__rv"))
    value_pairs = lv.join(
        rv, reduce(lambda a, b: a & b, [lv[f"__g_{c}"] == rv[f"__h_{c}"] for c in same]) & (lv["__lv"] != rv["__rv"])
    ).select(*[F.col(f"__g_{c}").alias(c) for c in same], "__lv", "__rv")
    left = rows.select(*[F.col(c).alias(f"__l_{c}") for c in [*same, differs, *carry]])
    right = rows.select(*[F.col(c).alias(f"__r_{c}") for c in [*same, differs, *carry]])
    with_left = value_pairs.join(
        left,
        reduce(lambda a, b: a & b, [value_pairs[c] == left[f"__l_{c}"] for c in same])
        & (value_pairs["__lv"] == left[f"__l_{differs}"]),
    )
    both = with_left.join(
        right,
        reduce(lambda a, b: a & b, [with_left[c] == right[f"__r_{c}"] for c in same])
        & (with_left["__rv"] == right[f"__r_{differs}"]),
    )
    return both.select(
        *[F.col(c) for c in same],
        *[F.col(f"__l_{c}").alias(f"left_{c}") for c in carry],
        *[F.col(f"__r_{c}").alias(f"right_{c}") for c in carry],
        F.col("__lv").alias(f"left_{differs}"),
        F.col("__rv").alias(f"right_{differs}"),
    )


def assert_unique_on(df: DataFrame, on: Sequence[str], what: str) -> None:
    """Raise if any key value occurs in more than one row (one small aggregation job)."""
    repeated = df.groupBy(*on).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateMatchError(f"{what}: key {dict(zip(on, repeated[0][: len(on)]))} matches several rows")


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, str],
    null_safe: bool = False,
) -> DataFrame:
    """``UPDATE target SET a = source.b FROM source WHERE target.k = source.k``.

    Matched rows take the assigned values (NULL included); other rows keep theirs, and
    the row count never changes. A source with several rows for one key would make
    the result depend on which match wins, so it is refused. With ``null_safe=False``
    a NULL key never matches, exactly as SQL equality.
    """
    assert_unique_on(source, on, "update source")
    src = source.select(
        *[F.col(k).alias(f"__k_{k}") for k in on],
        *[F.col(s).alias(f"__v_{t}") for t, s in assignments.items()],
        F.lit(True).alias("__matched"),
    )
    cond = None
    for k in on:
        part = target[k].eqNullSafe(src[f"__k_{k}"]) if null_safe else target[k] == src[f"__k_{k}"]
        cond = part if cond is None else cond & part
    joined = target.join(src, cond, "left")
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(F.col("__matched"), F.col(f"__v_{c}")).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    return joined.select(*out)
