"""Profiling operators: missing values, stand-in tokens, keys, duplicates, dependencies.

Per-column measures of one table are computed in a single aggregation (one scan,
partial aggregation on every executor, one small row per partition shuffled) and
then turned into one row per column. Keyed measures group once by their key; hot
keys are collapsed by map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from stagecraft.functions.columns import (
    count_where,
    has_edge_whitespace,
    is_missing,
    is_whitespace_only,
)
from stagecraft.functions.text import folded
from stagecraft.operators.keys import number_tuples


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def explode_entries(df: DataFrame, entries: Sequence[Column]) -> DataFrame:
    """Turn a (usually one-row) aggregate into one row per struct entry."""
    if not entries:
        raise ValueError("nothing to unpivot")
    return df.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --- missing values and stand-in tokens -----------------------------------------------


def missing_value_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, missing) for every column holding NULL or, in text, ''.

    One aggregate per table instead of one filtered scan per column.
    """
    frames = []
    for name, df in tables.items():
        agg = df.agg(*[count_where(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)])
        entries = [
            F.struct(F.lit(name).alias("table_name"), F.lit(c.lower()).alias("column_name"), F.col(f"m{i}").alias("missing"))
            for i, c in enumerate(df.columns)
        ]
        frames.append(explode_entries(agg, entries))
    return _union(frames).where(F.col("missing") > 0)


def placeholder_audit(tables: Mapping[str, DataFrame], tokens: Sequence[str] = ("n/a",)) -> DataFrame:
    """(table_name, column_name, token, occurrences) for exact token matches in text columns."""
    frames = []
    for name, df in tables.items():
        cols = text_columns(df)
        if not cols:
            continue
        pairs = [(c, t) for c in cols for t in tokens]
        agg = df.agg(*[count_where(F.col(c) == F.lit(t)).alias(f"p{i}") for i, (c, t) in enumerate(pairs)])
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c.lower()).alias("column_name"),
                F.lit(t).alias("token"),
                F.col(f"p{i}").alias("occurrences"),
            )
            for i, (c, t) in enumerate(pairs)
        ]
        frames.append(explode_entries(agg, entries))
    return _union(frames).where(F.col("occurrences") > 0)


def infer_nullability(tables: Mapping[str, DataFrame], tokens: Sequence[str] = ("n/a",)) -> DataFrame:
    """Per column: NULLs, empty strings and stand-in tokens, and whether the target is nullable.

    ``empties`` and ``tokens`` are NULL for non-text columns, where they cannot occur.
    """
    frames = []
    for name, df in tables.items():
        texts = set(text_columns(df))
        aggs = []
        for i, c in enumerate(df.columns):
            aggs.append(count_where(F.col(c).isNull()).alias(f"n{i}"))
            if c in texts:
                aggs.append(count_where(F.col(c) == F.lit("")).alias(f"e{i}"))
                aggs.append(count_where(F.col(c).isin(list(tokens))).alias(f"t{i}"))
        agg = df.agg(*aggs)
        none = F.lit(None).cast("bigint")
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c.lower()).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                (F.col(f"e{i}") if c in texts else none).alias("empties"),
                (F.col(f"t{i}") if c in texts else none).alias("tokens"),
            )
            for i, c in enumerate(df.columns)
        ]
        frames.append(explode_entries(agg, entries))
    out = _union(frames)
    return out.withColumn(
        "nullable",
        (F.col("nulls") > 0) | (F.coalesce(F.col("empties"), F.lit(0)) > 0) | (F.coalesce(F.col("tokens"), F.lit(0)) > 0),
    )


def blank_kinds(tables: Mapping[str, DataFrame], token: str = "n/a") -> DataFrame:
    """Per text column: NULL, '', white-space-only, the token, and other edge-spaced values."""
    frames = []
    for name, df in tables.items():
        aggs, entries = [], []
        for i, c in enumerate(text_columns(df)):
            v = F.col(c)
            ws = is_whitespace_only(v)
            aggs += [
                count_where(v.isNull()).alias(f"n{i}"),
                count_where(v == F.lit("")).alias(f"e{i}"),
                count_where(ws).alias(f"w{i}"),
                count_where(v == F.lit(token)).alias(f"t{i}"),
                count_where(~ws & (v != F.lit("")) & (v != F.lit(token)) & has_edge_whitespace(v)).alias(f"s{i}"),
            ]
            entries.append(
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c.lower()).alias("column_name"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"e{i}").alias("empties"),
                    F.col(f"w{i}").alias("whitespace_only"),
                    F.col(f"t{i}").alias("na_tokens"),
                    F.col(f"s{i}").alias("edge_spaces"),
                )
            )
        if entries:
            frames.append(explode_entries(df.agg(*aggs), entries))
    return _union(frames)


def flag_values(df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Every raw value of each text flag with its count and exact-match boolean."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in flags]
    long = df.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    converted = None
    for c, token in flags.items():
        branch = F.when(F.col("column_name") == F.lit(c), F.col("value") == F.lit(token))
        converted = branch if converted is None else converted.when(F.col("column_name") == F.lit(c), F.col("value") == F.lit(token))
    return counted.withColumn("converted", converted)


def text_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text values that only differ in case, edge white space or Unicode form.

    Distinct values are counted by Spark first, so the Unicode folding UDF only sees
    each column's distinct values, never the rows.
    """
    frames = []
    for name, df in tables.items():
        cols = text_columns(df)
        if not cols:
            continue
        entries = [F.struct(F.lit(c.lower()).alias("column_name"), F.col(c).alias("value")) for c in cols]
        long = df.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*").where(F.col("value").isNotNull())
        frames.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name)))
    values = _union(frames).withColumn("normalized", folded(F.col("value")))
    grouped = values.groupBy("table_name", "column_name", "normalized").agg(
        F.sort_array(F.collect_list("value")).alias("raw_values"),
        F.sum("rows").cast("bigint").alias("rows"),
    )
    return grouped.where(F.size("raw_values") > 1).select("table_name", "column_name", "normalized", "raw_values", "rows")


# --- per-column cardinality -------------------------------------------------------------


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact rows, non-NULL and distinct non-NULL values of every column.

    Each column's distinct values are counted by its own de-duplicating aggregation
    over a one-column projection. Parquet is columnar, so the single-column scans
    together read the same bytes as one scan of the table, values keep their native
    type (text byte for byte), and map-side partial aggregation shrinks each column
    before its shuffle. Row and non-NULL counts come from one more aggregation.
    """
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
        counts_long = explode_entries(
            counts,
            [
                F.struct(F.lit(c.lower()).alias("column_name"), F.col("rows").alias("rows"), F.col(f"c{i}").alias("non_null"))
                for i, c in enumerate(df.columns)
            ],
        )
        distinct = _union(
            [
                df.select(F.col(c).alias("__v")).where(F.col("__v").isNotNull()).distinct()
                .agg(F.count(F.lit(1)).alias("distinct_values"))
                .select(F.lit(c.lower()).alias("column_name"), "distinct_values")
                for c in df.columns
            ]
        )
        joined = counts_long.join(distinct, "column_name", "left").select(
            F.lit(name).alias("table_name"),
            "column_name",
            "rows",
            "non_null",
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        )
        frames.append(joined)
    return _union(frames)


def _sketch_input(df: DataFrame, name: str) -> Column:
    """A value the HLL sketch accepts, one-to-one with the column's values.

    Integers go in as they are. Everything else goes in as text with a fixed first
    character, because the sketch ignores empty strings and '' is a real value here.
    """
    if isinstance(df.schema[name].dataType, (IntegerType, LongType)):
        return F.col(name)
    return F.concat(F.lit("v"), F.col(name).cast("string"))


def approx_cardinality(tables: Mapping[str, DataFrame], lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog distinct estimates per column in one pass, with no shuffle of values.

    Each column gets an HLL sketch of 2**lg_config_k buckets (standard error about
    0.4% at the default 16); sketches merge across partitions, so the cost is one
    scan and a few kilobytes per column and partition, whatever the cardinality.
    """
    frames = []
    for name, df in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_config_k)).alias(f"a{i}") for i, c in enumerate(df.columns)],
        )
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c.lower()).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"a{i}").cast("bigint").alias("approx_distinct"),
            )
            for i, c in enumerate(df.columns)
        ]
        frames.append(explode_entries(agg, entries))
    return _union(frames)


# --- keys and duplicates ------------------------------------------------------------


def key_uniqueness(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Row count against distinct non-NULL key count; unique only when they are equal."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(column)).alias("distinct_count"),
        count_where(F.col(column).isNull()).alias("null_count"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "row_count",
        "distinct_count",
        "null_count",
        (F.col("distinct_count") == F.col("row_count")).alias("is_unique"),
    )


def duplicate_rows(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, distinct rows, repeated distinct rows and surplus copies (NULL equals NULL).

    Rows are compared by 128 bits of hashes, so that a task does not hold all its rows.
    """
    cols = list(columns or df.columns)
    row = [*[F.col(c).isNull() for c in cols], *cols]
    groups = df.groupBy(F.xxhash64(*row).alias("h"), F.xxhash64(F.lit(1), *row).alias("g")).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        count_where(F.col("n") > 1).alias("repeated_groups"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        "repeated_groups",
        (F.col("rows") - F.col("distinct_rows")).alias("surplus_rows"),
    )


def candidate_key(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Test one column set as a key: distinct tuples (NULL equals NULL) and NULL rows."""
    cols = list(columns)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), count_where(any_null).alias("nulls"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(cols)).alias("key_columns"),
        "row_count",
        "distinct_count",
        "null_rows",
        ((F.col("distinct_count") == F.col("row_count")) & (F.col("null_rows") == 0)).alias("is_key"),
    )


def candidate_keys(tables: Mapping[str, DataFrame], candidates: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    return _union([candidate_key(tables[t], t, cols) for t, cols in candidates])


def dependency_check(df: DataFrame, determinant: Sequence[str], dependents: Sequence[str]) -> DataFrame:
    """Groups of the determinant holding more than one distinct dependent tuple.

    NULL is a value on both sides. Two grouping steps, each with map-side partial
    aggregation, so a hot determinant value never reaches one task as raw rows.
    Output: determinant columns, ``variants`` and ``rows``.
    """
    det, dep = list(determinant), list(dependents)
    per_variant = df.groupBy(*det, *dep).agg(F.count(F.lit(1)).alias("n"))
    per_group = per_variant.groupBy(*det).agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("rows"))
    return per_group.where(F.col("variants") > 1)


def key_variants(df: DataFrame, key: str, attributes: Sequence[str], position: str = "position") -> DataFrame:
    """Each distinct (key, attributes) tuple with its rank in sort order and its row count."""
    cols = [key, *attributes]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    numbered = number_tuples(counted, cols, position, carry=["rows"])
    return numbered.df.select(position, *cols, "rows")


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child key values the parent lacks, with the child rows carrying each.

    Set difference with NULL matching NULL (SQL EXCEPT). The child side is aggregated
    to one row per key before the anti-join, so a hot key costs one row, not millions.
    """
    parent_key = parent_key or key
    used = child.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("rows"))
    known = parent.select(F.col(parent_key).alias("__parent_key")).distinct()
    return used.join(known, used[key].eqNullSafe(known["__parent_key"]), "left_anti")


@dataclass(frozen=True)
class Dependency:
    determinant: tuple[str, ...]
    dependents: tuple[str, ...]


def normal_form_report(df: DataFrame, table_name: str, key: Sequence[str], dependency: Dependency) -> DataFrame:
    """First, second and third normal form verdicts, by rule and as observed.

    * 1NF: no composite fields (none are declared) and no fully repeated rows.
    * 2NF: 1NF, and the key is never NULL, never repeated and has one column.
    * 3NF by rule: 2NF and the suspected dependency is not assumed to hold; a
      dependency whose determinant is not the key is a transitive dependency.
    * 3NF as observed: 2NF and the data breaks the suspected dependency.
    """
    key = list(key)
    surplus = duplicate_rows(df, table_name).select("table_name", "surplus_rows")
    key_check = candidate_key(df, table_name, key).select("table_name", F.col("is_key").alias("key_is_unique"))
    breaks = dependency_check(df, dependency.determinant, dependency.dependents).agg(F.count(F.lit(1)).alias("broken_groups"))
    dep = breaks.select(F.lit(table_name).alias("table_name"), (F.col("broken_groups") == 0).alias("dependency_holds"))
    determinant_is_key = set(dependency.determinant) >= set(key)
    single_column = len(key) == 1
    out = surplus.join(key_check, "table_name").join(dep, "table_name")
    first_nf = F.col("surplus_rows") == 0
    second_nf = first_nf & F.col("key_is_unique") & F.lit(single_column)
    return out.select(
        "table_name",
        "key_is_unique",
        "surplus_rows",
        first_nf.alias("first_nf"),
        second_nf.alias("second_nf"),
        "dependency_holds",
        (second_nf & F.lit(determinant_is_key)).alias("third_nf_by_rule"),
        (second_nf & ~F.col("dependency_holds")).alias("third_nf_observed"),
    )


def reconcile_counts(checks: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """One row per label comparing a one-value ``actual`` frame with an ``expected`` one."""
    frames = []
    none = F.lit(None).cast("bigint")
    for label, actual, expected in checks:
        a = actual.select(F.lit(label).alias("label"), F.col(actual.columns[0]).cast("bigint").alias("actual"), none.alias("expected"))
        e = expected.select(F.lit(label).alias("label"), none.alias("actual"), F.col(expected.columns[0]).cast("bigint").alias("expected"))
        frames += [a, e]
    out = _union(frames).groupBy("label").agg(F.max("actual").alias("actual"), F.max("expected").alias("expected"))
    return out.withColumn("ok", F.col("actual") == F.col("expected"))
