"""Column expressions shared by the profiling, constraint and load operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Text is always compared byte for byte: nothing here trims, folds case or normalizes
Unicode unless its name says so.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that count as white space for blank and edge-space profiling.
WHITESPACE_CHARS = " \t\r\n"


def is_blank(column: Column) -> Column:
    """NULL or exactly the empty string; ' ' is not blank."""
    return column.isNull() | (column == F.lit(""))


def is_missing(df: DataFrame, name: str) -> Column:
    """A missing value: NULL, or '' in a text column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        return is_blank(c)
    return c.isNull()


def is_whitespace_only(column: Column) -> Column:
    """Non-empty and made only of space, tab, carriage return or line feed."""
    return (F.length(column) > 0) & (F.translate(column, WHITESPACE_CHARS, "") == F.lit(""))


def has_edge_whitespace(column: Column) -> Column:
    """Starts or ends with space, tab, carriage return or line feed."""
    chars = list(WHITESPACE_CHARS)
    return F.substring(column, 1, 1).isin(chars) | F.substring(column, -1, 1).isin(chars)


def flag_to_boolean(column: Column, true_token: str) -> Column:
    """Exact, case-sensitive match with the token: 'y' is false and NULL stays NULL.

    A cast would differ: Spark casts 'y' and 'yes' to true.
    """
    return column == F.lit(true_token)


def trimmed_length(column: Column) -> Column:
    """Length in code points after dropping trailing spaces, as a varchar limit counts it."""
    return F.length(F.rtrim(column))


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Ascending order with NULL after every value; strings compare by code point."""
    return [F.col(c).asc_nulls_last() for c in columns]


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str], right_columns: Sequence[str] | None = None) -> Column:
    """Join condition matching NULL with NULL on every listed column."""
    right_columns = list(right_columns or columns)
    cond = None
    for lc, rc in zip(columns, right_columns):
        part = left[lc].eqNullSafe(right[rc])
        cond = part if cond is None else cond & part
    return cond


def plain_match(left: DataFrame, right: DataFrame, columns: Sequence[str], right_columns: Sequence[str] | None = None) -> Column:
    """Join condition with SQL equality: a NULL on either side never matches."""
    right_columns = list(right_columns or columns)
    cond = None
    for lc, rc in zip(columns, right_columns):
        part = left[lc] == right[rc]
        cond = part if cond is None else cond & part
    return cond


def any_differs(left_columns: Sequence[Column], right_columns: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL and '' different from NULL."""
    cond = F.lit(False)
    for lc, rc in zip(left_columns, right_columns):
        cond = cond | ~lc.eqNullSafe(rc)
    return cond


def count_where(condition: Column) -> Column:
    """Rows where the condition is true, as a bigint that is 0 on empty input."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("bigint"), F.lit(0).cast("bigint"))
