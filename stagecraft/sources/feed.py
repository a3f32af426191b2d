"""Typed import of raw sale extract lines, with a reason for every rejected line.

The extracts arrive as a table of ``(file_name, line_no, line)``: one row per line of
each delivered CSV file, the header at line 1. Parsing is one projection of built-in
expressions (Java regular expressions, casts), so it runs in whole-stage codegen
with no shuffle and works unchanged on a streaming DataFrame.

Line rules:

* one trailing carriage return is dropped; the header (line 1) and lines that are
  then empty are skipped, neither valid nor rejected;
* fields split on commas outside double quotes; a quoted field may hold commas and
  ``""`` for a quote; an unquoted empty field is NULL, a quoted empty one ``''``;
  nothing is trimmed;
* a line must have exactly 12 fields in staging column order, each passing its
  column's rule; otherwise the reason is ``field_count`` (an unbalanced quote counts
  as this) or the name of the first column, in file order, that breaks its rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: a quoted field (quotes doubled inside) or an unquoted run without
# commas or quotes. Possessive throughout, so that lines of any length and number of
# fields are matched without recursion.
FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
RECORD_PATTERN = f"^(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\\z"
# Applied to the line with a comma put in front, so every match consumes a comma: an
# empty first field would otherwise be an empty match that the search steps over.
FIELD_EXTRACT_PATTERN = f",({FIELD_PATTERN})"

INTEGER_PATTERN = "^-?[0-9]+\\z"
DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
PRICE_PATTERN = "^-?[0-9]+(\\.[0-9]{1,2})?\\z"

FEED_FIELDS = [
    "transaction_id",
    "product_id",
    "customer_id",
    "transaction_date",
    "online_order",
    "order_status",
    "brand",
    "product_line",
    "product_class",
    "product_size",
    "list_price",
    "standard_cost",
]

# Longest text allowed per column, in characters.
TEXT_LIMITS = {"order_status": 16, "brand": 128, "product_line": 16, "product_class": 16, "product_size": 16}

VALID_COLUMNS = ["file_name", "line_no", *FEED_FIELDS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _decode(raw: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; an unquoted empty field is NULL."""
    return F.when(raw.startswith('"'), F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')).when(
        raw == F.lit(""), F.lit(None).cast("string")
    ).otherwise(raw)


def _integer(value: Column, dtype: str) -> tuple[Column, Column]:
    typed = value.try_cast(dtype)
    return typed, value.isNotNull() & value.rlike(INTEGER_PATTERN) & typed.isNotNull()


def _price(value: Column, required: bool) -> tuple[Column, Column]:
    typed = value.try_cast("decimal(16,2)")
    ok = value.rlike(PRICE_PATTERN) & typed.isNotNull()
    if required:
        return typed, value.isNotNull() & ok
    return typed, value.isNull() | ok


def parse_lines(feed: DataFrame) -> DataFrame:
    """Every data line with its typed fields and ``reason`` (NULL when the line is valid).

    Header lines and lines empty after dropping one carriage return are removed.
    Output columns: file_name, line_no, line, the twelve typed fields, reason.
    """
    body = strip_carriage_return(F.col("line"))
    lines = feed.select("file_name", "line_no", "line", body.alias("__body")).where(
        (F.col("line_no") != 1) & (F.col("__body") != F.lit(""))
    )
    split = lines.select(
        "file_name",
        "line_no",
        "line",
        F.col("__body").rlike(RECORD_PATTERN).alias("__well_formed"),
        F.regexp_extract_all(F.concat(F.lit(","), F.col("__body")), F.lit(FIELD_EXTRACT_PATTERN), 1).alias("__fields"),
    )
    fields = {name: _decode(F.element_at(F.col("__fields"), i + 1)) for i, name in enumerate(FEED_FIELDS)}
    raw = split.select(
        "file_name",
        "line_no",
        "line",
        (F.col("__well_formed") & (F.size("__fields") == len(FEED_FIELDS))).alias("__shape_ok"),
        *[F.when(F.size("__fields") == len(FEED_FIELDS), expr).alias(f"__v_{name}") for name, expr in fields.items()],
    )

    v = {name: F.col(f"__v_{name}") for name in FEED_FIELDS}
    typed, ok = {}, {}
    typed["transaction_id"], ok["transaction_id"] = _integer(v["transaction_id"], "bigint")
    typed["product_id"], ok["product_id"] = _integer(v["product_id"], "int")
    typed["customer_id"], ok["customer_id"] = _integer(v["customer_id"], "bigint")
    date = F.try_to_date(v["transaction_date"], "yyyy-MM-dd")
    typed["transaction_date"] = date
    ok["transaction_date"] = v["transaction_date"].isNotNull() & v["transaction_date"].rlike(DATE_PATTERN) & date.isNotNull()
    flag = F.lower(v["online_order"])
    typed["online_order"] = flag == F.lit("true")
    ok["online_order"] = v["online_order"].isNotNull() & flag.isin("true", "false")
    for name, limit in TEXT_LIMITS.items():
        typed[name] = v[name]
        within = F.length(v[name]) <= F.lit(limit)
        ok[name] = (v[name].isNotNull() & within) if name == "order_status" else (v[name].isNull() | within)
    typed["list_price"], ok["list_price"] = _price(v["list_price"], required=True)
    typed["standard_cost"], ok["standard_cost"] = _price(v["standard_cost"], required=False)

    reason = F.when(~F.col("__shape_ok"), F.lit("field_count"))
    for name in FEED_FIELDS:
        reason = reason.when(~F.coalesce(ok[name], F.lit(False)), F.lit(name))
    result = raw.select(
        "file_name",
        "line_no",
        "line",
        *[F.when(F.col("__shape_ok"), typed[name]).alias(name) for name in FEED_FIELDS],
        reason.alias("reason"),
    )
    # A filter on `reason` (valid or rejected lines) would otherwise be pushed below
    # these projections and repeat the field splitting once per reference, which makes
    # the generated code too large to compile. Rows pass through a generator, which
    # filters cannot cross, so each line is split exactly once.
    return result.select(F.inline(F.array(F.struct(*result.columns))))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of lines that pass every rule."""
    return parsed.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Lines that fail, exactly as delivered, with the first reason they fail."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def file_date(file_name: Column) -> Column:
    """Delivery date stamped in a file name ``txn_YYYYMMDD_<source>_<seq>.csv``."""
    return F.try_to_date(F.regexp_extract(file_name, "^txn_([0-9]{8})_", 1), "yyyyMMdd")
