"""Which columns of a set of tables refer to a key of another, found from their values.

One pass over all tables turns their cells into (value, column) pairs, which are counted
before they are shuffled. Each value then names the columns that hold it, and values held by
the same columns are counted together. What two columns share follows from these few counts,
so no pair of columns is joined.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType

from stagecraft.session import checkpoint_root

INTEGERS = (ByteType, ShortType, IntegerType, LongType)


def column_holders(tables: Mapping[str, DataFrame]) -> tuple[list[tuple[str, str]], DataFrame]:
    """The integer and text columns, and how many values each set of them holds.

    Rows: ``missing`` (the value is NULL), ``holders`` (column number ``c`` and whether the
    column repeats the values) and ``values``, their number. Integers never meet text.
    """
    columns, parts = [], []
    for table, df in tables.items():
        cells = []
        for f in df.schema:
            if isinstance(f.dataType, (*INTEGERS, StringType)):
                is_text = isinstance(f.dataType, StringType)
                cells.append(F.struct(F.lit(len(columns)).alias("c"), F.lit(is_text).alias("is_text"), F.col(f.name).cast("string").alias("value")))
                columns.append((table, f.name))
        if cells:
            parts.append(df.select(F.inline(F.array(*cells))))
    counted = reduce(DataFrame.unionAll, parts).groupBy("is_text", "value", "c").agg((F.count("*") > 1).alias("repeated"))
    held = counted.groupBy("is_text", "value").agg(F.sort_array(F.collect_list(F.struct("c", "repeated"))).alias("holders"))
    return columns, held.groupBy(F.col("value").isNull().alias("missing"), "holders").agg(F.count("*").alias("values"))


def inclusion_dependencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every pair of a column and a key column of the same kind that share a value.

    A key column is never NULL and repeats no value. Values are compared without repeats and
    NULLs: ``shared_values`` are in both columns, ``missing_values`` only in the referring one
    and ``unused_values`` only in the key. The reference ``holds`` if none is missing.
    """
    spark = next(iter(tables.values())).sparkSession
    checkpoint_root(spark)
    columns, held = column_holders(tables)
    held = held.checkpoint(eager=True)
    present = F.when(~F.col("missing"), F.col("values")).otherwise(0)
    each = held.select("missing", "values", F.inline("holders")).groupBy("c").agg(
        F.sum(present).alias("distinct"), (~F.bool_or(F.col("missing") | F.col("repeated"))).alias("is_key")
    )
    names = spark.createDataFrame([(i, *name) for i, name in enumerate(columns)], "c int, table_name string, column_name string")
    known = each.join(names, "c")
    keys = known.where("is_key").select(
        F.col("c").alias("ref"), F.col("table_name").alias("ref_table"), F.col("column_name").alias("ref_column"), F.col("distinct").alias("ref_distinct")
    )
    pairs = held.where("not missing").select("values", "holders", F.explode("holders.c").alias("c")).select("values", "c", F.explode("holders.c").alias("ref"))
    shared = pairs.where("c <> ref").groupBy("c", "ref").agg(F.sum("values").alias("shared_values"))
    return shared.join(known, "c").join(keys, "ref").select(
        "table_name", "column_name", "ref_table", "ref_column", "shared_values",
        (F.col("distinct") - F.col("shared_values")).alias("missing_values"),
        (F.col("ref_distinct") - F.col("shared_values")).alias("unused_values"),
        (F.col("distinct") == F.col("shared_values")).alias("holds"),
    )
