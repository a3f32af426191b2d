"""Approximate distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from stagecraft.plans import profiling


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_five_percent(spark, scale):
    source = os.path.join(data_root(), scale)
    approx = profiling.approx_column_cardinality(spark, source)
    exact = profiling.column_distinct_counts(spark, source).withColumnRenamed("rows", "exact_rows")
    joined = approx.join(exact, ["table_name", "column_name"])
    assert joined.count() == 27
    worst = joined.select(
        (F.abs(F.col("approx_distinct") - F.col("distinct_values")) / F.greatest("distinct_values", F.lit(1))).alias("err")
    ).agg(F.max("err")).collect()[0][0]
    assert worst <= 0.05
    assert joined.where(F.col("rows") != F.col("exact_rows")).count() == 0


def test_empty_string_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "t string")
    from stagecraft.operators.profile import approx_cardinality

    assert approx_cardinality({"x": df}).collect()[0].approx_distinct == 2
