"""Staging tables corrected so that their two suspected dependencies hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.operators.repair import apply_proposals, proposed_values
from stagecraft.plans.model import ADDRESS_DEPENDENCY, PRODUCT_DEPENDENCY, STAGING
from stagecraft.session import new_work_dir
from stagecraft.sources.staging import read_staging
from stagecraft.sources.tables import read_committed, write_tables_together

SUSPECTED = {"transaction_orig": PRODUCT_DEPENDENCY, "customer_orig": ADDRESS_DEPENDENCY}


class StillBroken(RuntimeError):
    """A corrected table still breaks its dependency."""


def dependency_repairs(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write both staging tables with the proposed corrections, and return the proposals.

    An old product id gets the attributes, and an address the postcode, that most of its rows
    carry. ``repairs`` is written beside the tables, in the same commit.
    """
    folder = output_dir or new_work_dir(spark, "repaired-staging")
    tables, repairs = {}, []
    for name, dependency in SUSPECTED.items():
        staged = read_staging(spark, source_dir, STAGING[name])
        proposals = proposed_values(staged, dependency)
        tables[name] = apply_proposals(staged, dependency, proposals)
        as_text = lambda columns: F.array(*[F.col(c).cast("string") for c in columns])
        repairs.append(proposals.select(
            F.lit(name).alias("table_name"), as_text(dependency.determinant).alias("determinant"), as_text(dependency.dependents).alias("found"),
            as_text([f"to_{c}" for c in dependency.dependents]).alias("proposed"), "rows", "proposed_rows",
        ))
    write_tables_together(spark, tables | {"repairs": reduce(DataFrame.unionByName, repairs)}, folder)
    written = read_committed(spark, folder)
    for name, dependency in SUSPECTED.items():
        if not proposed_values(written[name], dependency).isEmpty():
            raise StillBroken(f"{folder}/{name}: {dependency}")
    return written["repairs"]
