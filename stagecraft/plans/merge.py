"""Merging records that stand for one thing: product spellings and duplicate customers.

Both jobs choose a survivor per group, drop the other records and redirect their keys in the
sales. No sale is lost or added, and merging a merged result again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions.text import folded
from stagecraft.operators.graph import connected_components
from stagecraft.plans.load import PRODUCT_KEY, RetailLoad
from stagecraft.plans.model import CUSTOMER_ORIG, PRODUCT_ATTRIBUTES, TRANSACTION_ORIG
from stagecraft.session import new_work_dir
from stagecraft.sources.staging import read_staging
from stagecraft.sources.tables import read_committed, write_tables_together

PERSON = ["first_name", "last_name", "dob"]


def redirect_keys(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """Replace key values by the surviving ones that ``moves`` (key, kept) names; others stay.

    Only keys that move are joined, so a frequent key that stays costs nothing.
    """
    moved = moves.where("key <> kept").select(F.col("key").alias("__key"), F.col("kept").alias("__kept"))
    joined = df.join(moved, df[column] == moved["__key"], "left")
    return joined.select(*[F.coalesce("__kept", F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns])


def surviving_spellings(variants: DataFrame, sales: DataFrame) -> DataFrame:
    """(key, kept, sales) of every product variant.

    Variants of one old id are one product if their attributes agree after Unicode
    composition, trimming and case folding, NULL counting as ''. The one with the most sales
    survives, the smallest key among equals. ``sales`` holds (key, sales).
    """
    spelled = variants.select(
        F.col(PRODUCT_KEY).alias("key"), "product_id", *[folded(F.coalesce(c, F.lit(""))).alias(c) for c in PRODUCT_ATTRIBUTES]
    )
    counted = spelled.join(sales, "key", "left").withColumn("sales", F.coalesce("sales", F.lit(0)).cast("bigint"))
    best = Window.partitionBy("product_id", *PRODUCT_ATTRIBUTES).orderBy(F.desc("sales"), "key")
    return counted.select("key", F.first("key").over(best).alias("kept"), "sales")


def merge_product_spellings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep one product per spelling group and move all sales to it; return where each product went.

    Writes ``products`` and ``products_id_corr`` with the survivors, ``transactions`` under
    their keys, and ``product_moves``, in one commit.
    """
    folder = output_dir or new_work_dir(spark, "merged-products")
    load = RetailLoad.from_dir(spark, source_dir)
    facts = load.transactions()
    moves = surviving_spellings(load.variants.df, facts.groupBy(F.col("product_id").alias("key")).agg(F.count("*").alias("sales"))).checkpoint(eager=True)
    kept = moves.where("key = kept").select(F.col("key").alias("product_id"))
    tables = {
        "products_id_corr": load.products_id_corr().join(kept, "product_id", "left_semi"),
        "products": load.products().join(kept, "product_id", "left_semi"),
        "transactions": redirect_keys(facts, "product_id", moves),
        "product_moves": moves.select(F.col("key").alias("product_id"), F.col("kept").alias("kept_product_id"), "sales"),
    }
    write_tables_together(spark, tables, folder)
    return read_committed(spark, folder)["product_moves"]


def one_person(customers: DataFrame) -> DataFrame:
    """(key, kept) of every customer id that shares name and birth date with a smaller one, directly or through others."""
    named = customers.where(" and ".join(f"{c} is not null" for c in [*PERSON, "customer_id"]) + " and first_name <> '' and last_name <> ''")
    members = named.select(*PERSON, "customer_id").distinct()
    smallest = members.groupBy(*PERSON).agg(F.min("customer_id").alias("smallest"))
    links = members.join(smallest, PERSON).where("customer_id <> smallest")
    return connected_components(links, "customer_id", "smallest").where("node <> component").select(F.col("node").alias("key"), F.col("component").alias("kept"))


def merge_customers(customers: DataFrame, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customers without duplicate persons, and the sales under the surviving ids with ``customer_id_old``."""
    moves = one_person(customers)
    left = customers.join(moves.select(F.col("key").alias("customer_id")), "customer_id", "left_anti").select(*customers.columns)
    old = sales.withColumn("customer_id_old", F.col("customer_id"))
    return left, redirect_keys(old, "customer_id", moves)


def merge_duplicate_customers(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep the smallest id of each person, write both staging tables merged, and return the sales."""
    folder = output_dir or new_work_dir(spark, "merged-customers")
    customers, sales = merge_customers(read_staging(spark, source_dir, CUSTOMER_ORIG), read_staging(spark, source_dir, TRANSACTION_ORIG))
    write_tables_together(spark, {"customer_orig": customers, "transaction_orig": sales}, folder)
    return read_committed(spark, folder)["transaction_orig"]
