"""Jobs over the raw sale extracts: import, quarantine, reconcile, merge into staging.

Feed rows are validated by :func:`stagecraft.sources.feed.parse_lines`. Merging uses
one rule everywhere: per ``transaction_id`` the version with the greatest
``(file_name, line_no)`` wins (file names sort in delivery order), and any feed
version beats the staged row. Winners are found with one ``max_by`` aggregation over
the feed only; staged rows are never shuffled for it except through an anti-join
on the ids the feed mentions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stagecraft.functions.columns import any_differs, null_safe_match
from stagecraft.operators.constraints import assert_primary_key
from stagecraft.operators.keys import number_tuples
from stagecraft.operators.normalize import placeholder_members
from stagecraft.plans.load import RetailLoad
from stagecraft.plans.model import CUSTOMER_ORIG, CUSTOMERS, PLACEHOLDER_CUSTOMER, PRODUCT_ATTRIBUTES, PRODUCT_VARIANT, TRANSACTION_ORIG
from stagecraft.session import new_work_dir
from stagecraft.sources.feed import QUARANTINE_COLUMNS, VALID_COLUMNS, file_date, parse_lines
from stagecraft.sources.staging import read_staging, table_path
from stagecraft.sources.tables import commit_version, committed_versions

FEED_SCHEMA = "file_name string, line_no bigint, line string"
MANIFEST_SCHEMA = "file_name string, sender string, delivered_at timestamp_ntz, expected_lines bigint"
SALE_COLUMNS = TRANSACTION_ORIG.names

# Days a sale may predate the file that carries it before it counts as late.
LATE_AFTER_DAYS = 7


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(source_dir, "transaction_feed"))


def read_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(source_dir, "feed_manifest"))


def valid_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of every valid feed line (not written anywhere)."""
    parsed = parse_lines(read_feed(spark, source_dir))
    return parsed.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


# --- import and quarantine ---------------------------------------------------------------


def import_feed(parsed: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and rejected lines in one pass; return both tables read back.

    The parsed lines are written once, partitioned by outcome, so the feed is read
    and split a single time and both outputs are committed by the same job.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    marked = parsed.withColumn("outcome", outcome)
    marked.write.mode("errorifexists").partitionBy("outcome").parquet(output_dir)
    spark = parsed.sparkSession
    table = spark.read.schema(marked.schema).parquet(output_dir)  # without a line there is no file to infer it from
    return (
        table.where(F.col("outcome") == "valid").select(*VALID_COLUMNS),
        table.where(F.col("outcome") == "rejected").select(*QUARANTINE_COLUMNS),
    )


def parse_transaction_feed(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Import the extracts: write typed valid rows and the quarantine; return the valid rows."""
    valid, _ = import_feed(parse_lines(read_feed(spark, source_dir)), output_dir or new_work_dir(spark, "feed-import"))
    return valid


def quarantine_transaction_feed(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Import the extracts and return the quarantined lines with their first failing rule."""
    _, rejected = import_feed(parse_lines(read_feed(spark, source_dir)), output_dir or new_work_dir(spark, "feed-import"))
    return rejected


def strict_feed_import(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """All-or-nothing import: write the typed table only if no line of any file is invalid.

    Returns one row per file: its valid and rejected lines, the first rejected line with its
    reason, and whether the table was written.
    """
    lines = read_feed(spark, source_dir)
    parsed = parse_lines(lines)
    rejected = F.col("reason").isNotNull()
    outcomes = parsed.groupBy("file_name").agg(
        F.count_if(~rejected).alias("valid_lines"),
        F.count_if(rejected).alias("rejected_lines"),
        F.min(F.when(rejected, F.struct("line_no", "reason"))).alias("first"),
    )
    imported = parsed.where(rejected).isEmpty()
    if imported:
        parsed.select(*VALID_COLUMNS).write.mode("errorifexists").parquet(output_dir or new_work_dir(spark, "feed-strict"))
    return lines.select("file_name").distinct().join(outcomes, "file_name", "left").select(
        "file_name",
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
        F.col("first.line_no").alias("first_line_no"),
        F.col("first.reason").alias("reason"),
        F.lit(imported).alias("imported"),
    )


def reconcile_feed_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each announced or delivered file: presence, claimed and actual line counts, status."""
    manifest = read_manifest(spark, source_dir).distinct()
    announced = manifest.groupBy("file_name").agg(
        F.max_by("expected_lines", F.struct("delivered_at", "expected_lines")).alias("expected_lines")
    )
    feed = read_feed(spark, source_dir)
    delivered = feed.groupBy("file_name").agg(F.sum(F.when(F.col("line_no") > 1, 1).otherwise(0)).cast("bigint").alias("data_lines"))
    outcomes = parse_lines(feed).groupBy("file_name").agg(
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("valid_lines"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("bigint").alias("rejected_lines"),
    )
    files = (
        announced.withColumn("__announced", F.lit(True))
        .join(delivered.withColumn("__delivered", F.lit(True)), "file_name", "full_outer")
        .join(outcomes, "file_name", "left")
    )
    is_announced = F.coalesce(F.col("__announced"), F.lit(False))
    is_delivered = F.coalesce(F.col("__delivered"), F.lit(False))
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(is_announced & ~is_delivered, "missing")
        .when(~is_announced, "unannounced")
        .when(F.col("expected_lines").isNull(), "unknown")
        .when(F.col("expected_lines") == data_lines, "match")
        .otherwise("mismatch")
    )
    return files.select(
        "file_name",
        is_announced.alias("announced"),
        is_delivered.alias("delivered"),
        "expected_lines",
        data_lines.alias("data_lines"),
        F.coalesce(F.col("valid_lines"), F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("bigint").alias("rejected_lines"),
        status.alias("status"),
    )


# --- merging into staging ------------------------------------------------------------------


def latest_versions(valid: DataFrame) -> DataFrame:
    """Per transaction_id, the feed row with the greatest (file_name, line_no)."""
    winner = F.max_by(F.struct(*VALID_COLUMNS), F.struct("file_name", "line_no"))
    return valid.groupBy("transaction_id").agg(winner.alias("__w")).select("__w.*")


def upsert_feed(staged: DataFrame, valid: DataFrame, columns: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """Staged rows the feed never mentions, plus the latest feed version of every feed id.

    Ids are merged and never broadcast: compressed, even very many of them look small.
    """
    winners = latest_versions(valid).select(*columns)
    untouched = staged.hint("merge").join(winners.select("transaction_id"), "transaction_id", "left_anti")
    return untouched.select(*columns).unionByName(winners)


def feed_fingerprint(feed: DataFrame) -> str:
    """Number and hash sum of the lines, equal for equal feeds in any row order."""
    hashed = F.xxhash64("file_name", "line_no", "line").cast("decimal(20,0)")
    lines, total = feed.agg(F.count("*"), F.sum(hashed)).first()
    return f"{lines}:{total}"


def upsert_feed_transactions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the validated feed into the staged sales and write the merged table in one commit.

    A repeated staged id fails the job. A rerun into the same folder merges the feed into
    the table committed there; with the feed that was merged last it writes nothing. The
    table keeps each sale's file and line, so an older file that comes late does not undo
    a newer version.
    """
    work = output_dir or new_work_dir(spark, "feed-upsert")
    lines = read_feed(spark, source_dir)
    source = feed_fingerprint(lines)
    versions = committed_versions(spark, work)
    if not versions or versions[-1].source != source:
        run = f"{work}/{uuid.uuid4().hex}"
        valid, _ = import_feed(parse_lines(lines), f"{run}/import")
        if versions:
            table = read_merged(spark, versions[-1].paths)
            staged = table.where("file_name is null")
            valid = valid.unionByName(table.where("file_name is not null"))
        else:
            staged = read_staging(spark, source_dir, TRANSACTION_ORIG)
            assert_primary_key(staged, ["transaction_id"], "transaction_orig")
            staged = staged.withColumns({"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")})
        upsert_feed(staged, valid, VALID_COLUMNS).write.parquet(f"{run}/transactions")
        commit_version(spark, work, len(versions) + 1, [f"{run}/transactions"], source)
        versions = committed_versions(spark, work)
    return read_merged(spark, versions[-1].paths).select(*SALE_COLUMNS)


def read_merged(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Merged sales with the file and line of each feed version, NULL for staged rows."""
    schema = StructType([*TRANSACTION_ORIG.schema, StructField("file_name", StringType()), StructField("line_no", LongType())])
    return spark.read.schema(schema).parquet(*paths).select(*VALID_COLUMNS)


def append_new_sales(staged: DataFrame, valid: DataFrame) -> DataFrame:
    """Latest feed versions of ids that staging does not hold yet (insert only); ids are never broadcast."""
    winners = latest_versions(valid).select(*SALE_COLUMNS)
    return winners.hint("merge").join(staged.select("transaction_id"), "transaction_id", "left_anti")


def append_feed_transactions(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Insert-only feed load: append new sale ids to the target sales table; return them.

    The target begins as the staged sales, which its first commit names without copying
    them. Only ids that it lacks are appended, so a second run with the same feed appends
    nothing.
    """
    target = target_dir or new_work_dir(spark, "feed-append")
    versions = committed_versions(spark, target)
    paths = versions[-1].paths if versions else [table_path(source_dir, TRANSACTION_ORIG.name)]
    existing = spark.read.schema(TRANSACTION_ORIG.schema).parquet(*paths)
    added = f"{target}/{uuid.uuid4().hex}"
    append_new_sales(existing, valid_feed(spark, source_dir)).write.parquet(added)
    commit_version(spark, target, len(versions) + 1, [*paths, added])
    return spark.read.schema(TRANSACTION_ORIG.schema).parquet(added).select(*SALE_COLUMNS)


def feed_staged_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid feed lines whose sale id is already staged, and whether they change it."""
    staged = read_staging(spark, source_dir, TRANSACTION_ORIG)
    valid = valid_feed(spark, source_dir)
    others = [c for c in SALE_COLUMNS if c != "transaction_id"]
    s = staged.select(*[F.col(c).alias(f"__s_{c}") for c in SALE_COLUMNS])
    joined = valid.join(s, valid["transaction_id"] == s["__s_transaction_id"])
    differs = any_differs([F.col(c) for c in others], [F.col(f"__s_{c}") for c in others])
    return joined.groupBy("file_name", "line_no", "transaction_id").agg(F.bool_or(differs).alias("differs"))


def feed_new_product_variants(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Variants first seen in the feed, numbered after the largest existing product key.

    One commit appends the new rows to the ``products`` and ``products_id_corr`` tables
    under ``output_dir``. Variants that earlier commits hold keep their keys and are not
    added again.
    """
    out = output_dir or new_work_dir(spark, "feed-products")
    staged = read_staging(spark, source_dir, TRANSACTION_ORIG)
    existing = staged.select(*PRODUCT_VARIANT).distinct()
    largest = RetailLoad(staged, read_staging(spark, source_dir, CUSTOMER_ORIG)).variants.count
    versions = committed_versions(spark, out)
    paths = versions[-1].paths if versions else []
    if paths:
        earlier = read_variants(spark, paths)
        largest = max(largest, earlier.agg(F.max("product_id")).first()[0] or 0)
        existing = existing.unionByName(earlier.drop("product_id").withColumnRenamed("product_id_old", "product_id"))
    seen = valid_feed(spark, source_dir).select(*PRODUCT_VARIANT).distinct()
    new = seen.join(existing, null_safe_match(seen, existing, PRODUCT_VARIANT), "left_anti")
    numbered = number_tuples(new, PRODUCT_VARIANT, "__new_key", start=largest + 1)
    rows = numbered.df.select(F.col("__new_key").alias("product_id"), F.col("product_id").alias("product_id_old"), *PRODUCT_ATTRIBUTES)
    added = f"{out}/{uuid.uuid4().hex}"
    rows.select("product_id", *PRODUCT_ATTRIBUTES).write.parquet(f"{added}/products")
    rows.select("product_id", "product_id_old").write.parquet(f"{added}/products_id_corr")
    commit_version(spark, out, len(versions) + 1, [*paths, added])
    return rows


def read_variants(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The appended products with their staged ids."""
    products = spark.read.parquet(*[f"{path}/products" for path in paths])
    return products.join(spark.read.parquet(*[f"{path}/products_id_corr" for path in paths]), "product_id")


def feed_placeholder_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder customers for feed customer ids that staging lacks."""
    known = read_staging(spark, source_dir, CUSTOMER_ORIG).select("customer_id").distinct()
    used = valid_feed(spark, source_dir).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    orphans = used.hint("merge").join(known, "customer_id", "left_anti")
    return placeholder_members(orphans, CUSTOMERS, "customer_id", PLACEHOLDER_CUSTOMER)


def feed_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid feed sales whose customer id the staged customers lack, with file and line.

    These are the rows that :func:`feed_placeholder_customers` makes loadable; listing
    them lets the sender be asked about each one. The staged ids are a distinct key
    set, and the anti-join keeps every feed row of a frequent customer without
    collecting them anywhere.
    """
    known = read_staging(spark, source_dir, CUSTOMER_ORIG).select("customer_id").distinct()
    used = valid_feed(spark, source_dir).where(F.col("customer_id").isNotNull())
    return used.hint("merge").join(known, "customer_id", "left_anti").select(
        "file_name", "line_no", "transaction_id", "customer_id", "transaction_date"
    )


def feed_late_rows(spark: SparkSession, source_dir: str, allowed_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Valid feed sales dated more than ``allowed_days`` before their file's delivery date."""
    valid = valid_feed(spark, source_dir)
    stamped = valid.select(
        "file_name", "line_no", "transaction_id", "transaction_date", file_date(F.col("file_name")).alias("file_date")
    ).withColumn("days_late", F.datediff("file_date", "transaction_date"))
    return stamped.where(F.col("days_late") > allowed_days)


def feed_duplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids sent more than once: versions, differing versions, files, and staging overlap."""
    valid = valid_feed(spark, source_dir)
    others = [c for c in SALE_COLUMNS if c != "transaction_id"]
    repeated = (
        valid.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct(F.struct(*others)).alias("distinct_versions"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .where(F.col("versions") >= 2)
    )
    staged_ids = read_staging(spark, source_dir, TRANSACTION_ORIG).select(F.col("transaction_id").alias("__staged")).distinct()
    flagged = repeated.join(staged_ids, repeated["transaction_id"] == staged_ids["__staged"], "left")
    return flagged.select(
        "transaction_id", "versions", "distinct_versions", "first_file", "last_file", F.col("__staged").isNotNull().alias("also_staged")
    )


def normalize_with_feed(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole normalized load over the staged sales after merging the feed."""
    work = output_dir or new_work_dir(spark, "normalized-with-feed")
    merged = upsert_feed_transactions(spark, source_dir, f"{work}/merge")
    customers = read_staging(spark, source_dir, CUSTOMER_ORIG)
    return RetailLoad(merged.select(*SALE_COLUMNS), customers).write(spark, f"{work}/model")

