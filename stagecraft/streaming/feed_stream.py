"""Structured Streaming import of the sale extracts.

The source is a folder (or file) of Parquet rows ``(file_name, line_no, line)`` that
grows as extracts are delivered. Every line is validated with the same expressions as
the batch import (:func:`stagecraft.sources.feed.parse_lines`). Three streaming jobs
build on it:

* :func:`stream_current_versions` keeps, per ``transaction_id``, the valid row with the
  greatest ``(file_name, line_no)`` in a streaming aggregation's state (no watermark:
  a late sale is never dropped) and upserts changed keys into a keyed sink; rejected
  lines go to a quarantine file sink.
* :func:`stream_daily_totals` keeps the current version of each sale in the same way and
  logs it whenever it changes. Each logged version retracts the one before it, so daily
  totals stay exact as corrections and late sales arrive.
* :func:`stream_file_status` counts valid and rejected lines per file and reason.

Because the winner is the greatest ``(file_name, line_no)``, results do not depend on
the order in which files arrive or are grouped into micro-batches. Every query keeps
its checkpoint under the given work folder, so a restart resumes where it stopped.

Sinks are per-micro-batch folders ``batch_id=<n>`` written with overwrite, so a batch
replayed after a failure replaces its own output instead of duplicating it. Readers
merge on read: per key, the row of the highest batch wins (or, for the delta log, all
batches are summed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.session import new_work_dir
from stagecraft.sources.feed import QUARANTINE_COLUMNS, VALID_COLUMNS, parse_lines

FEED_SCHEMA = "file_name string, line_no bigint, line string"
CURRENT_COLUMNS = ["transaction_id", "file_name", "line_no", *[c for c in VALID_COLUMNS if c not in ("file_name", "line_no", "transaction_id")]]
BATCH_BYTES = 128 * 1024 * 1024


def feed_line_stream(spark: SparkSession, source_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of feed lines from Parquet files under ``source_path``.

    Unless the number of files is given, a micro-batch takes files up to ``BATCH_BYTES``:
    every batch visits the whole state, so many small ones cost more than their rows.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source_path)


class KeyedBatchSink:
    """foreachBatch sink that upserts rows by key, one overwrite-idempotent folder per batch."""

    def __init__(self, path: str, key: Sequence[str]) -> None:
        self.path = path.rstrip("/")
        self.key = list(key)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Current table: per key, the row written by the highest batch."""
        log = spark.read.parquet(self.path)
        columns = [c for c in log.columns if c != "batch_id"]
        latest = log.groupBy(*self.key).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("__row"))
        return latest.select("__row.*")


class DeltaLogSink:
    """foreachBatch sink that stores new versions by key, one overwrite-idempotent folder per batch."""

    def __init__(self, path: str, key: Sequence[str]) -> None:
        self.path = path.rstrip("/")
        self.key = list(key)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every version with ``sign`` 1, and again with -1 once a later batch replaces it."""
        log = spark.read.parquet(self.path)
        following = F.lead("batch_id").over(Window.partitionBy(*self.key).orderBy("batch_id"))
        signs = F.when(following.isNull(), F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(-1)))
        return log.withColumn("__signs", signs).withColumn("sign", F.explode("__signs")).drop("batch_id", "__signs")


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# --- current version of every sale ----------------------------------------------------------


def current_versions(valid: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per sale, these columns of its valid line with the greatest file name and line number."""
    winner = F.max_by(F.struct(*columns), F.struct("file_name", "line_no"))
    return valid.groupBy("transaction_id").agg(winner.alias("__w")).select("transaction_id", "__w.*")


def stream_current_versions(lines: DataFrame, work_dir: str) -> KeyedBatchSink:
    """Run the validation stream until the source is caught up; return the keyed sink.

    Rejected lines are appended to ``<work_dir>/quarantine`` by an exactly-once file
    sink. Valid rows update a streaming aggregation whose state holds the winning
    version per sale; changed keys are upserted into ``<work_dir>/current``.
    """
    parsed = parse_lines(lines)
    rejected = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    _run(rejected.writeStream.format("parquet").option("path", f"{work_dir}/quarantine").outputMode("append"), f"{work_dir}/_checkpoints/quarantine")

    valid = parsed.where(F.col("reason").isNull()).select(*VALID_COLUMNS)
    current = current_versions(valid, [c for c in CURRENT_COLUMNS if c != "transaction_id"])
    sink = KeyedBatchSink(f"{work_dir}/current", ["transaction_id"])
    _run(current.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/_checkpoints/current")
    return sink


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/quarantine")


# --- daily totals with retractions ------------------------------------------------------------


def stream_daily_totals(lines: DataFrame, work_dir: str) -> DeltaLogSink:
    """Run the daily-totals stream until caught up; return its delta log."""
    valid = parse_lines(lines).where(F.col("reason").isNull())
    versions = current_versions(valid, ["transaction_date", "order_status", "online_order", "list_price"])
    sink = DeltaLogSink(f"{work_dir}/deltas", ["transaction_id"])
    _run(versions.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/_checkpoints/deltas")
    return sink


def totals_from_deltas(deltas: DataFrame) -> DataFrame:
    """Daily totals: the sum of all signed deltas, dates whose sales net to zero left out."""
    totals = deltas.groupBy("transaction_date").agg(
        F.sum("sign").cast("bigint").alias("sales"),
        F.sum(F.when(F.col("order_status") == "Approved", F.col("sign")).otherwise(0)).cast("bigint").alias("approved_sales"),
        F.sum(F.when(F.col("online_order"), F.col("sign")).otherwise(0)).cast("bigint").alias("online_sales"),
        F.sum(F.when(F.col("sign") > 0, F.col("list_price")).otherwise(-F.col("list_price"))).cast("decimal(26,2)").alias("list_total"),
    )
    return totals.where(F.col("sales") > 0)


# --- per-file import report -------------------------------------------------------------------


def stream_file_status(lines: DataFrame, work_dir: str) -> KeyedBatchSink:
    """Run the per-file status stream until caught up; return its keyed sink."""
    parsed = parse_lines(lines).select("file_name", F.coalesce(F.col("reason"), F.lit("valid")).alias("reason"))
    counts = parsed.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    sink = KeyedBatchSink(f"{work_dir}/file_status", ["file_name", "reason"])
    _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/_checkpoints/file_status")
    return sink


# --- jobs over a folder of feed tables ---------------------------------------------------------


def _feed_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The folder's ``transaction_feed.parquet`` as a stream, be it one file or a folder of part files.

    A stream watches folders and patterns, not single files, so the name is given as a pattern.
    """
    return feed_line_stream(spark, f"{source_dir}/transaction_feed.parque[t]")


def stream_feed_transactions(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the extracts and return the current version of every feed sale."""
    work = work_dir or new_work_dir(spark, "feed-stream")
    sink = stream_current_versions(_feed_source(spark, source_dir), work)
    return sink.read(spark).select(*CURRENT_COLUMNS)


def stream_feed_daily_totals(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the extracts and return daily totals over the current version of each sale."""
    work = work_dir or new_work_dir(spark, "feed-daily-totals")
    sink = stream_daily_totals(_feed_source(spark, source_dir), work)
    return totals_from_deltas(sink.read(spark))


def stream_feed_file_status(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the extracts and return valid and rejected line counts per file and reason."""
    work = work_dir or new_work_dir(spark, "feed-file-status")
    sink = stream_file_status(_feed_source(spark, source_dir), work)
    return sink.read(spark).select("file_name", "reason", "lines")
