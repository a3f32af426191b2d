"""Writers for target tables: appends, literal rows and all-or-nothing table sets.

Several Parquet writes are not atomic as a group, so a set of tables is written into
a new folder and made visible by a commit marker written last. Readers that go
through :func:`read_committed` never see a half-written set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from stagecraft.session import new_work_dir
from stagecraft.spec import TableSpec

COMMIT_MARKER = "_commit"
COMMIT_LOG = "commits"
COMMIT_SCHEMA = "version bigint, paths array<string>, source string"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, each cast to its declared type.

    Casts run in ANSI mode, so a value that does not fit raises instead of turning
    into NULL; run the length and precision checks first to get a report instead.
    """
    return df.select(*[F.col(c.name).cast(c.data_type).alias(c.name) for c in spec.columns])


def insert_select(df: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Match a query result to the target's columns by position, then conform the types."""
    if columns is not None:
        df = df.toDF(*columns)
    return conform(df, spec)


def insert_values(df: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """Append literal rows, typed by the table's own schema."""
    spark = df.sparkSession
    return df.unionByName(spark.createDataFrame(list(rows), df.schema))


def committed_versions(spark: SparkSession, folder: str) -> list[Row]:
    """The commits of a growing table, oldest first: version, paths (its whole contents) and source.

    Files that no commit names are not part of the table: a run that stops before its
    commit leaves nothing visible and can simply be repeated.
    """
    try:
        return sorted(spark.read.schema(COMMIT_SCHEMA).json(f"{folder.rstrip('/')}/{COMMIT_LOG}").collect())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def commit_version(spark: SparkSession, folder: str, version: int, paths: Sequence[str], source: str | None = None) -> None:
    """Make ``paths`` the contents of the table; ``source`` tells what was applied.

    The record is one file, which appears whole or not at all. One job at a time may
    write to a table.
    """
    record = spark.createDataFrame([(version, list(paths), source)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{folder.rstrip('/')}/{COMMIT_LOG}")


def write_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet table; refuses to overwrite an existing one."""
    df.write.mode("errorifexists").parquet(path)


def write_each(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write every table to its own path under ``folder`` and return them as written."""
    written = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_table(df, path)
        written[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    return written


def build_once(spark: SparkSession, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The same tables, computed once into a scratch folder instead of again for each check and writer."""
    return write_each(tables, new_work_dir(spark, "built"))


def write_tables_together(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write every table under ``folder`` and then the commit marker.

    The folder must be new. If any write fails the marker is never written, so
    :func:`read_committed` treats the whole set as absent.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_table(df, path)
        paths[name] = path
    marker = spark.createDataFrame([(name,) for name in tables], "table_name string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{folder.rstrip('/')}/{COMMIT_MARKER}")
    return paths


def read_committed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Tables of a committed set, or an error if the set was never committed."""
    names = [r.table_name for r in spark.read.json(f"{folder.rstrip('/')}/{COMMIT_MARKER}").collect()]
    return {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in names}
