"""Typed staging tables: declare, import and scan with a fixed schema, never inferred.

Schema inference would turn a postcode such as ``0800`` into the number 800, so
every reader here takes the declared ``StructType`` of a :class:`TableSpec`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagecraft.spec import TableSpec


def declare_staging(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """An empty table with the declared columns and no constraints."""
    return spark.createDataFrame([], spec.schema)


def scan(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of a Parquet table, in no defined order."""
    return spark.read.parquet(path)


def table_path(source_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_staging(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``<source_dir>/<spec.name>.parquet`` with the declared staging types.

    The reader schema is the spec's, so a file whose types disagree fails at read
    time instead of being silently reinterpreted. Columns come back in spec order.
    """
    df = spark.read.schema(spec.schema).parquet(table_path(source_dir, spec.name))
    return df.select(*spec.names)


def import_file(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet", **options: str) -> DataFrame:
    """Bulk-load a file into a declared table.

    CSV is read with the declared schema, a header line, FAILFAST on malformed
    records and ``\\N`` as the NULL marker, so an empty quoted field stays ``''``
    while leading zeros in text columns survive. A header whose names or order differ
    from the declaration fails the read. Extra reader options pass through.
    """
    reader = spark.read.schema(spec.schema)
    if fmt == "csv":
        opts = {"header": "true", "mode": "FAILFAST", "nullValue": "\\N", "emptyValue": "", "enforceSchema": "false"}
        opts.update(options)
        return reader.options(**opts).csv(path).select(*spec.names)
    return reader.options(**options).format(fmt).load(path).select(*spec.names)
