"""Plain table specifications: columns, types, text limits, keys and references.

Spark's Parquet tables enforce none of primary keys, NOT NULL, foreign keys or
varchar lengths, so a spec carries them and the constraint operators check them
explicitly before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_SIMPLE_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def parse_type(name: str) -> DataType:
    """Spark type for a SQL type name used in specs (no session needed)."""
    name = name.strip().lower()
    match = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if match:
        return DecimalType(int(match.group(1)), int(match.group(2)))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    nullable: bool = True
    max_length: int | None = None

    @property
    def data_type(self) -> DataType:
        return parse_type(self.dtype)

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        # Readers get every column as nullable: staging data promises nothing and
        # NOT NULL is checked by the constraint jobs, not by the reader.
        return StructType([StructField(c.name, c.data_type, True) for c in self.columns])

    @property
    def text_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.is_text]

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def length_limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}

    @property
    def decimal_columns(self) -> dict[str, DecimalType]:
        return {c.name: c.data_type for c in self.columns if isinstance(c.data_type, DecimalType)}

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def text(name: str, length: int, nullable: bool = True) -> ColumnSpec:
    """A varchar(length) column held as a Spark string."""
    return ColumnSpec(name, "string", nullable, length)


def typed(name: str, dtype: str, nullable: bool = True) -> ColumnSpec:
    return ColumnSpec(name, dtype, nullable)
