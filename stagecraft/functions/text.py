"""Unicode folding of text values, the one place Spark has no built-in function.

Spark SQL can lower-case text but cannot bring it to Unicode NFC form or apply
default case folding, so this is an Arrow-batched pandas UDF. ASCII values need neither
and are folded by Spark itself; the UDF gets NULL in their place. Callers apply it to
distinct values only (after a Spark aggregation), never row by row over a fact table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

ASCII_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "


def fold_value(value: str | None) -> str | None:
    """NFC form, leading and trailing white space removed, then Unicode case folding."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


@pandas_udf(StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_value, na_action="ignore")


def folded(column: Column) -> Column:
    """Column expression for :func:`fold_value`."""
    is_ascii = F.octet_length(column) == F.char_length(column)
    return F.when(is_ascii, F.lower(F.btrim(column, F.lit(ASCII_SPACE)))).otherwise(_fold_series(F.when(~is_ascii, column)))
