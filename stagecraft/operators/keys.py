"""Surrogate keys: repeatable dense numbering of distinct tuples, and writing keys back.

``ROW_NUMBER() OVER (ORDER BY ...)`` without a partition moves every row to one task.
Here distinct tuples are range-partitioned and sorted within partitions, checkpointed
once (range boundaries are sampled and could change if recomputed), then each row's
number is its partition's offset plus its position inside the partition. Only one row
per partition (its count and byte size) ever reaches the driver.

Numbers follow ascending tuple order with NULL after every value and strings in
code-point order, so they are the same under any input partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from stagecraft.functions.columns import ascending_nulls_last
from stagecraft.session import checkpoint_root

@dataclass(frozen=True)
class NumberedTuples:
    """Distinct tuples with their numbers, plus the exact row count and byte estimate."""

    df: DataFrame
    columns: tuple[str, ...]
    key: str
    count: int
    estimated_bytes: int


def _row_bytes(df: DataFrame, columns: Sequence[str]):
    """Per-row size estimate: string bytes plus eight bytes per other column."""
    parts = []
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, StringType):
            parts.append(F.coalesce(F.octet_length(F.col(c)), F.lit(0)) + F.lit(8))
        elif isinstance(dtype, NumericType):
            parts.append(F.lit(16))
        else:
            parts.append(F.lit(16))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def number_tuples(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    start: int = 1,
    key_type: str = "int",
    partitions: int | None = None,
    carry: Sequence[str] = (),
) -> NumberedTuples:
    """Number the distinct ``columns`` tuples of ``df`` as start, start+1, ... in sort order.

    NULL equals NULL when tuples are made distinct. The key is cast to ``key_type``
    with ANSI overflow checking, so an ``int`` key that would overflow fails loudly.
    With ``carry``, ``df`` must already hold one row per tuple (for example an
    aggregate keyed by ``columns``) and the carried columns are kept beside the key.
    """
    columns, carry = list(columns), list(carry)
    checkpoint_root(df.sparkSession)
    order = ascending_nulls_last(columns)
    distinct = df.select(*columns, *carry) if carry else df.select(*columns).distinct()
    ranged = distinct.repartitionByRange(partitions, *order) if partitions else distinct.repartitionByRange(*order)
    fixed = ranged.sortWithinPartitions(*order).checkpoint(eager=True)

    stats = (
        fixed.groupBy(F.spark_partition_id().alias("pid"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(fixed, columns)).alias("bytes"))
        .collect()
    )
    counts = {r.pid: r.n for r in stats}
    total_bytes = int(sum(r.bytes or 0 for r in stats))
    n_partitions = fixed.rdd.getNumPartitions()
    bases, running = [], start
    for pid in range(n_partitions):
        bases.append(running)
        running += counts.get(pid, 0)
    total = running - start

    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    base = F.element_at(F.array(*[F.lit(b).cast("long") for b in bases]), pid + 1) if bases else F.lit(start).cast("long")
    numbered = fixed.select(*columns, *carry, (base + position).cast(key_type).alias(key))
    return NumberedTuples(numbered, tuple(columns), key, total, total_bytes)


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes; 0 when broadcasting is disabled."""
    conf = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        configured = int(str(conf).lower().rstrip("b"))
    except ValueError:
        configured = 10 * 1024 * 1024
    return configured if configured > 0 else 0


def attach_keys(
    df: DataFrame,
    numbered: NumberedTuples,
    columns: Sequence[str] | None = None,
    null_safe: bool = True,
    default: int | None = None,
) -> DataFrame:
    """Add the tuple's number to every row of ``df``; the row count never changes.

    ``null_safe`` matches NULL with NULL. With plain equality a row holding a NULL
    never matches and gets ``default``. The key map is broadcast only when its
    measured size is under the broadcast limit; otherwise it is a shuffle join.
    """
    columns = list(columns or numbered.columns)
    right = numbered.df.select(
        *[F.col(src).alias(f"__key_{i}") for i, src in enumerate(numbered.columns)],
        F.col(numbered.key).alias("__key_value"),
    )
    limit = broadcast_limit(df.sparkSession)
    if limit and numbered.estimated_bytes <= limit:
        right = F.broadcast(right)
    cond = None
    for i, c in enumerate(columns):
        part = df[c].eqNullSafe(right[f"__key_{i}"]) if null_safe else df[c] == right[f"__key_{i}"]
        cond = part if cond is None else cond & part
    value = F.col("__key_value")
    if default is not None:
        value = F.coalesce(value, F.lit(default).cast(numbered.df.schema[numbered.key].dataType))
    return df.join(right, cond, "left").select(*[df[c] for c in df.columns], value.alias(numbered.key))


def assign_surrogate_key(
    df: DataFrame, natural_key: Sequence[str], new_key: str, null_safe: bool = True, key_type: str = "int"
) -> tuple[DataFrame, NumberedTuples]:
    """Give every row the number of its natural-key tuple; returns rows and the key map."""
    numbered = number_tuples(df, natural_key, new_key, key_type=key_type)
    return attach_keys(df, numbered, natural_key, null_safe=null_safe), numbered


def rekey_entities(
    df: DataFrame, old_key: str, attributes: Sequence[str], new_key: str, null_safe: bool = True
) -> tuple[DataFrame, NumberedTuples]:
    """Replace an ambiguous key with one new key per (old key, attributes) tuple."""
    return assign_surrogate_key(df, [old_key, *attributes], new_key, null_safe=null_safe)


def key_crosswalk(numbered: NumberedTuples, old_key: str, old_name: str | None = None) -> DataFrame:
    """Map each new key to the old key it came from (many new keys to one old key)."""
    return numbered.df.select(F.col(numbered.key), F.col(old_key).alias(old_name or f"{old_key}_old"))
