"""Quality rules as a ledger of failure bits, written once and judged by any policy.

``ledger`` measures every text and evaluates every rule once; each failed rule sets one
bit. A policy is a named set of rules, so a new version of it re-reads only the bits, and
``ablations`` tells what each of its rules costs from one count per combination of bits.
Everything is built-in Spark functions on one row at a time: the ledger has no shuffle.

NULL and blank texts have no words, no other measurements than 0, and fail ``few_words``.
The ledger has a row per input row, repeated rows included, and none for an empty table.
Only the id and text columns of the input play a part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm.text import WORD

# Each rule's bit is its place here: append new rules, never reorder them.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return mask(*self.rules)


def mask(*rules: str) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(r) for r in rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STRICT = Policy("strict", tuple(RULES))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of every text that the rules compare."""
    words = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    # Windows of three words, as sortable numbers: some bits of a hash, then the place.
    hashed = words.select("*", F.size("words").cast("long").alias("n_words"), F.length(F.bin(F.size("words").cast("long"))).alias("place_bits")).select(
        "*",
        F.expr(
            """if(n_words < 3, array(), sort_array(transform(sequence(0L, n_words - 3),
                i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), place_bits) | i)))"""
        ).alias("windows"),
    )
    # Equal windows have equal hashes; the few that share one are then compared as text.
    alike = hashed.select(
        "*",
        F.expr(
            """sort_array(transform(
                filter(windows, (w, i) -> shiftright(w, place_bits) = shiftright(get(windows, i - 1), place_bits)
                    or shiftright(w, place_bits) = shiftright(get(windows, i + 1), place_bits)),
                w -> named_struct(
                    'text', array_join(slice(words, cast((w & (shiftleft(1L, place_bits) - 1)) + 1 as int), 3), ' '),
                    'place', w & (shiftleft(1L, place_bits) - 1))))"""
        ).alias("alike"),
    )
    return alike.select(
        "doc_id",
        "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            """aggregate(
                sort_array(transform(filter(alike, (w, i) -> w.text = get(alike, i - 1).text or w.text = get(alike, i + 1).text), w -> w.place)),
                named_struct('n', 0L, 'last', -3L),
                (sum, place) -> named_struct('n', sum.n + least(3L, place - sum.last), 'last', place),
                sum -> sum.n)"""
        ).alias("n_repeat_words"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and, as ``failures``, a bit for each rule it fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs).select("*", total.cast("long").alias("failures"))


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(policy.mask) == 0


def ablations(judged: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that dropping it would keep.

    The ledger shrinks to one count per combination of failure bits before the rules are
    laid against it. A rule that nothing fails has two zeros.
    """
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask(r)).cast("long").alias("bit")) for r in policy.rules])
    counts = judged.groupBy(F.col("failures").bitwiseAND(policy.mask).alias("bits")).agg(F.count("*").alias("n"))
    empty = judged.sparkSession.range(1).select(F.lit(0).cast("long").alias("bits"), F.lit(0).cast("long").alias("n"))
    return (
        counts.union(empty)
        .select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failing_only_this"),
        )
    )


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure every document of ``source_dir`` and judge it by the base and the strict policy."""
    judged = ledger(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STRICT).alias("kept"), "failures",
    )
