"""Hashed word and character n-gram features of whole texts, for linear text models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.llm import text as tx

_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Features:
    """What a text is turned into.

    Character n-grams of ``sizes`` lie within one word and its two boundaries. With
    ``words`` each whole word is a feature too, and a word equal to the one before it
    adds one shared feature. All are hashed into ``2 ** bits`` buckets.
    """

    bits: int = 18
    sizes: tuple[int, ...] = (3, 4, 5)
    words: bool = True
    lower: bool = False

    def of(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first row, number of rows, row within them, bucket) for runs of rows."""
        shift = np.uint32(32 - self.bits)
        for start, data, offsets in tx.slices(column, 1 << 20):
            if self.lower:
                data = tx.lower_ascii(data)
            rows, buckets = [], []
            codes, begins = tx.characters(data, offsets)
            n = len(begins) - 1
            space = ((codes == 32) | ((codes >= 9) & (codes <= 13))).astype(bool)
            # One boundary before the first and after the last character of each row.
            place = np.arange(len(codes)) + np.repeat(np.arange(1, 2 * n, 2), np.diff(begins))
            line = np.full(len(codes) + 2 * n, 32, np.uint32)
            line[place] = np.where(space, 32, codes)
            row = np.repeat(np.arange(n, dtype=np.int32), np.diff(begins) + 2)
            edge = line == 32
            grams, broken = line * _SPREAD, np.zeros(len(line), bool)
            for size in range(2, max(self.sizes, default=0) + 1):
                if len(line) < size:
                    break
                broken = broken[:-1] | (edge[size - 2 : -1] if size > 2 else False)
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * _STEP + line[size - 1 :] * _SPREAD
                if size in self.sizes:
                    whole = np.flatnonzero(~broken)
                    buckets.append((grams[whole] * _SPREAD) >> shift)
                    rows.append(row[whole])
            if self.words:
                first, last, word_row = tx.find_words(data, offsets)
                hashed = tx.hash_words(data, first, last)
                again = np.flatnonzero((hashed[1:] == hashed[:-1]) & (word_row[1:] == word_row[:-1])) + 1
                buckets += [(hashed >> np.uint64(64 - self.bits)).astype(np.uint32), np.zeros(len(again), np.uint32)]
                rows += [word_row.astype(np.int32), word_row[again].astype(np.int32)]
            yield start, n, np.concatenate(rows or [np.zeros(0, np.int32)]), np.concatenate(buckets or [np.zeros(0, np.uint32)])

    def counts(self, column: pa.Array) -> pa.Array:
        """Each text's buckets and their counts, as binary pairs of unsigned 32-bit integers."""
        out = []
        for _, n, rows, buckets in self.of(column):
            keys, times = np.unique((rows.astype(np.uint64) << np.uint64(32)) | buckets, return_counts=True)
            cuts = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
            pairs = np.stack([keys.astype(np.uint32), times.astype(np.uint32)], axis=1)
            out += [pairs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.array(out, pa.binary())

    def totals(self, column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of ``table`` over each text's features, and their number."""
        sums, number = np.zeros(len(column)), np.zeros(len(column))
        for start, n, rows, buckets in self.of(column):
            sums[start : start + n] = np.bincount(rows, table[buckets], n)
            number[start : start + n] = np.bincount(rows, minlength=n)
        return sums, number


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, fold: int, held_out: int, limit: int) -> DataFrame:
    """Labelled texts to learn from: (text, label), at most ``limit`` of them.

    Documents whose crc32(doc_id) mod ``fold`` is ``held_out`` are never used. The sample
    is the same for the same rows however they are partitioned. Repeated label rows count
    once, and documents with contradicting, missing or other labels than 0 and 1 are left out.
    Of repeated document rows the smallest text counts.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & ~in_fold(F.col("doc_id"), fold, held_out))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("highest"))
        .where("label = highest")
    )
    return (
        docs.select("doc_id", "text")
        .join(known.orderBy(F.xxhash64(F.lit(7), "doc_id"), "doc_id").limit(limit), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.min("label").alias("label"))
    )


def in_fold(key: Column, fold: int, held_out: int) -> Column:
    """Whether crc32 of the key written as text leaves ``held_out`` when divided by ``fold``; false for NULL."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % fold == held_out, F.lit(False))


def pack_counts(pairs: bytes) -> bytes:
    """Pairs of ascending buckets and counts in about a sixth of their size.

    Buckets are written as steps from the one before, and the bytes of equal weight together.
    """
    numbers = np.frombuffer(pairs, np.uint32).reshape(-1, 2).copy()
    numbers[1:, 0] -= numbers[:-1, 0].copy()
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_counts(packed: Sequence[bytes]) -> list[np.ndarray]:
    """The pairs of every text, as views of one array."""
    cuts = np.cumsum([0, *(zstandard.frame_content_size(p) // 8 for p in packed)])
    pairs = np.empty((cuts[-1], 2), np.uint32)
    found = [pairs[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    for mine, p in zip(found, packed):
        mine.view(np.uint8)[:] = np.frombuffer(zstandard.decompress(p), np.uint8).reshape(8, -1).T
        mine[:, 0] = np.cumsum(mine[:, 0], dtype=np.uint32)
    return found


def collect_counts(sample: DataFrame, features: Features) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature counts and labels of a bounded sample, in the order of its ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = pa.array([pack_counts(pairs) for pairs in features.counts(b["text"]).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([b["doc_id"], packed, b["label"]], ["doc_id", "counts", "label"])

    found = sample.mapInArrow(count, "doc_id long, counts binary, label int").toArrow()
    packed, order = found["counts"].to_pylist(), np.argsort(found["doc_id"].to_numpy())
    return unpack_counts([packed[i] for i in order]), found["label"].to_numpy().astype(np.float32)[order]
