"""Packing tokenized documents into training windows of several lengths.

A document of at least the longest window fills windows of its own; what is left of it
goes to the tier of windows it just fits. Each tier is packed from the longest to the
shortest: a window takes its largest document, then the largest ones of any shorter tier
that fit the gap, and the last bit of the gap is cut from the shortest document left.
So every window is full; only the last one of a block of about a million tokens can need padding, and it
first takes in short windows. Each id lies in exactly one piece.

``step_id`` groups windows of one length into training steps of equal token number.

Every document row is packed, repeated and NULL ids included; a NULL or empty text is the
end mark alone. Only the id and text columns of the input play a part. An empty table
gives no pieces.
"""

from __future__ import annotations

import base64
import bisect
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIERS = (256, 512, 1024, 2048)
END_ID = 1
STEP_TOKENS = 16384
BLOCK_TOKENS = 1 << 20
DOCUMENT_END = {"<|endoftext|>": 50256}
SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_id long"


class ByteTokenizer:
    """Byte-level BPE ids of whole texts, from a file of base64 tokens and their ranks.

    The vocabulary's own end-of-text mark is one id wherever a text contains it.
    """

    SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.full, self.plain = (
            tiktoken.Encoding(name, pat_str=self.SPLIT + spaces, mergeable_ranks=ranks, special_tokens=DOCUMENT_END)
            for name, spaces in (("full", r"|\s+(?!\S)|\s+"), ("plain", r"|\s"))
        )

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.

        Where no two white-space characters meet, which is nearly everywhere, a split
        pattern without look-ahead finds the same tokens in less time.
        """
        met = any(pair in text for pair in ("  ", "\n\n", " \n", "\n ")) or not text.replace("\n", "").isprintable()
        encoding = self.full if met else self.plain
        marked = any(mark in text for mark in DOCUMENT_END)
        return np.array(encoding.encode(text, allowed_special="all") if marked else encoding.encode_ordinary(text), "<u4").tobytes()


@dataclass
class Window:
    length: int
    pieces: list[tuple[int, int, int]] = field(default_factory=list)  # document, start, tokens
    used: int = 0

    def take(self, document: int, start: int, tokens: int) -> None:
        self.pieces.append((document, start, tokens))
        self.used += tokens


def plan(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> tuple[list[Window], list[tuple[int, int, int]]]:
    """Lay documents of these lengths into full windows.

    Returns the windows and the pieces left over, which together are too short for one.
    """
    longest = tiers[-1]
    windows = []
    rest: list[tuple[int, int, int]] = []  # tokens left, document, start; sorted
    for document, tokens in enumerate(lengths):
        for start in range(0, tokens - longest + 1, longest):
            windows.append(Window(longest))
            windows[-1].take(document, start, longest)
        if tokens % longest:
            rest.append((tokens % longest, document, tokens - tokens % longest))
    rest.sort()
    total = sum(tokens for tokens, _, _ in rest)
    while total >= tiers[0]:
        # The tier of the largest document left, or the longest that can still be filled.
        size = min(tiers[min(bisect.bisect_left(tiers, rest[-1][0]), len(tiers) - 1)], max(t for t in tiers if t <= total))
        window = Window(size)
        while gap := size - window.used:
            at = bisect.bisect_left(rest, (gap + 1,)) - 1
            if at >= 0:
                tokens, document, start = rest.pop(at)
                window.take(document, start, tokens)
            else:
                tokens, document, start = rest.pop(0)
                window.take(document, start, gap)
                bisect.insort(rest, (tokens - gap, document, start + gap))
        windows.append(window)
        total -= size
    return windows, [(document, start, tokens) for tokens, document, start in rest]


def close(windows: list[Window], left: list[tuple[int, int, int]], longest: int = TIERS[-1]) -> None:
    """Put the left-over pieces into a last window, filled up with whole short windows."""
    last = Window(longest)
    for piece in left:
        last.take(*piece)
    for short in sorted((w for w in windows if w.length < longest), key=lambda w: -w.length):
        if last.used + short.used <= longest:
            for piece in short.pieces:
                last.take(*piece)
            windows.remove(short)
    windows.append(last)


def pack_documents(docs: DataFrame, tokenizer_file: str, tiers: tuple[int, ...] = TIERS, end_id: int = END_ID) -> DataFrame:
    """Pieces of every document, with their ids and places in the windows.

    Each Spark task packs its own documents, a block of bounded size at a time, so no
    document moves. A sequence whose length is no power of two is meant to be padded to the
    longest tier.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        steps = {tier: [sequence | i << 28, 0] for i, tier in enumerate(tiers)}
        block: list[tuple[int | None, bytes]] = []

        def flush() -> pa.RecordBatch:
            nonlocal sequence, block
            windows, left = plan([len(ids) // 4 for _, ids in block], tiers)
            if left:
                close(windows, left, tiers[-1])
            rows = []
            for window in windows:
                step = steps[window.length]
                if step[1] + window.length > max(STEP_TOKENS, window.length):
                    step[0], step[1] = step[0] + 1, 0
                step[1] += window.length
                offset = 0
                for document, start, tokens in window.pieces:
                    doc_id, ids = block[document]
                    rows.append((doc_id, start, ids[4 * start : 4 * (start + tokens)], len(ids) // 4, sequence, offset, window.length, step[0]))
                    offset += tokens
                sequence += 1
            block = []
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_id"]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                block.append((doc_id, tokenizer.encode(text.as_py() or "") + end))
                size += len(block[-1][1]) // 4
                if size >= BLOCK_TOKENS:
                    yield flush()
                    size = 0
        if block:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document of ``source_dir`` and describe the pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return describe(pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def describe(pieces: DataFrame) -> DataFrame:
    """The places of pieces, with length and CRC-32 in place of their ids."""
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "window", "step_id",
    )
