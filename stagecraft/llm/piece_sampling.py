"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a word into pieces form a lattice. Going forward, the total probability
of reaching each place is summed; going backward from the end, pieces are drawn in
proportion to it. That samples whole segmentations exactly by their probability. The
draws depend only on a seed, the row's key and the place in its text, so a row always
gets the same pieces, wherever it is processed.

The vocabulary file orders its pieces by merge rank and has no probabilities, so a
piece's is taken as proportional to 1 / (rank + 2.7) ** sharpness, Zipf's law for words.

Decoding gives back every text exactly: spaces, line ends and unknown characters too.
NULL and empty texts have no pieces and decode to an empty text. Rows with equal keys and
texts get equal pieces. An empty table gives no rows. Only the key and text columns play a
part.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm.text import mix, slices

MARK = "\u2581"  # stands for a space inside pieces
NO_PIECE = "\ue000"  # takes the place of a MARK in the text itself, which no piece may match
BYTE_COST = 14.0
BLOCK_WORDS = 16_000  # distinct words whose lattices are worked on at once; small enough for the processor's cache
WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")  # no piece has a mark after another character
STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The vocabulary as hashes by piece length, to find every piece in a text."""

    def __init__(self, path: str, sharpness: float) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.text: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        by_size: dict[int, list[tuple[int, int]]] = {}
        self.cost = np.zeros(len(model))
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or NO_PIECE in piece:
                self.text.append(b"")
            else:
                self.text.append(piece.replace(MARK, " ").encode())
                codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
                by_size.setdefault(len(piece), []).append((int(self.hashes(codes, len(piece))[0]), i))
                self.cost[i] = sharpness * np.log(2.7 - model.get_score(i))
        self.known = {size: tuple(map(np.array, zip(*sorted(found)))) for size, found in sorted(by_size.items())}
        self.near = {size: np.zeros(1 << 16, bool) for size in self.known}
        for size, (hashed, _) in self.known.items():
            self.near[size][hashed >> 47] = True

    @staticmethod
    def hashes(codes: np.ndarray, size: int, before: np.ndarray | None = None) -> np.ndarray:
        """63-bit hashes of all runs of ``size`` characters; ``before`` has those of one less."""
        hashed = np.zeros(len(codes) + 1, np.uint64) if before is None else before
        for length in range(size if before is None else 1, 0, -1):
            hashed = (hashed[:-1] + codes[len(codes) - len(hashed) + 1 :]) * STEP
        return (hashed >> np.uint64(1)).astype(np.int64) if before is None else hashed

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece in a text."""
        starts, ends, ids = [], [], []
        hashed = np.zeros(len(codes) + 1, np.uint64)
        for size in range(1, min(max(self.known), len(codes)) + 1):
            hashed = self.hashes(codes, size, hashed)
            if size in self.known:
                known, numbers = self.known[size]
                at = np.flatnonzero(self.near[size][hashed >> np.uint64(48)])
                sought = (hashed[at] >> np.uint64(1)).astype(np.int64)
                place = np.minimum(np.searchsorted(known, sought), len(known) - 1)
                same = known[place] == sought
                starts.append(at[same])
                ends.append(at[same] + size)
                ids.append(numbers[place[same]])
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(ids)

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.text[i] for i in ids]).decode("utf-8", "replace")[1:]


@cache
def load(path: str, sharpness: float) -> Pieces:
    """Each Python worker reads the vocabulary once."""
    return Pieces(path, sharpness)


def lattice(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Forward-filter the lattices of distinct words laid end to end.

    Returns each word's first place and, by the place where they end, the edges: their
    start, piece (-1: single bytes), the first edge of each place, and for every edge the
    place's number plus the cumulative probability up to it.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.concatenate(([0], np.cumsum(lengths)))
    line = "".join(words)
    n = len(line)
    start, end, piece = pieces.find(np.frombuffer(line.encode("utf-32-le"), np.uint32))
    word = np.repeat(np.arange(len(words)), lengths)
    whole = word[start] == word[end - 1]
    piece, start, end = piece[whole], start[whole], end[whole]
    bare = np.ones(n, bool)
    bare[start[end - start == 1]] = False
    bare = np.flatnonzero(bare)
    start, end = np.concatenate([start, bare]), np.concatenate([end, bare + 1])
    piece, cost = np.concatenate([piece, np.full(len(bare), -1)]), np.concatenate([pieces.cost[piece], np.full(len(bare), BYTE_COST)])
    first_edge = np.concatenate(([0], np.cumsum(np.bincount(end, minlength=n + 1))))
    order = np.empty(len(end), np.int64)
    taken = first_edge[:-1].copy()
    by_size = np.flatnonzero(np.diff(end - start, prepend=-1))
    for a, b in zip(by_size, np.append(by_size[1:], len(end))):  # edges of one size end at different places
        order[taken[end[a:b]]] = np.arange(a, b)
        taken[end[a:b]] += 1
    start, end, piece, cost = start[order], end[order], piece[order], cost[order]
    depth = end - begins[word[end - 1]]
    # Places at equal distance from the start of their words are summed together.
    total = np.zeros(n + 1)
    reach = np.zeros(len(end))
    by_depth = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
    cuts = np.flatnonzero(np.diff(depth[by_depth], prepend=-1))
    at_start = start == begins[word[end - 1]]
    for a, b in zip(cuts, np.append(cuts[1:], len(by_depth))):
        edges = by_depth[a:b]
        places = end[edges]
        arrive = np.where(at_start[edges], 0.0, total[start[edges]]) - cost[edges]
        first = np.flatnonzero(np.diff(places, prepend=-1))
        top = np.maximum.reduceat(arrive, first)
        sizes = np.diff(np.append(first, len(edges)))
        odds = np.exp(arrive - np.repeat(top, sizes))
        sums = np.add.reduceat(odds, first)
        total[places[first]] = top + np.log(sums)
        reach[edges] = odds / np.repeat(sums, sizes)
    running = np.cumsum(reach)
    before = np.concatenate(([0.0], running))[first_edge[end]]
    return begins, start, piece, first_edge, end + np.minimum(running - before, 1 - 1e-9)


def sample(texts: list[str], keys: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    """Draw a segmentation for every text."""
    lines = [MARK + text.replace(MARK, NO_PIECE).replace(" ", MARK) if text else "" for text in texts]
    by_line = [WORD.findall(line) for line in lines]
    words = [word for found in by_line for word in found]
    if not words:
        return [np.zeros(0, np.int32) for _ in texts]
    number_of = {word: number for number, word in enumerate(dict.fromkeys(words))}
    numbers, distinct = np.fromiter(map(number_of.__getitem__, words), np.int64, len(words)), list(number_of)
    word_begins = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))))
    line_begins = np.concatenate(([0], np.cumsum([len(line) for line in lines])))
    drawn = np.full(int(line_begins[-1]), -2, np.int32)
    line_of = np.repeat(np.arange(len(lines)), [len(found) for found in by_line])
    seeds = mix(keys.astype(np.uint64))
    by_number = np.argsort(numbers)
    blocks = np.arange(0, len(distinct), BLOCK_WORDS)
    for block, active in zip(blocks, np.split(by_number, np.searchsorted(numbers[by_number], blocks[1:]))):
        begins, start, piece, first_edge, marks = lattice(distinct[block : block + BLOCK_WORDS], pieces)
        first = begins[numbers[active] - block]
        place = begins[numbers[active] - block + 1]
        shift = word_begins[active] - first  # from lattice to text places
        line = line_of[active]
        while len(place):
            here = (place + shift - 1 - line_begins[line]).astype(np.uint64)
            u = (mix(seeds[line] ^ (here * STEP)) >> np.uint64(11)) * 2.0**-53
            edge = np.minimum(np.searchsorted(marks, place + u, "right"), first_edge[place + 1] - 1)
            place = start[edge]
            drawn[place + shift] = piece[edge]
            left = place > first
            first, place, shift, line = first[left], place[left], shift[left], line[left]
    at = np.flatnonzero(drawn > -2)
    ids = drawn[at]
    cuts = np.searchsorted(at, line_begins)
    bare = np.flatnonzero(ids == -1)
    if len(bare):
        plain = "".join(" " + text for text in texts if text)
        spelled = [pieces.byte_ids[list(plain[i].encode())] for i in at[bare]]
        sizes = np.ones(len(ids), np.int64)
        sizes[bare] = [len(s) for s in spelled]
        places = np.concatenate(([0], np.cumsum(sizes)))
        longer = np.repeat(ids, sizes)
        longer[np.repeat(ids == -1, sizes)] = np.concatenate(spelled)
        ids, cuts = longer, places[cuts]
    return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def sampled_pieces(text: str, key: str, model_file: str, sharpness: float = 1.0, seed: int = 0) -> Column:
    """The piece ids of one random segmentation of each text, drawn by its row's key."""

    @F.arrow_udf("array<int>")
    def segment(texts: pa.Array, keys: pa.Array) -> pa.Array:
        pieces, seeds, found = load(model_file, sharpness), keys.to_numpy(), []
        for first, _, offsets in slices(texts):
            last = first + len(offsets) - 1
            found += sample([text or "" for text in texts[first:last].to_pylist()], seeds[first:last], pieces)
        ends = np.concatenate(([0], np.cumsum([len(ids) for ids in found]))).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))

    # Results repeat, but Spark would run a function declared so again for every use of its column.
    return segment.asNondeterministic()(F.col(text), F.xxhash64(F.lit(seed), key))


def decoded_text(ids: str, model_file: str, sharpness: float = 1.0) -> Column:
    """The texts that piece ids spell."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        pieces = load(model_file, sharpness)
        ids, cuts = rows.values.to_numpy(), rows.offsets.to_pylist()
        return pa.array([pieces.decode(ids[a:b].tolist()) for a, b in zip(cuts[:-1], cuts[1:])], pa.string())

    return decode(F.col(ids))


def segmented_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sampled segmentation of every document of ``source_dir``, and whether it decodes to the text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = docs.withColumn("pieces", sampled_pieces("text", "doc_id", model_file))
    return coded.select("doc_id", "pieces", (decoded_text("pieces", model_file) == F.col("text")).alias("lossless"))
