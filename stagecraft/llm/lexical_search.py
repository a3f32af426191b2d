"""Exact ranked search for the words of many queries in all documents.

``index_terms`` cuts the documents into blocks and lists, for each term of the queries, the
documents of the block that hold it. ``best_documents`` then evaluates every query in every
block, partly term at a time and partly document at a time:

* Short lists are summed into accumulators, term at a time. Their k-th best sum is a first
  threshold.
* The accumulators then count as one list whose bound is each document's sum. It is merged
  with the long lists document at a time: a document whose sum, with the most that long
  lists can add to it, stays below the threshold is skipped without a look into them.
  The threshold rises with every chunk of documents.

Each block sends on k documents a query, so no list is gathered in one place.

A term is a run of ASCII letters and digits and all characters beyond ASCII, with A-Z in
lower case. Terms are compared by 64-bit hashes. The score of a document is the sum, over
the query's terms with their repeats, of

    w * ((10^9 * tf) div (1000 * tf + 8 * m)),  m = 25 + (75 * n * N) div L,
    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))

with N the documents that have a term, L all their terms, n the document's terms, df the
documents that hold the term and tf its number in the document. All but w is 64-bit integer.

NULL texts have no terms and are never found; a query without terms finds nothing. Every row
counts as a document, repeated ids included; NULL ids are ranked last of equal scores. An
empty table gives no rows. Queries are evaluated ``QUERIES`` at a time, so their number and
the words that travel to every task are bounded. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.llm import text as tx
from stagecraft.session import new_work_dir

TOP = 10
QUERIES = 20_000
BLOCK_BYTES = 64 << 20
SHORT = 32  # a list is short if it holds at most one in so many documents of its block
CHUNK = 512
_APART = np.ones(256, bool)
_APART[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
BLOCKS = "ids array<long>, lengths array<long>, terms array<int>, ends array<long>, documents array<int>, times array<long>"


def find_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every term."""
    data = tx.lower_ascii(data)
    begins, ends, rows = tx.find_words(data, offsets, _APART)
    return tx.hash_words(data, begins, ends), rows


def query_terms(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms of each query, with how often it has them."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for _, data, offsets in tx.slices(pa.array(texts, pa.string())):
        terms, rows = find_terms(data, offsets)
        cuts = np.searchsorted(rows, np.arange(len(offsets)))
        found += [np.unique(terms[a:b], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:])]
    return found


def list_array(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def index_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """One row a block of documents.

    ``ids`` and ``lengths`` (numbers of terms) describe its documents. List i is that of the
    i-th of ``terms``, which index the given sorted hashes, and ends at ``ends[i]`` in
    ``documents`` (places in the block) and ``times`` (how often the document has the term).
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, lists, size, count = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            term, document, times = map(np.concatenate, zip(*lists))
            order = np.argsort(term, kind="stable")
            present, counts = np.unique(term, return_counts=True)
            columns = [
                pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), pa.concat_arrays(ids)),
                list_array(np.concatenate(lengths), pa.int64()),
                list_array(present, pa.int32()),
                list_array(np.cumsum(counts), pa.int64()),
                list_array(document[order], pa.int32()),
                list_array(times[order], pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["ids", "lengths", "terms", "ends", "documents", "times"])

        for batch in batches:
            for first, data, offsets in tx.slices(batch["text"]):
                rows = len(offsets) - 1
                hashed, row = find_terms(data, offsets)
                at = np.minimum(np.searchsorted(terms, hashed), max(len(terms) - 1, 0))
                asked = terms[at] == hashed if len(terms) else np.zeros(len(hashed), bool)
                pairs, times = np.unique(row[asked] << 32 | at[asked], return_counts=True)
                lists.append(((pairs & 0xFFFFFFFF).astype(np.int32), (pairs >> 32).astype(np.int32) + count, times))
                ids.append(batch["doc_id"].slice(first, rows))
                lengths.append(np.bincount(row, minlength=rows))
                size, count = size + len(data), count + rows
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, lengths, lists, size, count = [], [], [], 0, 0
        if count:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, BLOCKS)


@dataclass
class Postings:
    """The documents of a block that hold a term, what it adds to their scores, and the most it adds."""

    documents: np.ndarray
    scores: np.ndarray
    most: int


def top_of_block(lists: list[Postings], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best documents, equal scores by id."""
    short = [p for p in lists if len(p.documents) * SHORT <= len(ids)]
    long = [p for p in lists if len(p.documents) * SHORT > len(ids)]
    sums = np.zeros(len(ids), np.int64)
    for postings in short:
        sums[postings.documents] += postings.scores
    threshold = int(np.partition(sums, -k)[-k]) if len(sums) > k else 0
    most = sum(p.most for p in long)
    held = np.zeros(len(ids), bool)
    if sums.max(initial=0) + most >= threshold:
        held = sums + most >= max(threshold, 1)
    waiting = np.flatnonzero(held)
    places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(waiting):
        now, waiting = waiting[:CHUNK], waiting[CHUNK:]
        full = sums[now]
        for postings in long:
            at = np.minimum(np.searchsorted(postings.documents, now), len(postings.documents) - 1)
            full = full + np.where(postings.documents[at] == now, postings.scores[at], 0)
        places, scores = np.append(places, now[full > 0]), np.append(scores, full[full > 0])
        best = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[best], scores[best]
        if len(scores) == k and scores[-1] > threshold:
            threshold = int(scores[-1])
            waiting = waiting[sums[waiting] + most >= threshold]
    return places, scores


def search_blocks(blocks: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """(query, doc_id, score) of each query's k best documents in every block.

    A query has places in ``weights`` and their repeats; ``documents`` and ``length`` are the
    collection's N and L.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths, terms, ends, places, times = (batch[name][row].values for name in ("ids", "lengths", "terms", "ends", "documents", "times"))
                order = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
                ends, places, times = np.append(0, ends), places.to_numpy(), times.to_numpy()
                norms = 25 + 75 * lengths.to_numpy() * documents // length
                shares = 1_000_000_000 * times // (1000 * times + 8 * norms[places])
                lists = {}
                for term, a, b in zip(terms.to_pylist(), ends[:-1], ends[1:]):
                    scores = int(weights[term]) * shares[a:b]
                    lists[term] = Postings(places[a:b], scores, int(scores.max()))
                found = []
                for number, (asked, repeats) in enumerate(queries):
                    mine = [
                        Postings(p.documents, p.scores * r, p.most * r) if r > 1 else p
                        for t, r in zip(asked.tolist(), repeats.tolist()) if (p := lists.get(t))
                    ]
                    if mine:
                        at, scores = top_of_block(mine, order, k)
                        found.append((np.full(len(at), number), at, scores))
                if found:
                    number, at, scores = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(number), ids.take(pa.array(at)), pa.array(scores)], ["query", "doc_id", "score"])

    return blocks.mapInArrow(search, "query long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, folder: str, k: int = TOP) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents (doc_id, text) of each query (item_id, text).

    Equal scores are ranked by doc_id. Repeated queries are each answered. The indexes go to
    ``folder``.
    """
    spark = docs.sparkSession
    parts = -(-queries.count() // QUERIES) or 1
    dealt = queries.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part"))
    found = None
    for part in range(parts):
        asked = dealt.where(F.col("part") == part).select("item_id", "text").collect()
        by_query = query_terms([row.text for row in asked])
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *[hashed for hashed, _ in by_query]]))
        index_terms(docs, terms).write.parquet(f"{folder}/index-{part}")
        blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/index-{part}")
        size = blocks.select(F.inline(F.arrays_zip("lengths"))).where("lengths > 0").agg(F.count("*"), F.sum("lengths")).first()
        sizes = F.transform("ends", lambda end, i: end - F.when(i > 0, F.get("ends", i - 1)).otherwise(0))
        frequencies = blocks.select(F.inline(F.arrays_zip("terms", sizes.alias("held")))).groupBy("terms").agg(F.sum("held")).collect()
        holding = np.zeros(len(terms), np.int64)
        for term, held in frequencies:
            holding[term] = held
        weights = np.floor(1000 * np.log((2 * size[0] + 2) / (2 * holding + 1))).astype(np.int64)
        placed = [(np.searchsorted(terms, hashed), repeats) for hashed, repeats in by_query]
        best = search_blocks(blocks, placed, weights, size[0], size[1] or 1, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        named = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(asked)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        ranked = ranked.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of ``source_dir`` that rank highest for each benchmark item."""
    docs, items = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return best_documents(docs, items, new_work_dir(spark, "lexical-search"))
