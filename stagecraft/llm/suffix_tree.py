"""Language-model scores from a probabilistic suffix tree over bytes.

The model reads a text as its lower-cased words, a space after each, and an end mark. A
context, the last ``CONTEXT`` bytes or fewer, becomes a state of the tree if what follows
it diverges enough from what follows its suffix one byte shorter. Each state's next-byte distribution
is smoothed with that of its suffix, and a byte is scored by the longest suffix of its
history that is a state (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

Every run of bytes in the training texts enters the tree, however rare, so the tree grows
with the corpus. It is kept as a table of all runs with their scores. Only the scores of
the most common runs are held in memory; those of the others are joined to the texts.

Each text also gets the score of a plain word model with additive smoothing, as a base to
compare with. Words are counted by 64-bit hashes. Scores are log10 probabilities of whole
texts. NULL and blank texts are the end mark alone. Every input row gets a result row,
repeated rows and NULL ids included, and rows with a NULL id count as training data. Other
columns play no part. Without training data every byte and token is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import text as tx
from stagecraft.llm.features import in_fold
from stagecraft.session import new_work_dir

FOLDS, HELD_OUT = 10, 0
CONTEXT = 6
TOP = 3
COMMON_RUNS = 2_000_000
COMMON_WORD_SHARE = 1e-5
PRIOR = 10.0
DIVERGENCE = 4.0
END, SPACE = 10, 32
END_TOKEN = 0
HELD_COUNTS = 4_000_000
HELD_RUNS = 500_000
SLICE_BYTES = 1 << 20


def runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte the model reads, packed with the CONTEXT bytes before it, and its row.

    The byte itself is lowest, the one before it next, and zeros stand before the text.
    """
    words = np.bincount(rows, minlength=n_rows)
    lengths = ends - starts + 1
    row_bytes = np.bincount(rows, lengths, n_rows).astype(np.int64) + 1
    row_begins = np.concatenate(([0], np.cumsum(row_bytes)))
    first = np.concatenate(([0], np.cumsum(lengths)))[:-1] + np.repeat(np.arange(n_rows), words)
    line = np.full(row_begins[-1], SPACE, np.uint8)
    line[row_begins[1:] - 1] = END
    spread = np.repeat(first, lengths - 1)
    inside = np.arange(len(spread)) - np.repeat(np.cumsum(lengths - 1) - (lengths - 1), lengths - 1)
    line[spread + inside] = data[np.repeat(starts, lengths - 1) + inside]
    row = np.repeat(np.arange(n_rows), row_bytes)
    place = np.arange(len(line)) - row_begins[row]
    packed = line.astype(np.int64)
    for back in range(1, CONTEXT + 1):
        packed[back:] |= np.where(place[back:] >= back, line[:-back].astype(np.int64) << (8 * back), 0)
    return packed, row


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def count_corpus(docs: DataFrame) -> DataFrame:
    """(kind, key, n) of all packed runs (kind 0) and hashed words with the end mark (kind 1), to be summed by key."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {0: [], 1: []}

        def report(kind: int) -> pa.RecordBatch:
            keys, counts = add_up(*map(np.concatenate, zip(*held[kind]))) if held[kind] else (np.zeros(0, np.int64),) * 2
            held[kind] = []
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"])

        for batch in batches:
            for _, data, offsets in tx.slices(batch["text"], SLICE_BYTES):
                data, n = tx.lower_ascii(data), len(offsets) - 1
                starts, ends, rows = tx.find_words(data, offsets)
                new = {0: runs(data, starts, ends, rows, n)[0], 1: np.append(word_keys(data, starts, ends), np.full(n, END_TOKEN))}
                for kind, found in new.items():
                    held[kind].append(np.unique(found, return_counts=True))
                    if sum(len(keys) for keys, _ in held[kind]) > HELD_COUNTS:
                        yield report(kind)
        yield from map(report, held)

    return docs.select("text").mapInArrow(count, "kind int, key long, n long")


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Word hashes as signed integers, none of which is the end token's."""
    keys = tx.hash_words(data, starts, ends).view(np.int64)
    return np.where(keys == END_TOKEN, 1, keys)


@dataclass
class SuffixTree:
    """For each context length, the known runs with their log10 probability under the
    longest state, and the log10 share that a state leaves to its suffix."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def score(self, packed: np.ndarray) -> np.ndarray:
        """log10 probability of each byte after its context."""
        out, left = np.zeros(len(packed)), np.arange(len(packed))
        for length in range(len(self.levels) - 1, -1, -1):
            keys, values, contexts, shares = self.levels[length]
            sought = packed[left] & ((1 << 8 * (length + 1)) - 1)
            found, value = look_up(keys, values, sought)
            out[left[found]] += value[found]
            left, sought = left[~found], sought[~found]
            known, share = look_up(contexts, shares, sought >> 8)
            out[left[known]] += share[known]
        out[left] -= np.log10(256)
        return out


@dataclass
class CommonRuns:
    """Scores of common runs by sorted key; most are found in a hash table of one slot each."""

    keys: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    slots: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)

    def find(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which runs are common, and their scores, 0 for the others."""
        if self.slots is None:
            self.slots = np.full(1 << 21, -1, np.int64), np.zeros(1 << 21)
            order = np.argsort(self.counts)  # of runs that share a slot, the most common one stays
            at = slot(self.keys[order])
            self.slots[0][at], self.slots[1][at] = self.keys[order], self.scores[order]
        at = slot(packed)
        known, scores = self.slots[0][at] == packed, self.slots[1][at]
        left = np.flatnonzero(~known)
        known[left], found = look_up(self.keys, self.scores, packed[left])
        scores[left] = np.where(known[left], found, 0)
        return known, scores


def slot(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)


def look_up(keys: np.ndarray, values: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sought are among sorted keys, and the value there."""
    if not len(keys):
        return np.zeros(len(sought), bool), np.zeros(len(sought))
    at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    return keys[at] == sought, values[at]


def count_levels(keys: np.ndarray, counts: np.ndarray, lengths: range) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of each length, the runs in order, their counts, and the counts of their contexts."""
    levels = []
    for length in lengths:
        cut, n = add_up(keys & ((1 << 8 * (length + 1)) - 1), counts)
        contexts, totals = add_up(cut >> 8, n)
        levels.append((cut, n.astype(float), look_up(contexts, totals.astype(float), cut >> 8)[1]))
    return levels


def grow(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], top: SuffixTree | None = None) -> SuffixTree:
    """Test, smooth and join the contexts of each length, from none, or those of ``top``, to the longest.

    Each level has its runs in order, their counts, and the counts of their contexts.
    """
    out = list(top.levels) if top else []
    shorter = (out[-1][0], 10 ** out[-1][1]) if out else (np.zeros(0, np.int64), np.zeros(0))
    for length, (keys, counts, totals) in enumerate(levels, len(out)):
        if length:
            parent = look_up(*shorter, keys & ((1 << 8 * length) - 1))[1]
        else:
            parent = np.full(len(keys), 1 / 256)
        contexts, first, group = np.unique(keys >> 8, return_index=True, return_inverse=True)
        listed = np.bincount(group, counts, len(contexts))
        share = (totals[first] - listed + PRIOR) / (totals[first] + PRIOR)
        # What a state of its own would add to the log-likelihood of the bytes after this context.
        chance = counts / (totals + PRIOR) + share[group] * parent
        gain = np.bincount(group, counts * np.log(chance / parent), len(contexts)) + (totals[first] - listed) * np.log(share)
        state = (gain > DIVERGENCE) | (length == 0)
        chance = np.where(state[group], chance, parent)
        out.append((keys, np.log10(chance), contexts[state], np.log10(share[state])))
        shorter = keys, chance
    return SuffixTree(out)


def score_runs(runs: DataFrame) -> DataFrame:
    """(key, n, score) of every run (key, n), the score of those with n = 0 by their shorter contexts.

    The tree's top, contexts shorter than ``TOP`` bytes, is grown first. Every branch below
    it holds all contexts with the same last bytes, so it grows by itself.
    """
    mask = (1 << 8 * TOP) - 1
    ends = runs.where("n > 0").groupBy(F.col("key").bitwiseAND(mask).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    top = grow(count_levels(ends["key"].to_numpy(), ends["n"].to_numpy(), range(TOP)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            seen = counts > 0
            tree = grow(count_levels(keys[seen], counts[seen], range(TOP, CONTEXT + 1)), top)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts), pa.array(tree.score(keys))], ["key", "n", "score"])

        held, size, limit = [], 0, HELD_RUNS
        for batch in batches:
            held.append((batch["key"].to_numpy(), batch["n"].to_numpy()))
            size += batch.num_rows
            if size > limit:
                keys, counts = map(np.concatenate, zip(*held))
                branches = keys >> 8 & mask
                whole = np.searchsorted(branches, branches[-1])  # the last branch may go on
                if whole:
                    yield report(keys[:whole], counts[:whole])
                held, size = [(keys[whole:], counts[whole:])], len(keys) - whole
                limit = max(HELD_RUNS, 2 * size)
        if held:
            yield report(*map(np.concatenate, zip(*held)))

    branch = F.shiftright("key", 8).bitwiseAND(mask)
    return runs.select("key", "n").repartition(branch).sortWithinPartitions(branch).mapInArrow(score, "key long, n long, score double")


def common_runs(runs: DataFrame) -> CommonRuns:
    """The most common runs, at most ``COMMON_RUNS`` of them."""
    seen = runs.where("n > 0")
    least, room = 64, COMMON_RUNS
    for power, n in sorted(seen.groupBy(F.floor(F.log2("n")).alias("power")).count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        least = power
    found = seen.where(F.floor(F.log2("n")) >= least).toArrow().sort_by("key")
    return CommonRuns(*(found[name].to_numpy() for name in ("key", "n", "score")))


def score_documents(docs: DataFrame, training: DataFrame, folder: str, others: DataFrame | None = None) -> DataFrame:
    """Learn from the training texts and score every document; ``folder`` takes the tables between.

    ``others`` are the documents that are not among the training texts, by default all.
    """
    spark = docs.sparkSession
    unlearned = count_corpus(docs if others is None else others).where("kind = 0").withColumn("n", F.lit(0).cast("long"))
    count_corpus(training).union(unlearned).groupBy("kind", "key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    score_runs(counts.where("kind = 0")).write.parquet(f"{folder}/runs")
    run_scores = spark.read.parquet(f"{folder}/runs")
    common_bytes = common_runs(run_scores)
    words = counts.where("kind = 1").select(F.col("key").alias("word"), F.col("n").alias("c"))
    n_train, n_distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    common = words.where((F.col("c") >= COMMON_WORD_SHARE * n_train) | (F.col("word") == END_TOKEN)).toArrow().sort_by("word")
    common_keys, common_counts = common["word"].to_numpy(), common["c"].to_numpy().astype(float)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, data, offsets in tx.slices(batch["text"], SLICE_BYTES):
                data, n = tx.lower_ascii(data), len(offsets) - 1
                begins, ends, rows = tx.find_words(data, offsets)
                packed, byte_row = runs(data, begins, ends, rows, n)
                keys = np.append(word_keys(data, begins, ends), np.full(n, END_TOKEN))
                rows = np.append(rows, np.arange(n))
                known, count = look_up(common_keys, common_counts, keys)
                rare = np.flatnonzero(~known)
                cuts = np.searchsorted(rows[rare], np.arange(n + 1)) if len(common_keys) else np.searchsorted(np.sort(rows[rare]), np.arange(n + 1))
                rare = rare if len(common_keys) else rare[np.argsort(rows[rare], kind="stable")]
                run_known, run_score = common_bytes.find(packed)
                rare_runs = np.flatnonzero(~run_known)
                run_cuts = np.searchsorted(byte_row[rare_runs], np.arange(n + 1))
                columns = {
                    "row": pa.array(np.arange(row, row + n)),
                    "doc_id": batch["doc_id"].slice(start, n),
                    "held_out": batch["held_out"].slice(start, n),
                    "n_tokens": pa.array(np.bincount(rows, minlength=n)),
                    "n_common": pa.array(np.bincount(rows[known], minlength=n)),
                    "common_score": pa.array(np.bincount(rows[known], np.log10(count[known] + 0.1), n).astype(float)),
                    "score": pa.array(np.bincount(byte_row, run_score, n).astype(float)),
                    "rare": pa.ListArray.from_arrays(cuts.astype(np.int32), keys[rare]),
                    "rare_runs": pa.ListArray.from_arrays(run_cuts.astype(np.int32), packed[rare_runs]),
                }
                row += n
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kept = docs.select(F.col("doc_id").cast("long"), "text", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"))
    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_common long, common_score double, score double, rare array<long>, rare_runs array<long>"
    kept.mapInArrow(score, schema).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    rare = (
        scores.select("row", F.explode("rare").alias("word"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(F.count("c").alias("n_rare"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.1)).alias("rare_score"))
    )
    rare_runs = (
        scores.select("row", F.explode("rare_runs").alias("key"))
        .join(run_scores.select("key", F.col("score").alias("run_score")), "key")
        .groupBy("row")
        .agg(F.sum("run_score").alias("run_score"))
    )
    out_of = np.log10(n_train + 0.1 * (n_distinct + 1))
    return scores.drop("rare", "rare_runs").join(rare, "row", "left").join(rare_runs, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * float(out_of)).alias("base_score"),
        (F.col("score") + F.coalesce("run_score", F.lit(0.0))).alias("score"),
    )


def model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn from nine tenths of the documents of ``source_dir`` and score them all."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    return score_documents(docs, docs.where(~held_out), new_work_dir(spark, "suffix-tree"), docs.where(held_out))
