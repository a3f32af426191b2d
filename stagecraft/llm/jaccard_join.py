"""Exact set-similarity join of documents on their five-word shingles.

Two documents link when their sets of distinct shingles have a Jaccard similarity of at
least 0.8; linked documents form components. The join is size-aware (after Deng, Tao and
Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018):

* All sets order their shingles alike, common ones last. Two similar sets then share a
  shingle among their first fifth, and two shingles within one place more. How common a
  shingle is comes from a table of hashed counters over all documents; any order gives the
  same links, but this one keeps the parts that near copies share out of their prefixes.
* Small sets enumerate the pairs of shingles of that prefix. Few sets share a pair.
* Large sets enter the prefix's shingles into inverted lists, which are scanned.
* The boundary is the largest at which the pairs cost at most a tenth of the lists' rows.
* A signature tells how many shingles its set can share with one that lacks all earlier
  shingles. Two sets meet only if that is enough for both of their sizes.

Equal sets are one node from the start, so copies never meet each other. The members of a
list are first compared with its best-connected one only; members that this leaves in
different components are then compared pair by pair, so no link is missed. A small bitmap
of each set, and then a larger one, bound the overlap of a candidate pair from above; pairs
that pass are verified on the whole sets.

Words are lower-cased (A-Z) and separated by ASCII white space. A text of fewer than five
words is one shingle; a NULL or blank one has none and links with nothing. Shingles and sets
are compared by 64-bit hashes. Every input row gets a result row, repeated rows and NULL
ids included; a component of NULL ids alone has a NULL name. An empty table gives no rows.
Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.llm import text as tx
from stagecraft.operators.graph import connected_components
from stagecraft.session import new_work_dir

SHINGLE = 5
STAR_ROUNDS = 2
COUNTERS = 1 << 22
COUNTER_PARTS = 16
LARGEST_SMALL_SET = 200
FILTER_BITS = 1 << 25
SKETCH_WORDS = 64
OUTLINE_WORDS = 16
SIMILAR = "5 * least(size_a, size_b) >= 4 * greatest(size_a, size_b) and 9 * least(left_a, left_b) >= 4 * (size_a + size_b)"
_PLACE = tx.mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """Yield (first row, distinct shingle hashes of each row in order, hash of each set)."""
    for start, data, offsets in tx.slices(column):
        data, n = tx.lower_ascii(data), len(offsets) - 1
        begins, ends, rows = tx.find_words(data, offsets)
        words = tx.hash_words(data, begins, ends)
        cuts = np.searchsorted(rows, np.arange(n + 1))
        padded = np.append(words, np.zeros(SHINGLE, np.uint64))
        joined = sum(padded[i : i + len(words)] * _PLACE[i] for i in range(SHINGLE)) if len(words) else words
        joined = tx.mix(joined)
        sets = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a >= SHINGLE:
                sets.append(np.unique(joined[a : b - SHINGLE + 1]))
            elif b > a:
                sets.append(tx.mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
            else:
                sets.append(words[:0])
        yield start, sets, np.array([tx.mix(s.sum(keepdims=True) ^ np.uint64(len(s)))[0] if len(s) else 0 for s in sets], np.uint64).view(np.int64)


def sketches(sets: list[np.ndarray], size: int = SKETCH_WORDS) -> pa.Array:
    """A bitmap of ``size`` 64-bit words of each set, with the bit of every shingle's hash set."""
    bits = np.zeros((len(sets), size * 64), np.uint8)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits[row, np.concatenate(sets) % np.uint64(size * 64)] = 1
    words = np.packbits(bits, axis=1).view(np.int64).ravel()
    return pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * size, words)


def counter_of(shingles: np.ndarray) -> np.ndarray:
    """The place of each shingle in the table of counters."""
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def measure_sets(docs: DataFrame) -> DataFrame:
    """doc_id, node (hash of the set, NULL if empty) and size of every row.

    Further rows, which have a ``part``, hold the counters of each task's shingles instead.
    """
    names = ["doc_id", "node", "size", "part", "counters"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for start, sets, nodes in shingle_sets(batch["text"]):
                distinct = np.unique(nodes, return_index=True)[1]
                total += np.bincount(counter_of(np.concatenate([sets[i] for i in distinct])), minlength=COUNTERS).astype(np.uint32)
                sizes = np.array([len(s) for s in sets])
                columns = [batch["doc_id"].slice(start, len(sets)), pa.array(nodes, mask=sizes == 0), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays([*columns, *[pa.nulls(len(sets), kind) for kind in kinds[3:]]], names)
        if total.any():
            packed = [zstandard.compress(part.tobytes(), 1) for part in np.split(total, COUNTER_PARTS)]
            columns = [*[pa.nulls(COUNTER_PARTS, kind) for kind in kinds[:3]], pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(packed)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, node long, size long, part int, counters binary")


def count_shingles(measured: DataFrame) -> np.ndarray:
    """How common the shingles of each place in the table of counters are, in steps of about a tenth.

    The coarse steps also keep chance differences between rare shingles out of their order.
    """

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // COUNTER_PARTS, np.uint64)
        for packed in table["counters"]:
            total += np.frombuffer(zstandard.decompress(packed.as_py()), np.uint32)
        steps = np.minimum(8 * np.log2(1.0 + total), 255).astype(np.uint8)
        return pa.table({"part": table["part"][:1], "counters": pa.array([steps.tobytes()], pa.binary())})

    counters = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.uint8)
    tasks = measured.where("part is not null").select("part", "counters")
    for part, total in tasks.groupBy("part").applyInArrow(add, "part int, counters binary").collect():
        counters[part] = np.frombuffer(total, np.uint8)
    return counters.ravel()


def prefix(size: int) -> int:
    """How many first shingles hold one of any similar set: those beyond four fifths, and one."""
    return size - (4 * size + 4) // 5 + 1


def boundary(measured: DataFrame) -> int:
    """The size from which sets count as large."""
    sizes = dict(measured.where(F.col("size").between(1, LARGEST_SMALL_SET)).groupBy("size").count().collect())
    budget = (measured.agg(F.sum("size")).first()[0] or 0) / 5 / 10
    for size in range(1, LARGEST_SMALL_SET):
        budget -= sizes.get(size, 0) * prefix(size) * (prefix(size) + 1) / 2
        if budget < 0:
            return size
    return LARGEST_SMALL_SET


def signatures(docs: DataFrame, counters: np.ndarray, large: int) -> DataFrame:
    """(key, node, size, left): the pairs of shingles of small sets and the list entries of large ones.

    ``left`` is the most that the set can share with one for which this is the first key in
    common. Each task signs a set once, however many copies it has.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed: set[int] = set()
        for batch in batches:
            for _, sets, nodes in shingle_sets(batch["text"]):
                new = [i for i in np.unique(nodes, return_index=True)[1].tolist() if len(sets[i]) > 3 and int(nodes[i]) not in signed]
                signed.update(nodes[new].tolist())
                keys, left = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
                times = []
                for i in new:
                    shingles, size = sets[i], len(sets[i])
                    first = shingles[np.lexsort((shingles, counters[counter_of(shingles)]))[: prefix(size) + 1]]
                    before = len(keys)
                    if size < large:
                        a, b = np.triu_indices(len(first), 1)
                        keys.append(tx.mix(first[a] * _PLACE[0] + first[b] * _PLACE[1]).view(np.int64))
                        left.append((size - b + 1).astype(np.int32))
                    if 5 * size >= 4 * large:
                        keys.append(first[: prefix(size)].view(np.int64))
                        left.append(np.arange(size, size - prefix(size), -1, dtype=np.int32))
                    times.append(sum(map(len, keys[before:])))
                sizes = np.array([len(sets[i]) for i in new], np.int32)
                columns = [np.concatenate(keys), np.repeat(nodes[new], times), np.repeat(sizes, times), np.concatenate(left)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "node", "size", "left"])

    return docs.select("text").mapInArrow(sign, "key long, node long, size int, left int")


def shared_signatures(signed: DataFrame) -> DataFrame:
    """The distinct signatures whose key some other node of a fitting size may share."""
    by_key = Window.partitionBy("key")
    among = signed.select("*", F.min("size").over(by_key).alias("least"), F.min("node").over(by_key).alias("low"), F.max("node").over(by_key).alias("high"))
    return among.where("low <> high and 9 * left >= 4 * (size + least)").select("key", "node", "size", "left").distinct()


def describe_sets(docs: DataFrame, measured: DataFrame, nodes: DataFrame, describe: Callable[[list[np.ndarray]], list[pa.Array]], schema: str) -> DataFrame:
    """One row for each wanted node: the node and what ``describe`` tells of its set, in columns of ``schema``.

    Each node is read from one of its documents. A bitmap of their ids, of fixed size, drops
    most other texts before they are cut into words; a join drops the rest.
    """
    chosen = measured.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    bit = F.pmod("doc_id", F.lit(FILTER_BITS)) + 1
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    found = chosen.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    for bucket, part in found.collect():
        bits[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    names = ["node", *[column.split()[0] for column in schema.split(", ")]]

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["doc_id"].fill_null(0).to_numpy() % FILTER_BITS
            wanted = ((bits[place >> 3] >> (place & 7)) & 1).astype(bool) | batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            for _, sets, nodes in shingle_sets(batch["text"].filter(pa.array(wanted))):
                first = [i for i in np.unique(nodes, return_index=True)[1].tolist() if len(sets[i])]
                if first:
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[first]), *describe([sets[i] for i in first])], names)

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(select, f"node long, {schema}")
    return rows.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def draw(sets: list[np.ndarray]) -> list[pa.Array]:
    """Size, large bitmap and small bitmap of each set."""
    return [pa.array([len(s) for s in sets]), sketches(sets), sketches(sets, OUTLINE_WORDS)]


def list_shingles(sets: list[np.ndarray]) -> list[pa.Array]:
    return [pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]


def may_be_similar(pairs: DataFrame, drawn: DataFrame, bitmap: str) -> DataFrame:
    """The pairs (a, b) whose bitmaps (``sketch`` or ``outline``) leave room for enough common shingles.

    Each bit that only one set has is a shingle that the other lacks.
    """
    with_a = pairs.join(drawn.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col(bitmap).alias("of_a")), "a")
    with_both = with_a.join(drawn.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col(bitmap).alias("of_b")), "b")
    lacking = "aggregate(zip_with({}, {}, (x, y) -> bit_count(x & ~y)), 0, (sum, n) -> sum + n)"
    room = F.least(F.col("size_a") - F.expr(lacking.format("of_a", "of_b")), F.col("size_b") - F.expr(lacking.format("of_b", "of_a")))
    return with_both.where(9 * room >= 4 * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    with_both = with_a.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = with_both.select("a", "b", (F.size("of_a") + F.size("of_b")).alias("sizes"), F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
    return shared.where("100 * shared >= 80 * (sizes - shared)").select("a", "b")


def similar_components(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_shingles and component_id of every document; ``folder`` takes the tables between."""
    spark = docs.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = kept(measure_sets(docs), "sets")
    measured = counted.where("part is null")
    shared = kept(shared_signatures(signatures(docs, count_shingles(counted), boundary(measured))), "signatures")
    degree = shared.groupBy("node").agg(F.count("*").alias("degree"))
    drawn = kept(describe_sets(docs, measured, degree.select("node"), draw, "size long, sketch array<long>, outline array<long>"), "sketches")
    components = degree.select("node", F.col("node").alias("component"), "degree")
    links = tested = spark.createDataFrame([], "a long, b long")
    for turn in range(STAR_ROUNDS + 1):
        members = shared.join(components, "node")
        split = members.groupBy("key").agg(
            F.max(F.struct(*([F.col("degree")] if turn == 0 else []), F.xxhash64("node", F.lit(turn)), "node", "size", "left", "component")).alias("hub"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low <> high")
        ends = [F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")]
        mine = members.select("key", F.col("node").alias("x"), F.col("size").alias("size_a"), F.col("left").alias("left_a"), F.col("component").alias("of_x"))
        if turn < STAR_ROUNDS:
            other = split.select("key", F.col("hub.node").alias("y"), F.col("hub.size").alias("size_b"), F.col("hub.left").alias("left_b"), F.col("hub.component").alias("of_y"))
            pairs = mine.join(other, "key").where("of_x <> of_y")
        else:
            mine = mine.join(split.select("key"), "key", "left_semi")
            pairs = mine.join(mine.toDF("key", "y", "size_b", "left_b", "of_y"), "key").where("of_x < of_y")
        pairs = may_be_similar(may_be_similar(pairs.where(SIMILAR).select(*ends).distinct(), drawn, "outline"), drawn, "sketch")
        pairs = kept(pairs.join(tested, ["a", "b"], "left_anti"), f"pairs-{turn}")
        if pairs.isEmpty():
            continue
        tested = tested.union(pairs)
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = kept(describe_sets(docs, measured, nodes, list_shingles, "shingles array<long>"), f"shingles-{turn}")
        links = links.union(kept(verified(pairs, sets), f"links-{turn}"))
        found = connected_components(links, "a", "b")
        components = degree.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "degree")
        components = kept(components, f"components-{turn}")
    named = measured.join(components.select("node", "component"), "node", "left").select("doc_id", "size", F.coalesce("component", "node").alias("component"))
    names = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("name"))
    return named.join(names, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("name")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """The documents that have the smallest id of their component, with all their columns.

    Of repeated rows with that id all stay.
    """
    found = similar_components(docs, folder)
    others = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of similar documents in ``source_dir``."""
    return similar_components(spark.read.parquet(f"{source_dir}/documents.parquet"), new_work_dir(spark, "jaccard"))
