"""Token ids of documents in files from which single documents can be read.

``write_store`` encodes every text and appends an end mark. Documents lie in ascending id
order, each compressed on its own with a zstandard dictionary that all files share, so a
short document costs few bytes and can be read without its neighbours. The dictionary is
trained on the serialized ids of a bounded sample of documents (``SAMPLE_DOCUMENTS``, at
most ``SAMPLE_CHARACTERS`` of each); it decides how small the files are, not what they hold.

A file is, with all numbers little-endian::

    header   magic "TOKIDS01", bytes per id (1 byte), SHA-256 of the dictionary (32 bytes)
    frames   one zstandard frame a document
    index    int64 arrays: document ids, ends of frames, ids up to the end of each document
    trailer  int64: documents, documents that have an id, start of the index; the magic again

``read_store`` returns all documents, ``Reader.find`` one, by binary search in the index.

Files have names that no retried task repeats, and only what finished tasks report is
read. NULL texts are empty. Every row is kept: repeated ids follow each other, NULL ids
come last. An empty table makes a store without files. A document's ids must fit the 2 GB
of one value. Only the doc_id and text columns play a part.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from stagecraft.llm.text import slices
from stagecraft.session import new_work_dir

MAGIC = b"TOKIDS01"
HEADER = struct.Struct("<8sB32s")
TRAILER = struct.Struct("<qqq8s")
END_ID = 1
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARACTERS = 20_000
DICTIONARY_BYTES = 64 << 10
FILE_BYTES = 256 << 20
READ_BYTES = 4 << 20
TEXT_BYTES = 8 << 20
KNOWN_WORDS = 700_000
FILES = "task long, number long, file string, documents long, tokens long"


@lru_cache(maxsize=1)
def encoder_of(tokenizer_file: str) -> WordEncoder:
    """The encoder of a worker process, which keeps its words from task to task."""
    return WordEncoder(tokenizer_file)


class WordEncoder:
    """Encodes whole texts with a tokenizer for which white space only separates words.

    Such a tokenizer gives a text the ids of its words, one after the other, so each
    distinct word is encoded once and remembered, up to ``KNOWN_WORDS``. Words of plain
    letters, digits and signs are first cut into the parts that the tokenizer would cut
    them into. Many words share these, and they can be encoded together, as the last piece
    of each part bears the tokenizer's mark of a word's end.
    """

    PLAIN = re.compile("[!-&(-;=?-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")  # neither quotes nor angle brackets
    PART = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.parts = Tokenizer(self.tokenizer.model)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), as_bytes])
        mark = self.tokenizer.model.end_of_word_suffix
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(mark)]] = True
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def learn(self, words: list[str]) -> None:
        """Encode and remember new words."""
        plain = {word: self.PART.findall(word.lower()) for word in words if self.PLAIN.fullmatch(word)}
        parts = [part for part in dict.fromkeys(chain.from_iterable(plain.values())) if part not in self.numbers]
        ids = np.array(self.parts.encode(" ".join(parts), add_special_tokens=False).ids, np.uint32)
        self.remember(parts, ids, np.append(0, np.flatnonzero(self.last[ids]) + 1))
        longer = [word for word in plain if word not in self.numbers]
        used = [self.numbers[part] for word in longer for part in plain[word]]
        sizes = np.fromiter((len(plain[word]) for word in longer), np.int64, len(longer))
        self.remember(longer, *gather(self.ids, self.ends, np.array(used, np.int64), np.append(0, np.cumsum(sizes))))
        others = [word for word in words if word not in plain]
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        self.remember(others, np.fromiter(chain.from_iterable(found), np.uint32), np.append(0, np.cumsum([len(ids) for ids in found])).astype(np.int64))

    def remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ends = np.append(self.ends, self.ends[-1] + ends[1:])
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text; NULL is empty."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        self.learn([word for word in distinct if word not in self.numbers])
        number = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        cuts = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)))
        ids, ends = gather(self.ids, self.ends, number[coded.indices.to_numpy()], cuts)
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]


def gather(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the ``chosen`` runs of ``values``, and tell where the runs before each cut end."""
    begins, sizes = ends[chosen], ends[chosen + 1] - ends[chosen]
    after = np.append(0, np.cumsum(sizes))
    return values[np.arange(after[-1]) + np.repeat(begins - after[:-1], sizes)], after[cuts]


def train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A zstandard dictionary for the serialized ids of documents like these."""
    share = -(-docs.count() // SAMPLE_DOCUMENTS) or 1
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).limit(SAMPLE_DOCUMENTS)
    texts = [row[0] for row in some.select(F.left(F.coalesce("text", F.lit("")), F.lit(SAMPLE_CHARACTERS))).collect()]
    encoder = WordEncoder(tokenizer_file)
    samples = [ids.astype(f"<u{encoder.width}").tobytes() for ids in encoder.encode(pa.array(texts, pa.string()))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too few or too short to train on: their own bytes serve
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


class Writer:
    """Writes one file of a store."""

    def __init__(self, folder: str, width: int, dictionary: bytes) -> None:
        self.name, self.width = f"{folder}/documents/{uuid.uuid4().hex}.tok", width
        system, path = fs.FileSystem.from_uri(self.name)
        system.create_dir(path.rpartition("/")[0])
        self.stream = system.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        self.ids: list[int | None] = []
        self.frames, self.tokens = [HEADER.size], [0]
        self.stream.write(HEADER.pack(MAGIC, width, hashlib.sha256(dictionary).digest()))

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        frame = self.compressor.compress(ids.astype(f"<u{self.width}").tobytes())
        self.stream.write(frame)
        self.ids.append(doc_id)
        self.frames.append(self.frames[-1] + len(frame))
        self.tokens.append(self.tokens[-1] + len(ids))

    def close(self) -> tuple[str, int, int]:
        """Name, documents and ids of the finished file."""
        named = [i for i in self.ids if i is not None]
        index = [named + [0] * (len(self.ids) - len(named)), self.frames[1:], self.tokens[1:]]
        self.stream.write(np.array(index, "<i8").tobytes())
        self.stream.write(TRAILER.pack(len(self.ids), len(named), self.frames[-1], MAGIC))
        self.stream.close()
        return self.name, len(self.ids), self.tokens[-1]


class Reader:
    """Reads documents of one file by their place or id."""

    def __init__(self, name: str, dictionary: bytes) -> None:
        system, path = fs.FileSystem.from_uri(name)
        self.file = system.open_input_file(path)
        size = self.file.size()
        documents, self.named, start, end_magic = TRAILER.unpack(self.file.read_at(TRAILER.size, size - TRAILER.size))
        magic, self.width, digest = HEADER.unpack(self.file.read_at(HEADER.size, 0))
        if magic != MAGIC or end_magic != MAGIC:
            raise ValueError(f"{name} is not a whole file of token ids")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        index = np.frombuffer(self.file.read_at(24 * documents, start), "<i8").reshape(3, documents)
        self.ids, self.frames, self.tokens = index[0], np.append(HEADER.size, index[1]), np.append(0, index[2])
        self.decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def read(self, first: int, last: int) -> list[np.ndarray]:
        """Ids of the documents at places ``first`` to ``last - 1``."""
        begin = int(self.frames[first])
        data = self.file.read_at(int(self.frames[last]) - begin, begin)
        cuts = self.frames[first : last + 1] - begin
        return [np.frombuffer(self.decompressor.decompress(data[a:b]), f"<u{self.width}") for a, b in zip(cuts[:-1], cuts[1:])]

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Ids of all documents with this id."""
        first, last = np.searchsorted(self.ids[: self.named], [doc_id, doc_id + 1])
        return self.read(int(first), int(last)) if first < last else []


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of every document, with ``end_id`` after each, to a new folder."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    dictionary = train_dictionary(docs, tokenizer_file)
    docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.parquet(f"{folder}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, number = encoder_of(tokenizer_file), None, 0
        task = TaskContext.get().partitionId()

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(("task", "number", "file", "documents", "tokens"), (task, number, *out.close())))])

        for batch in batches:
            for first, _, offsets in slices(batch["text"], TEXT_BYTES):
                rows = batch.slice(first, len(offsets) - 1)
                encoded = encoder.encode(rows["text"])
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoded):
                    out = out or Writer(folder, encoder.width, dictionary)
                    out.append(doc_id, np.append(ids, np.uint32(end_id)))
                    if out.frames[-1] >= FILE_BYTES:
                        yield finished()
                        out, number = None, number + 1
        if out:
            yield finished()

    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, FILES).write.parquet(f"{folder}/files")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of every document of a store.

    ``ids`` holds unsigned 32-bit integers.
    """
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()[0])
    files = spark.read.schema(FILES).parquet(f"{folder}/files")  # one row for up to 256 MB
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(column.to_pylist() for column in batch.columns)):
                reader, first = Reader(file, dictionary), 0
                total = len(reader.ids)
                while first < total:
                    last = max(first + 1, int(np.searchsorted(reader.frames, reader.frames[first] + READ_BYTES, "right")) - 1)
                    ids = [ids.astype("<u4").tobytes() for ids in reader.read(first, last)]
                    named = pa.array(reader.ids[first:last], mask=np.arange(first, last) >= reader.named)
                    yield pa.RecordBatch.from_arrays([named, pa.array(start + reader.tokens[first:last]), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
                    first = last

    return placed.repartition(max(files.count(), 1), "file").mapInArrow(read, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write the documents of ``source_dir`` as token ids, read them back and describe them."""
    folder = folder or new_work_dir(spark, "token-ids")
    write_store(spark.read.parquet(f"{source_dir}/documents.parquet"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = read_store(spark, folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
