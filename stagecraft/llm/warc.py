"""WARC archives of captured pages with a two-level index for range reads.

``write_archive`` stores each page as a compressed record of its own. Pages with equal
payloads are stored once: the smallest page id keeps the payload, the others become
revisit records that refer to it. The index has two levels. The captures, sorted by
URL with its host reversed (``com,example,www)/path``), lie in compressed blocks, and a
sparse directory keeps the first key and the place of each block. ``read_pages`` finds a
capture by binary search in the directory, reads one block, and then reads just the
record's bytes.

Archive and index files go to storage that all executors share, under names that no
retried task repeats; only what finished tasks report is ever read.

NULL html is an empty payload, and a NULL URL an empty one. Of repeated rows with the
smallest page id, each keeps its payload. Rows with a NULL page id revisit a page that has
one. An empty table gives no rows. Only the page_id, url and html columns play a part.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.session import new_work_dir

RECORD_FILE_BYTES = 256 << 20
INDEX_FILE_BYTES = 16 << 20
BLOCK_LINES = 3000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LOCATION = "file string, offset long, length long"


@dataclass(frozen=True)
class Archive:
    """Where an archive's parts lie: record files, and the tables of captures and index blocks."""

    folder: str

    @property
    def captures(self) -> str:
        return f"{self.folder}/captures"

    @property
    def directory(self) -> str:
        return f"{self.folder}/directory"


def url_key(url: str) -> Column:
    """The URL with its scheme and fragment dropped and its host reversed, as sort key."""
    parts = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*).*$"
    whole = F.coalesce(F.col(url), F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(whole, parts, 1)), r"\.")), ",")
    return F.when(whole.rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(whole, parts, 2))).otherwise(whole)


def capture_key() -> Column:
    """The sort key of a capture: URL key, then page id."""
    return F.concat_ws(" ", url_key("url"), F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0"))


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the response's headers, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> dict[str, str | bytes]:
    """Headers of a record, with its HTTP headers, and its payload under ``payload``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    found: dict[str, str | bytes] = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(found["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    found["payload_bytes"] = re.search(rb"Content-Length: (\d+)", http)[1].decode()
    return found | {"payload": payload}


def compress(data: bytes) -> bytes:
    """A gzip member, the same for the same data."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


class RollingFile:
    """Appends to files of bounded size in a folder and tells where each piece lies."""

    def __init__(self, folder: str, suffix: str, limit: int) -> None:
        self.folder, self.suffix, self.limit, self.stream, self.at = folder, suffix, limit, None, 0

    def append(self, data: bytes) -> tuple[str, int, int]:
        if self.stream is None or self.at >= self.limit:
            self.close()
            self.name, self.at = f"{self.folder}/{uuid.uuid4().hex}{self.suffix}", 0
            system, path = fs.FileSystem.from_uri(self.name)
            system.create_dir(path.rpartition("/")[0])
            self.stream = system.open_output_stream(path, compression=None)
        self.stream.write(data)
        self.at += len(data)
        return self.name, self.at - len(data), len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()


class RangeReader:
    """Reads pieces of files, keeping the last file open."""

    def __init__(self) -> None:
        self.name, self.file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            system, path = fs.FileSystem.from_uri(name)
            self.name, self.file = name, system.open_input_file(path)
        return zlib.decompress(self.file.read_at(length, offset), 31)


def table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch for a schema of strings and longs."""
    kinds = [part.split(" ") for part in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if kind == "string" else pa.int64()) for c, (_, kind) in zip(columns, kinds)], [name for name, _ in kinds])


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> Archive:
    """Write a record for every page and the index over them into a new folder.

    Payloads below ``least_bytes`` are stored with every page.
    """
    archive = Archive(folder)
    spark = pages.sparkSession
    stored = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    stored = stored.select("*", capture_key().alias("key"), F.sha1(F.col("html").cast("binary")).alias("digest"))
    firsts = (
        stored.where(F.octet_length("html") >= least_bytes)
        .groupBy(F.col("digest").alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to")
    found = f"key string, {LOCATION}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RollingFile(f"{folder}/records", ".warc.gz", RECORD_FILE_BYTES)
        for batch in batches:
            rows = []
            for page_id, url, html, key, digest, first in zip(*(batch[i] for i in range(6))):
                code = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                data = record(page_id.as_py(), url.as_py(), html.as_py().encode(), code, first.as_py(), date)
                rows.append((key.as_py(), *out.append(compress(data))))
            yield table(rows, found)
        out.close()

    joined = stored.join(firsts, "digest", "left").select("page_id", "url", "html", "key", "digest", refers_to)
    joined.mapInArrow(write, found).write.parquet(archive.captures)

    places = f"first_key string, last_key string, {LOCATION}"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, lines = RollingFile(f"{folder}/index", ".idx.gz", INDEX_FILE_BYTES), []

        def block(part: list[list]) -> tuple:
            return (part[0][0], part[-1][0], *out.append(compress("\n".join(map(json.dumps, part)).encode())))

        for batch in batches:
            lines += map(list, zip(*(column.to_pylist() for column in batch.columns)))
            whole = len(lines) - len(lines) % BLOCK_LINES
            yield table([block(lines[i : i + BLOCK_LINES]) for i in range(0, whole, BLOCK_LINES)], places)
            lines = lines[whole:]
        if lines:
            yield table([block(lines)], places)
        out.close()

    captures = spark.read.parquet(archive.captures)
    captures.repartitionByRange("key", "offset").sortWithinPartitions("key", "file", "offset").mapInArrow(index, places).write.parquet(archive.directory)
    return archive


def find_captures(archive: Archive, keys: DataFrame) -> DataFrame:
    """Places of all records with the given capture keys (column ``key``).

    The first and last key of every index file, one row for 16 MB of index, decide which
    file a key may be in. Each file's directory and keys then meet in one task.
    """
    directory = keys.sparkSession.read.parquet(archive.directory)
    files = directory.groupBy("file").agg(F.min("first_key").alias("low"), F.max("last_key").alias("high")).orderBy("high", "low").collect()
    lows, highs, names = ([row[name] for row in files] for name in ("low", "high", "file"))

    @F.arrow_udf("array<string>")
    def may_hold(wanted: pa.Array) -> pa.Array:
        found = []
        for key in wanted.to_pylist():
            i = last = bisect_left(highs, key)
            while last < len(lows) and lows[last] <= key:
                last += 1
            found.append(names[i:last])
        return pa.array(found, pa.list_(pa.string()))

    def search(wanted: pa.Table, blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by([("last_key", "ascending"), ("first_key", "ascending")]).to_pylist()
        ends, reader, rows, held, lines = [b["last_key"] for b in blocks], RangeReader(), [], None, []
        for key in sorted(wanted["key"].to_pylist()):
            i = bisect_left(ends, key)
            while i < len(blocks) and blocks[i]["first_key"] <= key:
                if held != i:
                    held, lines = i, [json.loads(x) for x in reader.read(*(blocks[i][c] for c in ("file", "offset", "length"))).split(b"\n")]
                at = bisect_left(lines, [key])
                while at < len(lines) and lines[at][0] == key:
                    rows.append(tuple(lines[at][1:]))
                    at += 1
                i += 1
        return pa.Table.from_batches([table(rows, LOCATION)])

    routed = keys.select("key").distinct().select("key", F.explode(may_hold("key")).alias("file"))
    return routed.groupBy("file").cogroup(directory.groupBy("file")).applyInArrow(search, LOCATION)


def read_pages(places: DataFrame) -> DataFrame:
    """Read and check the records at the given places, those of one file in order.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and html, which
    is NULL for revisits.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"

    def number(urn: str) -> int | None:
        text = urn.strip("<>").rpartition(":")[2]
        return int(text) if text else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RangeReader()
        for batch in batches:
            rows, size = [], 0
            for place in batch.to_pylist():
                found = parse(reader.read(place["file"], place["offset"], place["length"]))
                kind, digest = found["WARC-Type"], found["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and base64.b32encode(hashlib.sha1(found["payload"]).digest()).decode() != digest:
                    raise ValueError(f"payload of {found['WARC-Record-ID']} does not match its digest")
                first = number(found["WARC-Refers-To"]) if kind == "revisit" else None
                html = found["payload"].decode() if kind == "response" else None
                rows.append((number(found["WARC-Record-ID"]), int(found["payload_bytes"]), digest, kind, first, html))
                size += len(found["payload"])
                if size > 16 << 20:
                    yield table(rows, schema)
                    rows, size = [], 0
            yield table(rows, schema)

    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Archive the pages of ``source_dir``, then look every page up again and describe its record."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    archive = write_archive(pages, folder or new_work_dir(spark, "archive"))
    return read_pages(find_captures(archive, pages.select(capture_key().alias("key")))).drop("html")
