"""Keep web pages in WARC archives and find them again by address.

Every record is a gzip member of its own, so it can be read alone. The capture index has two levels:
captures sorted by a key with the host reversed (so a site and its subdomains lie together) are
packed into compressed blocks, and the first key of each block goes into a small directory at the end
of its index file. A lookup searches the directory, reads the blocks that may hold the key, searches
them, and reads just the records found.

Tasks write archive and index files through Arrow's file systems (local, HDFS and object stores) under
new names. Only files named in the tables that Spark commits count, so a task that is repeated after
a lost executor leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.url_filter import host_of
from salescope.outputs import write_table
from salescope.workers import ship_by_value

ship_by_value(__name__)

# An archive file is closed once it has so many bytes.
ARCHIVE_BYTES = 1 << 30
# Captures, and bytes of their keys, in an index block; captures in an index file.
BLOCK_ROWS, BLOCK_BYTES, INDEX_ROWS = 3_000, 1 << 20, 5_000_000
# Neighbouring records are read together up to so many bytes; one task reads records that start
# within so many bytes of an archive.
READ_BYTES, TASK_BYTES = 1 << 20, 64 << 20
# Payloads at least this long are stored once.
LEAST_SHARED = 1000
# Up to this many digests of repeated payloads are sent to every task; more are joined by shuffle.
BROADCAST_DIGESTS = 500_000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = "key string, archive string, start long, size long"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


@dataclass(frozen=True)
class Archive:
    """``captures``: (key, archive, start, size), where each record lies. ``index``: (first, file,
    start, size), the first key of each index file and where its directory lies."""

    captures: DataFrame
    index: DataFrame


def capture_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for an address; ``)`` and the address if it has no host.
    The case of the path counts, a fragment does not; a null address is empty."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*|#.*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host_of(url), r"\.")), ","), F.lit(")"), rest)


class _Output:
    """A new file below ``folder``."""

    def __init__(self, folder: str, ending: str) -> None:
        self.path, self.size = f"{folder}/{uuid.uuid4().hex}{ending}", 0
        store, at = fs.FileSystem.from_uri(self.path)
        store.create_dir(at.rpartition("/")[0], recursive=True)
        self.stream = store.open_output_stream(at, compression=None)

    def add(self, data: bytes) -> tuple[int, int]:
        """Append ``data``; returns where it starts and its size."""
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data), len(data)


class _Input:
    """Ranges of files; the last file stays open."""

    def __init__(self) -> None:
        self.path, self.file = None, None

    def read(self, path: str, start: int, size: int) -> bytes:
        if path != self.path:
            store, at = fs.FileSystem.from_uri(path)
            self.path, self.file = path, store.open_input_file(at)
        return self.file.read_at(size, start)


def _record(page: dict, date: str) -> bytes:
    """A response with the page's HTML, or a revisit with the HTTP header alone."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["html"]
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n"
            % page["payload_bytes"])
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Date": date,
            "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()}
    if page["url"] is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    if revisit:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def _parse(data: bytes) -> tuple:
    """The columns of ``_RECORD`` from the bytes of one record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page, other = (re.search(r"urn:page:(-?\d+)", fields.get(f, "")) for f in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    return (page and int(page[1]), fields.get("WARC-Target-URI"), fields["WARC-Type"], other and int(other[1]),
            full, digest, None if revisit else payload)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_CAPTURE_ROWS = pa.schema([("key", pa.string()), ("archive", pa.string()), ("start", pa.int64()), ("size", pa.int64())])
_INDEX_ROWS = pa.schema([("first", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())])
_BLOCK_ROWS = pa.schema([("file", pa.string()), ("start", pa.int64()), ("size", pa.int64()), ("key", pa.string())])
_RECORD_ROWS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _with_originals(pages: DataFrame, folder: str, least_shared: int) -> DataFrame:
    """Add digest and length of each page's HTML and the page it is stored with, if another."""
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"),
                         F.octet_length(html).cast("long").alias("payload_bytes"))
    originals = write_table(
        sized.where(F.col("payload_bytes") >= least_shared).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "original"), f"{folder}/originals")
    few = originals.count() <= BROADCAST_DIGESTS
    joined = sized.join(F.broadcast(originals) if few else originals, "digest", "left")
    other = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    return joined.withColumn("refers_to", other).withColumn(
        "html", F.when(F.col("refers_to").isNull(), F.col("html").cast("binary")))


def write_archive(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED) -> Archive:
    """Write a record for each row of ``pages`` (page_id, url, html) below ``folder``, and the index.

    Of pages with equal HTML of at least ``least_shared`` bytes, the one with the largest page_id is
    stored as a response; the others are revisits that refer to it. Null HTML is an empty payload, a
    null url has the empty key, and rows that repeat a page_id are records of their own. A record is
    held in memory whole. An empty table gives an archive without records; other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            captures = []
            for row in range(len(batch)):
                page = batch.slice(row, 1).to_pylist()[0]
                out = out or _Output(f"{folder}/archives", ".warc.gz")
                captures.append((page["key"], out.path, *out.add(gzip.compress(_record(page, date), 6, mtime=0))))
                if out.size >= ARCHIVE_BYTES:
                    out.stream.close()
                    out = None
            yield _rows(captures, _CAPTURE_ROWS)
        if out:
            out.stream.close()

    keyed = _with_originals(pages, folder, least_shared).withColumn("key", capture_key(F.col("url")))
    captures = write_table(keyed.mapInArrow(write, _CAPTURE), f"{folder}/captures")
    return Archive(captures, _write_index(captures, folder))


def _write_index(captures: DataFrame, folder: str) -> DataFrame:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, directory, block, size = None, [], [], 0

        def close_block() -> None:
            directory.append((block[0][0], *out.add(zlib.compress(json.dumps(list(zip(*block))).encode()))))

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                out = out or _Output(f"{folder}/index", ".idx")
                block.append(row)
                size += len(row[0])
                if len(block) >= BLOCK_ROWS or size >= BLOCK_BYTES:
                    close_block()
                    block, size = [], 0
        if block:
            close_block()
        if out:
            place = out.add(zlib.compress(json.dumps(list(zip(*directory))).encode()))
            out.stream.close()
            yield _rows([(directory[0][0], out.path, *place)], _INDEX_ROWS)

    files = captures.count() // INDEX_ROWS + 1
    order = ["key", "archive", "start"]
    return write_table(captures.repartitionByRange(files, *order).sortWithinPartitions(*order).mapInArrow(
        write, "first string, file string, start long, size long"), f"{folder}/directory")


def _may_hold(firsts: list[str], key: str) -> range:
    """Which of several sorted stretches, of which only the first keys are known, may hold ``key``."""
    return range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key))


def find_captures(archive: Archive, urls: DataFrame) -> DataFrame:
    """(key, archive, start, size) of every record whose address has the key of one of ``urls`` (url),
    once each. The list of index files, one per INDEX_ROWS captures, is sent to all tasks."""
    index = sorted(tuple(row) for row in archive.index.collect())
    firsts = [row[0] for row in index]

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, at, directory = _Input(), None, []
        for batch in batches:
            found = []
            for key in batch["key"].to_pylist():
                for i in _may_hold(firsts, key):
                    if i != at:
                        at, directory = i, json.loads(zlib.decompress(source.read(*index[i][1:])))
                    found += [(index[i][1], directory[1][b], directory[2][b], key)
                              for b in _may_hold(directory[0], key)]
            yield _rows(found, _BLOCK_ROWS)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, at, block = _Input(), None, []
        for batch in batches:
            found = []
            for file, start, size, key in zip(*(column.to_pylist() for column in batch.columns)):
                if at != (file, start):
                    at, block = (file, start), json.loads(zlib.decompress(source.read(file, start, size)))
                rows = slice(bisect_left(block[0], key), bisect_right(block[0], key))
                found += zip(*(column[rows] for column in block))
            yield _rows(found, _CAPTURE_ROWS)

    keys = urls.select(capture_key(F.col("url")).alias("key")).distinct()
    blocks = keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        find_blocks, "file string, start long, size long, key string")
    return (blocks.repartition("file", "start").sortWithinPartitions("file", "start", "key")
            .mapInArrow(search_blocks, _CAPTURE))


def read_records(captures: DataFrame) -> DataFrame:
    """The records at ``captures``: (page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload). Length and digest are those of the full payload, also for revisits,
    whose own payload is null."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, run = _Input(), []

        def records() -> pa.RecordBatch:
            first, (_, last, size) = run[0], run[-1]
            data = source.read(first[0], first[1], last + size - first[1])
            return _rows([_parse(gzip.decompress(data[start - first[1]:start - first[1] + size]))
                          for _, start, size in run], _RECORD_ROWS)

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("archive", "start", "size"))):
                if run and (run[-1][0] != row[0] or run[-1][1] + run[-1][2] != row[1]
                            or row[1] + row[2] - run[0][1] > READ_BYTES):
                    yield records()
                    run = []
                run.append(row)
        if run:
            yield records()

    part = F.floor(F.col("start") / TASK_BYTES)
    return (captures.withColumn("part", part).repartition("archive", "part")
            .sortWithinPartitions("archive", "start").mapInArrow(read, _RECORD))
