"""Write web pages as WARC files and read captures back through a two-level index.

Archives are compressed record by record, so one record can be read with one
range read.  Index lines, sorted by the URL with its host reversed, lie in
compressed blocks; each index file ends with a sparse directory that holds the
first key of each of its blocks.  A lookup binary-searches the index files, then
the directory, then the block, and reads the record.

Files are written and read where the tasks run, through ``pyarrow.fs``, so the
folder may be any shared storage that it knows (a mounted path, HDFS, S3, GCS).
A task that runs again writes new files; only those of the run that succeeded
are listed in the index.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.support import slices, stored
from wordtally.plans.catalog import scratch_path

REVISIT_BYTES = 100   # smaller payloads are stored each time
BLOCK_LINES = 2000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    uri = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and "://" not in folder else folder
    return fs.FileSystem.from_uri(uri)


def capture_key(url: str | Column = "url", page_id: str | Column = "page_id") -> Column:
    """Sort key of a capture: reversed host, rest of the URL, page id.

    ``http://www.example.org/a?b`` becomes ``org,example,www)/a?b``.
    """
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest, F.lit(" "),
                    F.coalesce(F.col(page_id).cast("string") if isinstance(page_id, str) else page_id, F.lit("-")))


def _record(row: dict, date: str) -> bytes:
    """One compressed WARC record: an HTTP response with the page, or one without that names the page that holds it."""
    revisit = row["refers_to"] is not None
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(row['payload'])}\r\n\r\n").encode()
    block = http if revisit else http + row["payload"]
    target = quote(row["url"] or "", safe="!#$%&'()*+,/:;=?@[]~") or "about:blank"
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
            ("WARC-Date", date), ("WARC-Target-URI", target),
            ("WARC-Payload-Digest", f"sha256:{row['digest']}"), ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", len(block)), ("WARC-Page-ID", json.dumps(row["page_id"])),
            ("WARC-Payload-Length", len(row["payload"]))]
    if target != row["url"]:  # characters that a header can't hold, or no address at all
        head.append(("WARC-Page-URL", json.dumps(row["url"])))
    if revisit:
        head += [("WARC-Profile", _PROFILE), ("WARC-Refers-To-Page", json.dumps(row["refers_to"]))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _write_archive(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for part in slices(batches, "payload"):
            out = out or storage.open_output_stream(f"{path}/{name}", compression=None)
            places = []
            for row in part.to_pylist():
                data = _record(row, date)
                out.write(data)
                places.append((at, len(data)))
                at += len(data)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([name] * len(places), pa.string()),
                 *(pa.array([p[i] for p in places], pa.int64()) for i in (0, 1))],
                names=["key", "file", "start", "size"])
        if out:
            out.close()
    return run


def _write_index(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        name, at, out, lines, directory = f"{uuid.uuid4().hex}.index", 0, None, [], []

        def flush() -> None:
            nonlocal at, lines
            data = gzip.compress(json.dumps(lines).encode(), compresslevel=4, mtime=0)
            directory.append((lines[0][0], at, len(data)))
            out.write(data)
            at, lines = at + len(data), []

        for batch in batches:
            out = out or storage.open_output_stream(f"{path}/{name}", compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    flush()
        if out:
            if lines:
                flush()
            data = gzip.compress(json.dumps(directory).encode(), mtime=0)
            out.write(data)
            out.close()
            if directory:
                yield pa.RecordBatch.from_pydict(
                    {"first_key": [directory[0][0]], "file": [name], "start": [at], "size": [len(data)]})
    return run


@dataclass(frozen=True)
class Archive:
    """Where the archives lie, and the first key and directory of each index file, in key order."""

    folder: str
    files: list[tuple[str, str, int, int]]


def write_archive(pages: DataFrame, folder: str | None = None) -> Archive:
    """Write a record for each row of ``pages`` (page_id, url, html) and index them.

    A null html is an empty payload.  Among equal payloads of at least
    ``REVISIT_BYTES`` bytes the one with the smallest page id is kept as a
    response and the others refer to it.  Repeated rows each get a record.
    ``folder`` is a new folder on shared storage; by default one below the
    session's checkpoint folder.
    """
    folder = folder or scratch_path(pages.sparkSession, "archive")
    storage, path = _storage(folder)
    storage.create_dir(path)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", capture_key().alias("key"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    repeated = stored(rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                      .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1").drop("_n"), "repeated-payloads")
    tagged = rows.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("_first").eqNullSafe(F.col("page_id")), F.col("_first"))).drop("_first")
    line = "key string, file string, start bigint, size bigint"
    captures = stored(tagged.mapInArrow(_write_archive(folder, date), line), "captures")
    index = stored(captures.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        _write_index(folder), line.replace("key", "first_key", 1)), "capture-index")
    # One row for each index file, so at most one for each task that wrote one.
    return Archive(folder, sorted((tuple(r) for r in index.collect()), key=lambda r: r[0].encode()))


class _Reader:
    """Range reads of index blocks and records; keeps the directory and block read last."""

    def __init__(self, archive: Archive) -> None:
        self.storage, self.path = _storage(archive.folder)
        self.files = archive.files
        self.first = [f[0].encode() for f in archive.files]
        self.open: dict[str, pa.NativeFile] = {}
        self.kept: dict[str, tuple] = {}

    def read(self, name: str, start: int, size: int) -> bytes:
        if name not in self.open:
            if len(self.open) >= 64:
                self.open.pop(next(iter(self.open))).close()
            self.open[name] = self.storage.open_input_file(f"{self.path}/{name}")
        return self.open[name].read_at(size, start)

    def lines(self, level: str, name: str, start: int, size: int) -> tuple[list, list[bytes]]:
        place = (name, start)
        if self.kept.get(level, (None,))[0] != place:
            lines = json.loads(gzip.decompress(self.read(name, start, size)))
            self.kept[level] = (place, lines, [line[0].encode() for line in lines])
        return self.kept[level][1:]

    def find(self, key: str) -> Iterator[bytes]:
        """Compressed records of a capture key."""
        wanted = key.encode()
        for _, name, start, size in self.files[max(bisect_left(self.first, wanted) - 1, 0):]:
            blocks, firsts = self.lines("directory", name, start, size)
            if firsts[0] > wanted:
                return
            for _, at, length in blocks[max(bisect_left(firsts, wanted) - 1, 0):]:
                lines, keys = self.lines("block", name, at, length)
                if keys[0] > wanted:
                    return
                for line in lines[bisect_left(keys, wanted):]:
                    if line[0] != key:
                        return
                    yield self.read(*line[1:])


def _lookup(archive, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(archive.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for key in batch.column("key")[start:start + 256].to_pylist():
                    for data in reader.find(key):
                        head, payload = parse_record(data)
                        digest, size = head["WARC-Payload-Digest"].removeprefix("sha256:"), len(payload)
                        if head["WARC-Type"] == "revisit":
                            size = int(head["WARC-Payload-Length"])
                        elif hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record: {key}")
                        url = json.loads(head["WARC-Page-URL"]) if "WARC-Page-URL" in head else head["WARC-Target-URI"]
                        rows.append((json.loads(head["WARC-Page-ID"]), url, size,
                                     digest, head["WARC-Type"], json.loads(head.get("WARC-Refers-To-Page", "null")),
                                     payload))
                types = [id_type, pa.string(), pa.int64(), pa.string(), pa.string(), id_type, pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                    names=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
    return run


def read_captures(archive: Archive, wanted: DataFrame) -> DataFrame:
    """The captures of ``wanted`` (page_id, url) from an archive.

    Returns page_id, url, payload_bytes and payload_digest (of the full
    payload), record_type, refers_to and payload; a revisit's own payload is
    empty.  Captures that the archive does not hold give no row.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = wanted.schema["page_id"].dataType
    keys = wanted.select(capture_key().alias("key")).distinct()
    # Sorted keys, so that neighbours share index blocks.
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        _lookup(wanted.sparkSession.sparkContext.broadcast(archive), to_arrow_type(kind)),
        f"page_id {kind.simpleString()}, url string, payload_bytes bigint, payload_digest string, "
        f"record_type string, refers_to {kind.simpleString()}, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, look each one up again, and say how it was stored."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    found = read_captures(write_archive(pages), pages)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
