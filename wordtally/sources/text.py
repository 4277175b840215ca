"""Text inputs: delivered line tables, text files and raw file bytes.

All three end in the same shape, ``source, file_path, line_no, text``, where
``source`` (the report section) is the base name of the file.  Files whose
base name starts with ``_`` or ``.`` are hidden, as a file reader skips them.
"""

from __future__ import annotations

import gzip
import re
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.functions.words import LINE_END, base_name, is_hidden_name

# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# The pandas code of this module runs in Python workers.  Ship it by value so
# workers need only pandas and pyspark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Lines of one file that share a join key.
CHUNK_LINES = 1_000_000


def chunked(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``lines`` with ``_chunk``, which numbers the stretches of ``chunk_lines`` lines of a file."""
    return lines.withColumn("_chunk", F.greatest(F.floor(F.col("line_no") / chunk_lines), F.lit(0)))


def keep_versions(lines: DataFrame, versions: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``chunked`` lines whose (file_path, file_modified_at) is in ``versions``.

    ``versions`` has one row per version, with ``_last``, the file's highest
    chunk; with ``how="inner"`` its other columns are carried along.  Each
    version is repeated for its chunks and joined on (path, version, chunk),
    so a huge file spreads over many tasks.
    """
    keys = versions.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), "_last"))).drop("_last")
    return lines.join(keys, ["file_path", "file_modified_at", "_chunk"], how)


def current_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Reduce delivered text lines to the current corpus.

    Input columns: ``file_path, file_modified_at, line_no, text`` (others are
    ignored).  Hidden files are dropped; of each path only the newest version
    (greatest ``file_modified_at``) is kept; exact repeated rows count once.

    The text is shuffled once: removing the copies (a hash aggregate over the
    whole row) can reuse the partitioning of the version join.
    """
    visible = chunked(lines.select("file_path", "file_modified_at", "line_no", "text")
                      .where(~is_hidden_name(base_name("file_path"))), chunk_lines)
    newest = visible.groupBy("file_path").agg(
        F.max("file_modified_at").alias("file_modified_at"), F.max("_chunk").alias("_last"))
    # A keyed dropDuplicates would keep first(text), which needs a sort aggregate.
    return keep_versions(visible, newest).distinct().select(
        base_name("file_path").alias("source"), "file_path", "file_modified_at", "line_no", "text")


def _decode_uri(col: F.Column) -> F.Column:
    # Paths in _metadata are URI-encoded; a literal '+' must survive decoding.
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def _scan_text(spark: SparkSession, paths: str | list[str], recursive: bool,
               line_end: str | None) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", recursive)
    if line_end is not None:
        reader = reader.option("lineSep", line_end)
    path = _decode_uri(F.col("_metadata.file_path"))
    return reader.text(paths).select(
        base_name(path).alias("source"), path.alias("file_path"),
        F.make_valid_utf8(F.col("value")).alias("text"), F.col("_metadata.file_block_start").alias("_block"))


def read_text_files(spark: SparkSession, paths: str | list[str], recursive: bool = False,
                    line_end: str | None = None) -> DataFrame:
    """Lines of text files tagged with their section name: ``source, file_path, text``.

    Uses Spark's line reader: UTF-8 with LF, CR or CRLF line ends (or only
    ``line_end``), hidden files skipped, compressed files decoded by
    extension, a leading byte-order mark dropped.  Invalid bytes become U+FFFD.
    """
    return _scan_text(spark, paths, recursive, line_end).drop("_block")


def read_numbered_lines(spark: SparkSession, paths: str | list[str], recursive: bool = False,
                        line_end: str | None = None) -> DataFrame:
    """The lines of ``read_text_files`` with ``line_no``, their number in the file.

    Line numbers are computed without funnelling a file through one task:
    rows of a file split keep their order inside a scan partition, so the
    position within the split comes from ``monotonically_increasing_id`` and
    the offset of each split is a running sum over the (small) table of split
    sizes.  The files are scanned twice; they must not change while the job runs.
    """
    raw = _scan_text(spark, paths, recursive, line_end).withColumn("_rid", F.monotonically_increasing_id())
    splits = raw.groupBy("file_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return raw.join(offsets, ["file_path", "_block"]).select(
        "source", "file_path", (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("line_no"), "text")


def binary_files(spark: SparkSession, path: str, stream: bool = False,
                 max_files: int | None = None) -> DataFrame:
    """Files of a folder as rows ``file_path, modified_at, size_bytes, content``.

    Uses Spark's ``binaryFile`` source (hidden files skipped), as a batch or,
    with ``stream=True``, as a stream that takes new files oldest first and
    remembers in its checkpoint which files it has taken.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("binaryFile")
    if stream:
        reader = reader.schema(BINARY_FILE_SCHEMA)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path).select(
        F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"), "content")


@F.pandas_udf(T.BinaryType())
def _gunzip(content: pd.Series) -> pd.Series:
    return content.map(lambda b: None if b is None else gzip.decompress(b))


def lines_from_blobs(blobs: DataFrame, path_col: str = "file_path",
                     content_col: str = "content") -> DataFrame:
    """Decode raw file bytes into numbered lines, as a text-file reader does.

    Accepts a table of files such as ``spark.read.format("binaryFile")``
    produces (use ``path_col="path"``).  Hidden and marker files (base name
    starting ``_`` or ``.``) are skipped; ``.gz`` files are gunzipped (the
    only step that leaves the JVM, and only those rows take it); a leading
    byte-order mark is removed; invalid UTF-8 bytes become U+FFFD.  Lines end
    at LF, CR or CRLF; a final line end adds no empty line; an empty file
    gives no rows.
    """
    files = (blobs.select(F.col(path_col).alias("file_path"), F.col(content_col).alias("content"))
             .where(~is_hidden_name(base_name("file_path"))))
    is_gz = F.col("file_path").endswith(".gz")
    plain = files.where(~is_gz)
    packed = files.where(is_gz).select("file_path", _gunzip("content").alias("content"))
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")),
                            r"\A\x{FEFF}", "")
    decoded = plain.unionByName(packed).select("file_path", text.alias("text")).where(
        F.col("text") != "")
    body = F.regexp_replace("text", r"(?:" + LINE_END + r")\z", "")
    return decoded.select(
        base_name("file_path").alias("source"), "file_path",
        F.posexplode(F.split(body, LINE_END)).alias("_pos", "text"),
    ).select("source", "file_path", (F.col("_pos") + 1).cast("long").alias("line_no"), "text")


def write_files(blobs: DataFrame, folder: str) -> None:
    """Write each row of ``blobs`` (file_path, content) as a file below ``folder``: the inverse of ``binary_files``.

    Tasks write the files where they run, so ``folder`` must be storage that
    all executors share.  A file appears whole or not at all, and a task that
    runs again writes the same files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = re.sub(r"^file:/+", "file:///", folder)
        storage, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                place = f"{base}/{path.as_py().lstrip('/')}"
                parent = place.rsplit("/", 1)[0]
                storage.create_dir(parent)
                part = f"{parent}/.{uuid.uuid4().hex}.part"
                with storage.open_output_stream(part, compression=None) as out:
                    out.write(content.as_buffer())
                storage.move(part, place)
            yield pa.RecordBatch.from_pydict({"written": pa.array([batch.num_rows], pa.int64())})

    blobs.select("file_path", "content").mapInArrow(write, "written long").agg(F.sum("written")).collect()
