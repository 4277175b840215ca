"""Remove passages of lines that other documents, or the same one, already hold.

A chunk is the shortest run of lines with more than a least number of words that
starts, or ends, at a given line.  Chunk boundaries follow the content: text put
before or after a passage does not shift them, and the chunks within a passage
cover all its lines.  A rolling hash over the hashes of the lines finds chunks
that the corpus holds elsewhere.  Chunks whose first occurrences follow each
other in one document are joined, and lines are removed only where the bytes of
the whole run equal those of the earlier place.  The first occurrence, by
document id and line, stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wordtally.llm.support import carried, mix64, slices, stored, utf8

MIN_WORDS = 50


_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _filled(text: bytes | None) -> list[tuple[int, bytes]]:
    """Number and bytes of the lines that are not blank; blank lines do not part a passage."""
    return [(i, line) for i, line in enumerate((text or b"").split(b"\n")) if line.strip()]


def _powers(base: int, number: int) -> np.ndarray:
    factors = np.full(number + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _chunks(min_words: int):
    """First and last line (blank ones not counted) and rolling hash of the chunks of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            row, lines = [], []
            for i, text in enumerate(utf8(part.column("_text"))):
                own = [line for _, line in _filled(text)]
                row += [i] * len(own)
                lines += own
            row, n = np.array(row, dtype=np.int64), len(lines)
            total = np.concatenate([[0], np.cumsum([len(line.split()) for line in lines])]).astype(np.int64)
            at = np.arange(n)
            # The first end with more words than the least after each start, and the last such start before each end.
            end = np.searchsorted(total, total[:-1] + min_words, side="right") - 1
            start = np.searchsorted(total, total[1:] - min_words, side="left") - 1
            first, last = np.concatenate([at, start]), np.concatenate([end, at])
            inside = (first >= 0) & (last < n)
            first, last = first[inside], last[inside]
            inside = row[first] == row[last]
            first, last = np.unique(np.stack([first[inside], last[inside]]), axis=1)
            value = mix64(pd.util.hash_array(np.array(lines, dtype=object), categorize=False).astype(np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * _powers(_BASE, n)[:n], dtype=np.uint64)])
            rolling = mix64((sums[last + 1] - sums[first]) * _powers(pow(_BASE, -1, 2**64), n)[first])
            rest = part.drop_columns(["_text"]).take(pa.array(row[first]))
            head = np.searchsorted(row, row[first])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(first - head), pa.array(last - head), pa.array(rolling.view(np.int64))],
                names=[*rest.schema.names, "_from", "_to", "_hash"])
    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated chunks of each document, joined where their earlier places also follow each other."""
    for part in batches:
        chunks = part.column("_chunks")
        row = np.repeat(np.arange(part.num_rows), chunks.value_lengths().to_numpy(zero_copy_only=False))
        start, stop, source, at = (chunks.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
        order = np.lexsort((stop, start, start - at, source, row))
        row, start, stop, source, at = (x[order] for x in (row, start, stop, source, at))
        new = np.ones(len(row), dtype=bool)
        new[1:] = ((row[1:] != row[:-1]) | (source[1:] != source[:-1]) | (np.diff(start - at) != 0)
                   | (start[1:] > stop[:-1] + 1))
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(row))[:len(heads)] - 1
        key = part.column("_key").take(pa.array(row[heads]))
        yield pa.RecordBatch.from_arrays(
            [key, *(pa.array(x) for x in (source[heads], at[heads], stop[tails] - start[heads] + 1, start[heads]))],
            names=["_key", "_source", "_at", "_lines", "_from"])


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines at the ``_places`` of each document."""
    for part in slices(batches, "_text"):
        found = []
        for key, value, places in zip(part.column("_key").to_pylist(), utf8(part.column("_text")),
                                      part.column("_places").to_pylist()):
            lines = [line for _, line in _filled(value)]
            found += [(key, p["_at"], p["_lines"], b"\n".join(lines[p["_at"]:p["_at"] + p["_lines"]])) for p in places]
        columns = list(zip(*found)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            names=["_source", "_at", "_lines", "_body"])


@F.udf(returnType=StructType([StructField("text", StringType()), StructField("removed_lines", LongType())]),
       useArrow=False)
def _without(text: str | None, places: list | None) -> tuple:
    """``text`` without the runs of lines that equal their earlier places."""
    if not text or not places:
        return text, 0
    lines = text.encode().split(b"\n")
    filled = [i for i, line in enumerate(lines) if line.strip()]
    keep = np.ones(len(lines), dtype=bool)
    for p in places:
        for start in p._starts:
            own = filled[start:start + p._lines]
            if b"\n".join([lines[i] for i in own]) == p._body:
                # An earlier place in this very text may overlap the run; its own lines stay.
                first = max(start, p._at + p._lines) if p._same else start
                if first < start + p._lines:
                    keep[filled[first]:own[-1] + 1] = False
    left = b"\n".join(line for line, k in zip(lines, keep) if k)
    return left.decode(), int((~keep).sum())


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                        text_col: str = "text", into: str = "removed_lines") -> DataFrame:
    """``docs`` with every column, repeated passages cut from the text, and the number
    of lines removed as ``into``.

    A passage is a run of whole lines with more than ``min_words`` words in
    all that also stands, line after line, at an earlier place.  Documents keep their row even if no text is
    left; null stays null.  Rows equal in id and text count as one document.
    A document without an id comes first.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))  # a clash is harmless: bytes are compared
    rows = docs.select(F.col(id_col).alias("_id"), key.alias("_key"), F.col(text_col).alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    chunks = stored(rows.mapInArrow(
        _chunks(min_words), f"_id {kind}, _key bigint, _from bigint, _to bigint, _hash bigint"), "line-chunks")
    place = F.struct("_id", "_key", "_from", "_to")
    firsts = (chunks.groupBy("_hash").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").select("_hash", "_first"))
    again = chunks.join(firsts, "_hash").where(~place.eqNullSafe(F.col("_first"))).select("_key", F.struct(
        "_from", "_to", F.col("_first._key").alias("_source"), F.col("_first._from").alias("_at")).alias("_c"))
    runs = stored(again.groupBy("_key").agg(F.collect_set("_c").alias("_chunks")).mapInArrow(
        _runs, "_key bigint, _source bigint, _at bigint, _lines bigint, _from bigint"), "repeated-runs")
    # The lines of earlier places, read once for each distinct run.  Both joins
    # take the whole rows of ``docs`` by key, so Spark moves the texts once.
    keyed = docs.select(key.alias("_key"), F.col(text_col).alias("_text"), carried(docs, text_col, into))
    source = ["_source", "_at", "_lines"]
    wanted = runs.select(*source).distinct().groupBy(F.col("_source").alias("_key")).agg(
        F.collect_list(F.struct("_at", "_lines")).alias("_places"))
    bodies = keyed.join(wanted, "_key").mapInArrow(
        _bodies, "_source bigint, _at bigint, _lines bigint, _body binary").dropDuplicates(source)
    places = (runs.groupBy("_key", *source).agg(F.collect_list("_from").alias("_starts")).join(bodies, source)
              .groupBy("_key").agg(F.collect_list(F.struct(
                  "_at", "_lines", "_starts", "_body", (F.col("_key") == F.col("_source")).alias("_same")))
                  .alias("_places")))
    cut = keyed.join(places, "_key", "left").withColumn("_cut", _without("_text", "_places"))
    return cut.select(*[F.col("_cut.text").alias(c) if c == text_col else F.col(f"_row.`{c}`")
                        for c in docs.columns if c != into], F.col("_cut.removed_lines").alias(into))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
