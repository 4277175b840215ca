"""Find benchmark texts inside training documents with a positional inverted index.

``build_index`` turns documents into index segments.  A segment covers a few
megabytes of text and lists, for each distinct word, every place where it
stands.  Segments are cut from the documents where they lie, so building and
searching the index moves no text between machines, and a word or passage that
a third of all documents share is spread over as many segments.

``find_phrases`` cuts benchmark items into windows of consecutive words and
looks each window up from its rarest word: the posting lists of the window's
words, shifted by their offsets, are intersected in order of their frequency
in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.support import fold_words, slices, stored, utf8, word_array

WINDOW = 10
SLACK = 3          # words by which a proximity match may be displaced
NEAR_SHARE = 0.8   # share of a window's words that a proximity match needs
BLOCK_WINDOWS = 100_000
SEGMENTS_AT_ONCE = 4  # segments that a task holds in memory while it writes or reads the index
_RARE = 3          # words of a window that narrow its candidates before the full test

_SEGMENT = ("segment bigint, starts array<bigint>, terms array<binary>, "
            "counts array<int>, places array<int>")


def _segments(text: str, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in slices(batches, text):
            words: list[bytes] = []
            starts = [0]
            for value in utf8(part.column(text)):
                words += fold_words(value)
                starts.append(len(words))
            codes, terms = pd.factorize(np.array(words, dtype=object))
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()),
                pa.array([part.column("_id").to_pylist()], pa.list_(id_type)),
                pa.array([starts], pa.list_(pa.int64())),
                pa.array([list(terms)], pa.list_(pa.binary())),
                pa.array([np.bincount(codes, minlength=len(terms))], pa.list_(pa.int32())),
                pa.array([np.argsort(codes, kind="stable")], pa.list_(pa.int32())),
            ], names=["segment", "ids", "starts", "terms", "counts", "places"])
            number += 1
    return run


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings of every word of every document; one row per segment.

    ``ids`` and ``starts`` say which document begins at which place of the
    segment; ``places`` holds the places of each of ``terms`` in turn,
    ``counts`` how many.  A null text has no words.  Other columns of ``docs``
    are ignored; ids may repeat or be null.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = rows.schema["_id"].dataType
    schema = _SEGMENT.replace("starts", f"ids array<{kind.simpleString()}>, starts", 1)
    return stored(rows.mapInArrow(_segments("_text", to_arrow_type(kind)), schema), "word-index",
                  rows_at_once=SEGMENTS_AT_ONCE)


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 size: int = WINDOW) -> DataFrame:
    """Distinct windows of ``size`` consecutive words of each item: (item_id, words).

    An item with fewer words is one window; an item without words has none.
    """
    words = items.select(F.col(id_col).alias("item_id"), word_array(F.col(text_col)).alias("_w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_w") - (size - 1), F.lit(1)))
    return (words.where(F.size("_w") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("_w", i, size))).alias("words"))
            .distinct())


class _Query:
    """A block of windows, their words ordered from rare to frequent."""

    def __init__(self, windows: list[list[bytes]], frequency: dict[bytes, int]) -> None:
        self.terms = sorted({w for words in windows for w in words})
        number = {w: i for i, w in enumerate(self.terms)}
        width = max(map(len, windows))
        self.length = np.array([len(words) for words in windows])
        self.term = np.full((len(windows), width), -1)
        self.offset = np.zeros((len(windows), width), dtype=np.int64)
        for row, words in enumerate(windows):
            order = sorted(range(len(words)), key=lambda i: (frequency.get(words[i], 0), i))
            self.term[row, :len(words)] = [number[words[i]] for i in order]
            self.offset[row, :len(words)] = order


def _matches(query: _Query, starts: np.ndarray, terms: list[bytes], counts: np.ndarray,
             places: np.ndarray, slack: int, near_share: float):
    """Windows found in one segment: (window, start place, exact) arrays."""
    size = int(starts[-1]) + 1
    known = {t: i for i, t in enumerate(terms)}
    local = np.array([known.get(t, -1) for t in query.terms] + [-1])
    term = local[query.term]
    first = np.concatenate([[0], np.cumsum(counts)])
    keys = np.repeat(np.arange(len(terms), dtype=np.int64), counts) * size + places

    # Every posting of a window's rarest word proposes a start.
    window = np.flatnonzero(term[:, 0] >= 0)
    number = counts[term[window, 0]]
    row = np.repeat(window, number)
    within = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    anchor = places[first[term[row, 0]] + within].astype(np.int64)
    start = anchor - query.offset[row, 0]
    doc = np.searchsorted(starts, anchor, side="right") - 1
    low, high = starts[doc], starts[doc + 1] - 1

    def stands(column: int, rows, begin, low, high, slack: int) -> np.ndarray:
        """Whether the window's word stands within ``slack`` of its expected place."""
        wanted = term[rows, column]
        at = begin + query.offset[rows, column]
        lowest, highest = np.maximum(at - slack, low), np.minimum(at + slack, high)
        key = wanted * size + lowest
        found = np.searchsorted(keys, key)
        reached = keys[np.minimum(found, len(keys) - 1)]
        return ((wanted >= 0) & (lowest <= highest) & (found < len(keys))
                & (reached <= wanted * size + highest))

    for column in range(1, min(_RARE, term.shape[1])):
        keep = (query.length[row] <= column) | stands(column, row, start, low, high, slack)
        row, start, low, high = row[keep], start[keep], low[keep], high[keep]
    near = np.zeros(len(row), dtype=np.int64)
    exact = (start >= low) & (start + query.length[row] - 1 <= high)
    for column in range(term.shape[1]):
        used = query.length[row] > column
        near += used & stands(column, row, start, low, high, slack)
        exact &= ~used | stands(column, row, start, low, high, 0)
    keep = exact | (near >= near_share * query.length[row])
    return row[keep], start[keep], low[keep], exact[keep]


def _search(query, items: list, item_type: pa.DataType, slack: int, near_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = query.value
        for batch in batches:
            for i in range(batch.num_rows):
                part = {n: batch.column(n)[i] for n in batch.schema.names}
                places = part["places"].values.to_numpy()
                if not len(places):
                    continue
                starts = part["starts"].values.to_numpy()
                row, start, low, exact = _matches(
                    data, starts, part["terms"].as_py(), part["counts"].values.to_numpy(), places,
                    slack, near_share)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(row), part["segment"].as_py()), pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.array([items[r] for r in row], item_type),
                    pa.array(start - low, pa.int64()),
                    pa.array(data.length[row], pa.int64()),
                    pa.array(exact, pa.bool_()),
                ], names=["segment", "_start", "item_id", "first_word", "n_words", "exact"])
    return run


def find_phrases(index: DataFrame, windows: DataFrame, slack: int = SLACK,
                 near_share: float = NEAR_SHARE, block: int = BLOCK_WINDOWS) -> DataFrame:
    """Places where windows of benchmark items stand in indexed documents.

    Returns segment, _start (together the document), item_id, first_word (from
    0 in the document), n_words and ``exact``.  An exact match holds all words
    of the window consecutively.  Otherwise it is a proximity match: the rare
    words and at least ``near_share`` of all words lie within ``slack`` words
    of where they would stand.  Windows are searched in blocks of ``block``,
    each a pass over the index, so what is sent to the executors is bounded.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = index.sparkSession
    kind = windows.schema["item_id"].dataType
    schema = (f"segment bigint, _start bigint, item_id {kind.simpleString()}, first_word bigint, "
              "n_words bigint, exact boolean")
    found = spark.createDataFrame([], schema)
    frequencies = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    rows = windows.toLocalIterator()
    while part := list(islice(rows, block)):
        texts = [[w.encode() for w in r.words] for r in part]
        vocabulary = spark.createDataFrame(
            [(bytearray(w),) for w in {w for words in texts for w in words}], "term binary")
        counted = (frequencies.select(F.col("t.terms").alias("term"), F.col("t.counts").alias("n"))
                   .join(F.broadcast(vocabulary), "term").groupBy("term").agg(F.sum("n").alias("n")))
        query = _Query(texts, {bytes(r.term): r.n for r in counted.collect()})
        search = _search(spark.sparkContext.broadcast(query), [r.item_id for r in part],
                         to_arrow_type(kind), slack, near_share)
        found = found.unionByName(
            index.select("segment", "starts", "terms", "counts", "places").mapInArrow(search, schema))
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with what it shares with the benchmark ``items`` (item_id, text).

    ``n_words``: its words; ``n_hit``: its words inside an exact match;
    ``item_ids`` / ``near_item_ids``: sorted distinct items with an exact
    match / with proximity matches only.  Repeated rows each get their row;
    null and empty texts have no words and no hits.
    """
    index = build_index(docs, id_col, text_col)
    found = stored(find_phrases(index, item_windows(items, size=window)), "phrase-matches")
    doc = ["segment", "_start"]
    # Words covered by overlapping matches count once: each match adds what
    # lies beyond the end of all earlier ones.
    spans = found.where("exact").select(
        *doc, "first_word", (F.col("first_word") + F.col("n_words")).alias("_end")).distinct()
    earlier = F.max("_end").over(Window.partitionBy(*doc).orderBy("first_word", "_end")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("_end") - F.greatest("first_word", F.coalesce(earlier, F.lit(0))), F.lit(0))
    hits = spans.select(*doc, fresh.alias("_n")).groupBy(*doc).agg(F.sum("_n").alias("n_hit"))
    shared = found.groupBy(*doc).agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
        F.collect_set("item_id").alias("_any"))
    start, end = (lambda i, k=k: F.get(F.col("starts"), i + k) for k in (0, 1))
    entries = index.select("segment", F.explode(F.transform("ids", lambda doc, i: F.struct(
        doc.alias("id"), start(i).alias("start"), (end(i) - start(i)).alias("n_words")))).alias("_d")).select(
            "segment", F.col("_d.id").alias(id_col), F.col("_d.start").alias("_start"), "_d.n_words")
    none = F.array().cast(shared.schema["item_ids"].dataType)
    # A document without words starts where the next one does.
    has_words = F.col("n_words") > 0
    return (entries.withColumn("_start", F.when(has_words, F.col("_start")))
            .join(shared.join(hits, doc, "left"), doc, "left").select(
                id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("item_ids", none).alias("item_ids"),
                F.coalesce(F.array_sort(F.array_except("_any", "item_ids")), none).alias("near_item_ids")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, its words shared with the benchmark, and which items."""
    rows = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"))
