"""Near-duplicate documents by ProbMinHash sketches of weighted word shingles.

A document is the set of its five-word shingles, each weighted by how often it
occurs (damped by a logarithm).  In ProbMinHash (Ertl, 2020) every shingle is a
Poisson process whose rate is its weight: its arrivals fall on random
registers, and each register keeps the shingle that arrived first.  A shingle
stops as soon as its next arrival is later than the latest register, so most
shingles need one or two arrivals.  The share of equal registers estimates the
probability Jaccard similarity of two documents.

Bands of registers gather candidates, and shingle sets computed from the whole
texts verify them.  No pairs are listed: every document is compared with the
densest document of each of its bands, the one with most neighbours over all
bands, which is the original in a group of edited copies.  Documents that this
leaves apart are compared with all others of their bands as products of sparse
matrices.  So two documents that share a band are either compared or of one
class.  That last step takes rows in proportion to the documents of a group
times the matrices it fills, and its arithmetic grows with the number of
documents left apart times the size of their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.vectors import Vectors
from wordtally.llm.components import connected_components
from wordtally.llm.support import fold_words, mix64, slices, stored, utf8

SHINGLE = 5
SIMILARITY = 0.8
REGISTERS = 128
#: Registers in a band; each width cuts the sketch into as many bands as fit.
#: With width 5 a pair of similarity 0.8 shares a band with probability 0.9999.
BAND_WIDTHS = (5, 8, 11)
CELL = 1 << 20  # shingles on each side of one comparison of many documents
_DOC_BITS = 20


def shingles(texts: list[bytes | None], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (text number, 44-bit hash, occurrences), sorted.

    A text with fewer than ``size`` words, but not none, is one shingle.
    """
    words: list[bytes] = []
    ends = []
    for text in texts:
        words += fold_words(text)
        ends.append(len(words))
    ends = np.array(ends, dtype=np.int64)
    codes, terms = pd.factorize(np.array([*words, *[b""] * size], dtype=object))
    value = pd.util.hash_array(np.asarray(terms, dtype=object), categorize=False)[codes]
    starts = np.concatenate([[0], ends[:-1]])
    number = np.where(ends > starts, np.maximum(ends - starts - size + 1, 1), 0)
    doc = np.repeat(np.arange(len(texts)), number)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number) + starts[doc]
    h = np.zeros(len(doc), dtype=np.uint64)
    for i in range(size):  # words past the end of a short text do not count
        h = mix64(h * np.uint64(31) + np.where(at + i < ends[doc], value[at + i], np.uint64(i + 1)))
    keys, counts = np.unique((doc.astype(np.uint64) << np.uint64(64 - _DOC_BITS)) | (h >> np.uint64(_DOC_BITS)),
                             return_counts=True)
    return ((keys >> np.uint64(64 - _DOC_BITS)).astype(np.int64),
            keys & np.uint64((1 << (64 - _DOC_BITS)) - 1), counts)


def sketch(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int,
           registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash registers of ``docs`` weighted sets, as 64-bit values (docs x registers)."""
    first = np.full(docs * registers, np.inf)
    kept = np.zeros(docs * registers, dtype=np.uint64)
    time = np.zeros(len(doc))
    turn = 0
    while len(doc):
        turn += 1
        random = mix64(shingle + np.uint64((turn * 0x9E3779B97F4A7C15) & (2**64 - 1)))
        time = time - np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / weight
        register = doc * registers + (mix64(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        kept[register[won]] = shingle[won]
        # A shingle whose arrivals have passed the latest register is done.
        rows = np.unique(doc)
        latest = np.zeros(docs)
        latest[rows] = first.reshape(docs, registers)[rows].max(axis=1)
        on = time < latest[doc]
        doc, shingle, weight, time = doc[on], shingle[on], weight[on], time[on]
    return kept.reshape(docs, registers)


def _band_keys(values: np.ndarray, widths: tuple[int, ...]) -> np.ndarray:
    """One 64-bit key for each band of each width."""
    keys = []
    for width in widths:
        for start in range(0, values.shape[1] - width + 1, width):
            key = np.full(len(values), len(keys), dtype=np.uint64)
            for column in range(start, start + width):
                key = mix64(key * np.uint64(31) + values[:, column])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _sketches(size: int, widths: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            doc, shingle, count = shingles(utf8(part.column("_text")), size)
            keys = _band_keys(sketch(doc, shingle, 1 + np.log(count), part.num_rows), widths)
            has_words = np.zeros(part.num_rows, dtype=bool)
            has_words[doc] = True
            number = np.where(has_words, keys.shape[1], 0)
            bands = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(number)]), pa.int32()), pa.array(keys[has_words].ravel()))
            yield pa.RecordBatch.from_arrays([*part.drop_columns(["_text"]).columns, bands],
                                             names=[*part.drop_columns(["_text"]).schema.names, "_bands"])
    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            doc, shingle, _ = shingles(utf8(part.column("_text")), size)
            ends = np.searchsorted(doc, np.arange(part.num_rows + 1))
            sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingle.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("_node"), sets], names=["_node", "_set"])
    return run


def _alike(both: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    return (both > 0) & (both >= similarity * (size_a + size_b - both))


def _verified(similarity: float):
    """The pairs (a, b) whose shingle sets are alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = batch.column("_set_a"), batch.column("_set_b")
            both = np.array([len(np.intersect1d(a.values.to_numpy(), b.values.to_numpy(), assume_unique=True))
                             for a, b in zip(first, second)], dtype=np.int64)
            keep = _alike(both, first.value_lengths().to_numpy(), second.value_lengths().to_numpy(), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _spanning_links(cell: pa.Table, similarity: float) -> pa.RecordBatch:
    """Links that join what the links between the held documents of a cell and its others join."""
    sides, sizes = [], []
    for held in (True, False):
        part = cell.filter(pc.equal(cell.column("_held"), held)).combine_chunks()
        sets = part.column("_set").combine_chunks()
        sizes.append(sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        terms = sets.flatten().to_numpy()
        sides.append((part.column("b"), Vectors(np.repeat(np.arange(len(sets)), sizes[-1]), terms,
                                                np.ones(len(terms)), len(sets))))
    (held, own), (others, rest) = sides
    linked = _alike(rest.products(own), sizes[1][:, None], sizes[0][None, :], similarity)
    label = np.arange(len(held))  # held documents with equal labels are joined already
    a, b = [], []
    for i in np.flatnonzero(linked.any(axis=1)):
        found, at = np.unique(label[linked[i]], return_index=True)
        a += [i] * len(found)
        b += np.flatnonzero(linked[i])[at].tolist()
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]
    return pa.RecordBatch.from_arrays(
        [c.take(pa.array(at, pa.int64())).combine_chunks() for c, at in ((others, a), (held, b))], names=["a", "b"])


def _links_of_cells(similarity: float):
    """``_spanning_links`` of each cell, over rows sorted by cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts = None, []
        for batch in batches:
            cells = batch.column("_cell").to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(bounds, bounds[1:]):
                if start == stop:
                    continue
                if parts and cells[start] != place:
                    yield _spanning_links(pa.Table.from_batches(parts), similarity)
                    parts = []
                place = cells[start]
                parts.append(batch.slice(start, stop - start))
        if parts:
            yield _spanning_links(pa.Table.from_batches(parts), similarity)
    return run


def _band_members(nodes: DataFrame) -> DataFrame:
    """Documents that share a band with another: its key, and how many neighbours they have over all bands."""
    bands = nodes.select("_node", F.explode("_bands").alias("_key"))
    sizes = bands.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    shared = stored(bands.join(sizes, "_key"), "shared-bands")
    return shared.join(shared.groupBy("_node").agg(F.sum("_n").alias("_d")), "_node").select("_key", "_node", "_d")


def _cells(groups: DataFrame, roots: DataFrame, sizes: DataFrame) -> DataFrame:
    """What is left to compare in each group, as cells of bounded size: ``_cell, _held, b``.

    The documents of a group's largest class are joined already.  Each of the
    others is held in a cell with every document of the group.
    """
    members = stored(groups.join(sizes, "b").join(roots.select(F.col("node").alias("b"), "root"), "b", "left").select(
        "a", "b", "_size", F.coalesce("root", "b").alias("_class")), "group-members")
    classes = members.groupBy("a", "_class").agg(F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size"))
    mixed = classes.groupBy("a").agg(F.max(F.struct("n", "size", "_class")).alias("_main"),
                                     F.sum("size").alias("_all"), F.count(F.lit(1)).alias("_classes"))
    parts = [F.ceil(size / F.lit(CELL)).cast("int") for size in (F.col("_all") - F.col("_main.size"), F.col("_all"))]
    mixed = mixed.where("_classes > 1").select("a", F.col("_main._class").alias("_joined"),
                                               parts[0].alias("_rows"), parts[1].alias("_columns"))
    row, column = (F.pmod(F.xxhash64("b"), F.col(c)).cast("int") for c in ("_rows", "_columns"))
    beside = F.transform(F.sequence(F.lit(0), F.col("_rows") - 1),
                         lambda i: F.struct(F.lit(False).alias("_held"), i.alias("_i"), column.alias("_j")))
    held = F.transform(F.sequence(F.lit(0), F.col("_columns") - 1),
                       lambda j: F.struct(F.lit(True).alias("_held"), row.alias("_i"), j.alias("_j")))
    places = F.when(F.col("_class") != F.col("_joined"), F.concat(beside, held)).otherwise(beside)
    return members.join(mixed, "a").select("a", "b", F.inline(places)).select(
        F.xxhash64("a", "_i", "_j").alias("_cell"), "_held", "b")


def _linked(members: DataFrame, sets: DataFrame, similarity: float, exact: bool) -> DataFrame:
    """(node, root) of all documents that verified links join.

    The densest document of a band leads it, and all documents of the bands that
    one document leads are its group.  So any two documents that share a band are
    in one group, and all groups together are no larger than the bands.  First
    every document is compared with its leaders, which joins most copies.  With
    ``exact``, those that are not of a group's largest class by then are compared
    with the whole group, many at once.
    """
    kind = sets.schema["_node"].dataType.simpleString()
    leaders = members.groupBy("_key").agg(F.max(F.struct("_d", "_node")).alias("_l"))
    groups = stored(members.join(leaders, "_key").where(F.col("_node") != F.col("_l._node")).select(
        F.col("_l._node").alias("a"), F.col("_node").alias("b")).distinct(), "groups")
    set_a, set_b = (sets.select(F.col("_node").alias(c), F.col("_set").alias(f"_set_{c}")) for c in "ab")
    roots = connected_components(stored(groups.join(set_b, "b").join(set_a, "a").select(
        "a", "b", "_set_a", "_set_b").mapInArrow(_verified(similarity), f"a {kind}, b {kind}"), "verified-links"))
    if not exact:
        return roots
    # Each document counts for some shingles more, which bounds the documents of a cell too.
    sizes = sets.groupBy(F.col("_node").alias("b")).agg(F.sum(F.size("_set") + CELL // 2048).alias("_size"))
    more = stored(_cells(groups, roots, sizes).join(set_b, "b").select("_cell", "_held", "b", F.col("_set_b").alias("_set"))
                  .repartition("_cell").sortWithinPartitions("_cell")
                  .mapInArrow(_links_of_cells(similarity), f"a {kind}, b {kind}"), "verified-links")
    if more.isEmpty():
        return roots
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY, size: int = SHINGLE,
                      widths: tuple[int, ...] = BAND_WIDTHS, exact: bool = True) -> DataFrame:
    """One row per row of ``docs``: its id and ``class_id``, the smallest id of its class.

    Two documents are linked when their texts are equal or the Jaccard
    similarity of their shingle sets is at least ``similarity``; a class is all
    that links reach.  Documents that share a band are compared unless links already
    join them.  With ``exact`` off documents are compared with the densest one of
    each of their bands only, and links between others can be missed.

    Null counts as the empty text; documents without words are linked by equal
    texts only.  Rows that share an id are one document.  A row without an id
    gets the class of an equal text that has one, else null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    same = ["_h1", "_h2", "_n"]  # together these stand for the text
    keyed = docs.select(F.col(id_col).alias("_node"), text.alias("_text"), F.xxhash64(text).alias("_h1"),
                        F.hash(text).alias("_h2"), F.length(text).alias("_n"))
    kind = keyed.schema["_node"].dataType.simpleString()
    sketched = stored(keyed.mapInArrow(
        _sketches(size, widths), f"_node {kind}, _h1 bigint, _h2 int, _n int, _bands array<bigint>"), "sketches")
    # Equal texts have equal sketches; from here on the smallest id stands for them.
    first = sketched.groupBy(*same).agg(F.min("_node").alias("_first"))
    nodes = sketched.join(first, same).where("_node = _first").dropDuplicates(["_node"])
    members = _band_members(nodes)
    sets = stored(keyed.select("_node", "_text").join(members.select("_node").distinct(), "_node", "left_semi")
                  .mapInArrow(_shingle_sets(size), f"_node {kind}, _set array<bigint>"), "shingle-sets")
    roots = _linked(members, sets, similarity, exact).withColumnRenamed("node", "_first")
    classes = first.join(roots, "_first", "left").select(*same, F.coalesce("root", "_first").alias("class_id"))
    return sketched.select("_node", *same).join(classes, same).select(F.col("_node").alias(id_col), "class_id")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each class.

    Rows without an id are kept unless their text equals that of a row that has one.
    """
    classes = duplicate_classes(docs, id_col, text_col, **options)
    copies = classes.where(F.col(id_col) != F.col("class_id")).select(id_col).distinct()
    named = docs.where(F.col(id_col).isNotNull()).join(copies, id_col, "left_anti").dropDuplicates([id_col])
    text_hash = F.xxhash64(F.coalesce(text_col, F.lit("")))
    known = docs.where(F.col(id_col).isNotNull()).select(text_hash.alias("_known"))
    nameless = docs.where(F.col(id_col).isNull())
    nameless = nameless.join(known, F.xxhash64(F.coalesce(nameless[text_col], F.lit(""))) == known["_known"], "left_anti")
    return named.unionByName(nameless).select([f"`{c}`" for c in docs.columns])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
