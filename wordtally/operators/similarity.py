"""Texts that are alike in their choice of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.vectors import Vectors
from wordtally.operators.ranking import global_positions
from wordtally.plans.catalog import scratch_path

BLOCK = 256  # most texts on each side of one matrix of similarities
BLOCKS = 32  # least number of blocks, as far as there are texts, so that all cores have pairs of them to compare


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts, with all its cells, over rows sorted by block."""
    def pack(block: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [np.concatenate([p.column(name).to_numpy() for p in parts]) for name in ("at", "term", "value")]
        order = np.argsort(columns[1], kind="stable")
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), *[pa.array([c[order].tobytes()], pa.binary()) for c in columns]],
            names=["block", "at", "term", "value"])

    place, parts = None, []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(bounds, bounds[1:]):
            if start == stop:
                continue
            if parts and blocks[start] != place:
                yield pack(place, parts)
                parts = []
            place = int(blocks[start])
            parts.append(batch.slice(start, stop - start))
    if parts:
        yield pack(place, parts)


def _nearest(total: np.ndarray, own: int, other: int, k: int) -> pa.RecordBatch:
    """The ``k`` best columns of each row, by similarity to six decimals, then number."""
    width = total.shape[1]
    order = np.floor(total * 1e6 + 0.5).astype(np.int64) * width + np.arange(width)[::-1]
    order[total <= 0] = -1
    best = np.argpartition(order, max(width - k, 0), axis=1)[:, max(width - k, 0):]
    row = np.repeat(np.arange(len(total)), best.shape[1])
    row, column = (x[total[row, best.ravel()] > 0] for x in (row, best.ravel()))
    return pa.RecordBatch.from_arrays([pa.array(row + own), pa.array(column + other), pa.array(total[row, column])],
                                      names=["_no", "_other", "similarity"])


def _compared(block: int, k: int):
    """The nearest texts of each text of two blocks in the other one, for rows that hold two blocks."""
    def vectors(batch: pa.RecordBatch, i: int, side: str) -> Vectors:
        at, term, value = (np.frombuffer(batch.column(f"{side}_{name}")[i].as_buffer(), kind)
                           for name, kind in (("at", np.int64), ("term", np.int64), ("value", np.float64)))
        return Vectors(at, term, value, block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = left = None
        for batch in batches:
            for i in range(batch.num_rows):
                first, second = (batch.column(f"{side}_block")[i].as_py() for side in ("a", "b"))
                if first != place:  # rows of one left block follow each other
                    place, left = first, vectors(batch, i, "a")
                total = np.minimum(left.products(left if first == second else vectors(batch, i, "b")), 1.0)
                if first == second:
                    total = np.triu(total, 1)
                    total += total.T
                else:
                    yield _nearest(total.T, second * block, first * block, k)
                yield _nearest(total, first * block, second * block, k)
    return run


def similar_sources(scores: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``k`` sources most like each source: ``source, similar_source, similarity, rnk``.

    ``scores`` has one row for each source and word (``source, word, score``).
    Similarity is the cosine between the scores of two sources; pairs without a
    common word of a score above 0 are left out.  Ranked by similarity to six
    decimals, then name.  Words are told apart by 64-bit hashes.

    Sources are packed into blocks of at most ``block``, one row each, and every two blocks
    are multiplied as sparse matrices; of each product only the ``k`` nearest
    of each source stay.  Blocks are read from storage for each pair, so what is
    shuffled and written grows with the scores.  The arithmetic still grows with
    the square of the number of sources, since every source may be among the
    nearest of any other.
    """
    spark = scores.sparkSession
    scores = scores.where(F.col("score") > 0)
    lengths = scores.groupBy("source").agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("_length"))
    # Numbered by name, so that the order of numbers is the order of names.
    numbered = global_positions(lengths, [F.col("source").asc()], "_no").select(
        "source", "_length", (F.col("_no") - 1).alias("_no"))
    texts = numbered.count()
    block = max(1, min(block, -(-texts // BLOCKS)))
    cells = scores.join(numbered, "source").select(
        F.floor(F.col("_no") / block).alias("block"), (F.col("_no") % block).alias("at"),
        F.xxhash64("word").alias("term"), (F.col("score") / F.col("_length")).alias("value"))
    path = scratch_path(spark, "text-blocks")
    schema = "block long, at binary, term binary, value binary"
    # A row takes megabytes, so few of them are written and read at once.
    (cells.repartition(max(1, -(-texts // block)), "block").sortWithinPartitions("block").mapInArrow(_packed, schema)
     .write.option("parquet.block.row.count.limit", 4).parquet(path))
    a, b = (spark.read.schema(schema).parquet(path).select([F.col(c).alias(f"{side}_{c}") for c in cells.columns])
            for side in ("a", "b"))
    pairs = a.join(b, F.col("a_block") <= F.col("b_block")).mapInArrow(
        _compared(block, k), "_no long, _other long, similarity double")
    order = Window.partitionBy("_no").orderBy(F.round("similarity", 6).desc(), F.col("_other").asc())
    nearest = pairs.withColumn("rnk", F.row_number().over(order).cast("long")).where(F.col("rnk") <= k)
    others = numbered.select(F.col("_no").alias("_other"), F.col("source").alias("similar_source"))
    return nearest.join(numbered, "_no").join(others, "_other").select("source", "similar_source", "similarity", "rnk")
