"""Fill-in-the-middle training texts, cut between lines.

A model learns to fill gaps from texts whose middle part has been moved to the
end (Bavarian et al., "Efficient Training of Language Models to Fill in the
Middle", 2022).  Cuts are drawn as ranks of lines, and an indexable skip list
(Pugh, 1990) turns a rank into a place in the text: the links of each lane say
how many lines and how many code points they pass over, so a walk down the lanes
adds up to both at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtally.llm.support import carried, mix64, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
SHARE = 100         # per cent of the texts that are rearranged
SUFFIX_FIRST = 50   # per cent of those that start with the suffix

_STEP = 2           # bits of a node's random number for each lane: one node in 4 reaches the next


class LineSkipList:
    """Lines of a text, found by rank in logarithmic time."""

    def __init__(self, text: bytes) -> None:
        data = np.frombuffer(text, dtype=np.uint8)
        start = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
        start = start[start < len(data)]
        self.lines = len(start)
        # Bytes that continue a character in UTF-8 are no code points of their own.
        points = np.add.reduceat((data & 0xC0 != 0x80).astype(np.int64), start) if len(start) else start
        before = np.concatenate([[0], np.cumsum(points)])
        random = mix64(np.arange(self.lines, dtype=np.uint64))
        nodes = np.arange(self.lines)
        self.lanes: list[tuple[list[int], list[int], list[int]]] = []  # lines passed, code points passed, node below
        below = nodes
        while True:
            after = np.append(nodes[1:], self.lines)
            self.lanes.append(((after - nodes).tolist(), (before[after] - before[nodes]).tolist(), below.tolist()))
            height = np.uint64(_STEP * len(self.lanes))
            risen = (random[nodes] & ((np.uint64(1) << height) - np.uint64(1))) == 0
            risen[:1] = True  # the first line heads every lane
            below = np.flatnonzero(risen)
            if len(below) == len(nodes) or len(self.lanes) == 16:
                break
            nodes = nodes[below]

    def code_points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` lines."""
        lines = points = at = 0
        for passed, wide, below in reversed(self.lanes):
            while at < len(passed) and lines + passed[at] <= rank:
                lines += passed[at]
                points += wide[at]
                at += 1
            if lines == rank:
                break
            at = below[at]
        return points


def rearranged(key: str, text: bytes, share: int, suffix_first: int) -> tuple[str, int, str, int | None, int | None]:
    """(output, lines, form, code points of the prefix, of the middle) of one text."""
    lines = LineSkipList(text)
    whole = text.decode()
    digest = sha256(key.encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not whole or h[2] % 100 >= share or any(mark in whole for mark in (PREFIX, SUFFIX, MIDDLE)):
        return whole, lines.lines, "plain", None, None
    first, second = (lines.code_points_before(rank) for rank in sorted(x % (lines.lines + 1) for x in h[:2]))
    prefix, middle, suffix = whole[:first], whole[first:second], whole[second:]
    if h[3] % 100 < suffix_first:
        return (f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", lines.lines, "spm", first, second - first)
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", lines.lines, "psm", first, second - first


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   share: int = SHARE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` as a struct ``row`` (without the text) with ``output, lines, form, prefix_chars, middle_chars``.

    ``share`` per cent of the texts are cut at two places between lines, which
    the seed and the id decide; the parts are marked and put in the order
    suffix, prefix, middle (``spm``) or prefix, suffix, middle (``psm``).  Empty
    texts, and those that hold a mark already, stay as they are (``plain``, no
    code point counts).  Null counts as the empty text and a null id as the
    empty id; rows that share an id are cut by the same random numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            made = [rearranged(key, text, share, suffix_first)
                    for key, text in zip(part.column("_key").to_pylist(),
                                         part.column("_text").cast(pa.binary()).to_pylist())]
            output, lines, form, prefix, middle = zip(*made)
            yield pa.RecordBatch.from_arrays(
                [part.column("_row"), pa.array(output, pa.string()), pa.array(lines, pa.int64()),
                 pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())],
                names=["row", "output", "lines", "form", "prefix_chars", "middle_chars"])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")))
    ready = docs.select(carried(docs, text_col), key.alias("_key"),
                        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    schema = (StructType().add("row", ready.schema["_row"].dataType).add("output", "string").add("lines", "long")
              .add("form", "string").add("prefix_chars", "long").add("middle_chars", "long"))
    return ready.mapInArrow(run, schema)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    parts = F.split(F.col(output), "<[PSM]>")  # the first part, before the first mark, is empty
    second, third, fourth = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(F.col(form) == "psm", F.concat(second, fourth, third))
            .when(F.col(form) == "spm", F.concat(third, fourth, second)).otherwise(F.col(output)))


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rearranged text and the text restored from it, as digests."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(docs).withColumn("restored", restored_text())
    return made.select("row.doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
