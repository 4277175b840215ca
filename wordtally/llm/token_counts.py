"""Token counts that follow edits without encoding whole documents again.

A byte-pair encoder never joins pieces across its split pattern, so a
document's count is the sum over its pre-tokens.  ``count_tokens`` keeps, for
leaves of neighbouring pre-tokens, their characters and tokens in a column that
can be stored with the text.  ``edit_tokens`` builds the segment tree of sums
over these leaves, encodes only the leaves that an edit touches and the few
characters before them that the split depends on, goes on until the new split
meets an old leaf border again, and returns text and leaves for later edits.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from wordtally.llm.support import carried, slices

#: How the encoder splits text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 32    # pre-tokens in a new leaf; one that grows to more than twice as many is split
CONTEXT = 3  # characters that the split pattern looks at to end a pre-token
_SPLIT = regex.compile(PATTERN)
_CACHED = 500_000  # pre-tokens whose count a worker remembers


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary file of ranks; by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class TokenCounter:
    """Number of tokens of a pre-token."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.count = lru_cache(_CACHED)(lambda piece: len(encoding.encode_ordinary(piece)))


def _leaves(pieces: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Characters and tokens of leaves made of ``pieces`` (the same of pre-tokens); up to 2 x ``LEAF`` stay one leaf."""
    number = max(len(pieces) // LEAF, 1)
    cuts = [len(pieces) * i // number for i in range(number + 1)]
    return [(sum(c for c, _ in pieces[i:j]), sum(t for _, t in pieces[i:j])) for i, j in zip(cuts, cuts[1:]) if i < j]


class CountTree:
    """Characters and tokens of a text, summed over a segment tree of its leaves."""

    def __init__(self, leaves: list[tuple[int, int]], counter: TokenCounter) -> None:
        self.counter = counter
        self._build(leaves)

    @classmethod
    def of_text(cls, text: str, counter: TokenCounter) -> CountTree:
        return cls(_leaves([(len(p), counter.count(p)) for p in _SPLIT.findall(text)]), counter)

    def _build(self, leaves: list[tuple[int, int]]) -> None:
        self.number = len(leaves)
        self.size = 1 << max(self.number - 1, 0).bit_length()
        pad = [0] * (self.size - self.number)
        self.chars = [0] * self.size + [c for c, _ in leaves] + pad
        self.tokens = [0] * self.size + [t for _, t in leaves] + pad
        for node in range(self.size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def leaves(self) -> list[tuple[int, int]]:
        own = slice(self.size, self.size + self.number)
        return list(zip(self.chars[own], self.tokens[own]))

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """Node and first character of the leaf that holds character ``place``, or of the last leaf."""
        place = min(place, self.chars[1] - 1)
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Put ``leaves`` in place of the nodes ``first`` to ``last``."""
        if len(leaves) != last + 1 - first:  # other leaves move, so all sums are built anew; nothing is encoded
            old = self.leaves
            return self._build(old[:first - self.size] + leaves + old[last + 1 - self.size:])
        for node, (chars, tokens) in zip(range(first, last + 1), leaves):
            self.chars[node], self.tokens[node] = chars, tokens
        parents = {node // 2 for node in range(first, last + 1)} - {0}
        while parents:
            for parent in parents:
                self._sum(parent)
            parents = {parent // 2 for parent in parents} - {0}

    def edit(self, text: str, start: int, removed: int, inserted: int) -> int:
        """Count ``text`` after ``removed`` characters at ``start`` became ``inserted`` new ones.

        ``text`` is the whole edited text; returns how many of its characters
        were encoded again.
        """
        if not self.chars[1]:
            self._build(CountTree.of_text(text, self.counter).leaves)
            return len(text)
        node, begin = self._leaf_at(start)
        node, begin = self._leaf_at(max(begin - CONTEXT, 0))
        # Old leaf borders behind the edit, where they are in the new text.
        last, end, final = node, begin + self.chars[node], self.size + self.number - 1
        while end < start + removed and last < final:
            last += 1
            end += self.chars[last]
        at, pieces, border = begin, [], end + inserted - removed
        for match in _SPLIT.finditer(text, begin):
            pieces.append((match.end() - at, self.counter.count(match[0])))
            at = match.end()
            while border < at and last < final:
                last += 1
                border += self.chars[last]
            if at == border and at >= start + inserted:
                break
        self._replace(node, last, _leaves(pieces))
        return at - begin


_LEAVES = ArrayType(StructType([StructField("chars", IntegerType()), StructField("tokens", IntegerType())]))


def _as_structs(leaves: list[tuple[int, int]]) -> list[dict[str, int]]:
    return [{"chars": c, "tokens": t} for c, t in leaves]


def _arrow_leaves(column: list[list[dict[str, int]]]) -> pa.Array:
    return pa.array(column, pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())])))


def count_tokens(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``leaves``, what ``edit_tokens`` needs to follow edits.

    Null counts as the empty text, which has no tokens and no leaves.  Columns
    of these names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(known.value)
        for part in slices(batches, "_text"):
            trees = [CountTree.of_text(text or "", counter) for text in part.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([t.total for t in trees], pa.int64()),
                 _arrow_leaves([_as_structs(t.leaves) for t in trees])],
                names=[*part.schema.names, "n_tokens", "leaves"])

    rows = docs.select(carried(docs, text_col, "n_tokens", "leaves"), F.col(f"`{text_col}`").alias("_text"))
    schema = StructType([*rows.schema, StructField("n_tokens", LongType()), StructField("leaves", _LEAVES)])
    return rows.mapInArrow(run, schema).select("_row.*", F.col("_text").alias(text_col), "n_tokens", "leaves")


def edit_tokens(docs: DataFrame, ranks: bytes, text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """Apply ``edits`` to documents that ``count_tokens`` or this function returned.

    ``edits`` is an array of (start, removed, inserted): at character ``start``
    of the text as it then is, ``removed`` characters give way to the string
    ``inserted``.  Edits apply in order; places outside the text are moved to
    its ends.  The result has the edited text, its ``n_tokens`` and ``leaves``,
    and ``encoded_chars``, what the edits made the encoder read again; the
    edits are gone.  Null counts as the empty text, as no edits, or as an empty
    insertion.
    """
    known = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(known.value)
        for part in slices(batches, "_text"):
            texts, totals, leaves, encoded = [], [], [], []
            for text, old, edits in zip(*(part.column(c).to_pylist() for c in ("_text", "_leaves", "_edits"))):
                tree, again = CountTree([(leaf["chars"], leaf["tokens"]) for leaf in old or ()], counter), 0
                for e in edits or ():
                    text = text or ""
                    start = min(max(e["start"] or 0, 0), len(text))
                    removed = min(max(e["removed"] or 0, 0), len(text) - start)
                    inserted = e["inserted"] or ""
                    text = text[:start] + inserted + text[start + removed:]
                    again += tree.edit(text, start, removed, len(inserted))
                texts.append(text)
                totals.append(tree.total)
                leaves.append(_as_structs(tree.leaves))
                encoded.append(again)
            yield pa.RecordBatch.from_arrays(
                [part.column("_row"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                 _arrow_leaves(leaves), pa.array(encoded, pa.int64())],
                names=["_row", "_text", "n_tokens", "leaves", "encoded_chars"])

    rows = docs.select(carried(docs, text_col, edits_col, "n_tokens", "leaves", "encoded_chars"),
                       F.col(f"`{text_col}`").alias("_text"), F.col("leaves").alias("_leaves"),
                       F.col(f"`{edits_col}`").alias("_edits"))
    schema = StructType([rows.schema["_row"], StructField("_text", StringType()), StructField("n_tokens", LongType()),
                         StructField("leaves", _LEAVES), StructField("encoded_chars", LongType())])
    return rows.mapInArrow(run, schema).select(
        "_row.*", F.col("_text").alias(text_col), "n_tokens", "leaves", "encoded_chars")
