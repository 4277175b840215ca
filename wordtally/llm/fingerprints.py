"""I-Match fingerprints: hashes of a document's telling words.

Words that few or very many documents hold say little about what a text is, so
only terms within a band of inverse document frequency count (Chowdhury et al.,
"Collection Statistics for Fast Duplicate Document Detection", 2002).  One
changed term would change a single hash of them all, so the lexicon is thinned
to several random subsets, dense and sparse, and each gives a hash of the
document's sorted distinct terms in it (Kolcz et al., 2004).  The share of equal
hashes tells how alike two documents are.  A document without a term in the
lexicon is told by all its terms instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.llm.support import fold_words, mix64, slices, utf8

#: Least and greatest share of documents that hold a term of the lexicon.
BAND = (0.0005, 0.1)
#: Document counts are kept for this many hashed terms, so the lexicon has a fixed size.
SLOTS = 1 << 20
#: One random subset of the lexicon for each entry: the share of terms it keeps.
#: Dense subsets give short texts a hash, sparse ones grade how alike long texts are.
SUBSETS = (1 / 2, 1 / 8) + (1 / 32, 1 / 128, 1 / 256, 1 / 512, 1 / 1024) * 6
_DIGITS = 4  # hex digits for each subset; zeros if the text has no term in it


def _terms(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text: (text number, 64-bit hash), sorted."""
    words: list[bytes] = []
    number = []
    for text in texts:
        found = fold_words(text)
        words += found
        number.append(len(found))
    codes, terms = pd.factorize(np.array(words, dtype=object))
    width = max(len(terms), 1)
    hashed = mix64(pd.util.hash_array(np.asarray(terms, dtype=object), categorize=False)) if len(terms) else \
        np.zeros(0, dtype=np.uint64)
    order = np.argsort(hashed)  # codes in hash order make the keys sort by hash within a text
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    row, at = np.divmod(np.unique(np.repeat(np.arange(len(texts)), number) * width + place[codes]), width)
    return row, hashed[order][at] if len(terms) else hashed


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, docs = np.zeros(SLOTS + 1, dtype=np.int64), 0
    for part in slices(batches, "text"):
        _, term = _terms(utf8(part.column("text")))
        counts[:SLOTS] += np.bincount((term % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        docs += part.num_rows
    counts[SLOTS] = docs  # the extra slot counts the documents themselves
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["slot", "n"])


def fit_lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> Broadcast:
    """Which hashed terms lie in the ``band``, from counts over all documents.

    The result is one flag for each of ``SLOTS`` terms, whatever the corpus.
    """
    counted = (docs.select(F.col(text_col).alias("text")).mapInArrow(_document_counts, "slot int, n bigint")
               .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(SLOTS + 1, dtype=np.int64)
    counts[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    share = counts[:SLOTS] / max(counts[SLOTS], 1)
    return docs.sparkSession.sparkContext.broadcast((share >= band[0]) & (share <= band[1]) & (counts[:SLOTS] > 0))


def _pieces(row: np.ndarray, term: np.ndarray, texts: int, subsets: tuple[float, ...]) -> np.ndarray:
    """A hash of each text's terms in each random subset (texts x subsets), 0 where it has none."""
    cuts = np.searchsorted(row, np.arange(texts + 1))
    pieces = np.zeros((texts, len(subsets)), dtype=np.uint64)
    for i, share in enumerate(subsets):
        draw = mix64(term + np.uint64((i + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
        inside = draw < np.uint64(int(share * (2**64 - 1))) if share < 1 else np.ones(len(draw), dtype=bool)
        # The terms are distinct and sorted, so their sum stands for the list.
        total = np.concatenate([[np.uint64(0)], np.cumsum(np.where(inside, mix64(draw), np.uint64(0)))])
        count = np.concatenate([[0], np.cumsum(inside)])
        piece = mix64(total[cuts[1:]] - total[cuts[:-1]]) % np.uint64(16**_DIGITS - 1) + np.uint64(1)
        pieces[:, i] = np.where(count[cuts[1:]] > count[cuts[:-1]], piece, np.uint64(0))
    return pieces


def text_fingerprints(texts: list[bytes | None], lexicon: np.ndarray) -> list[str]:
    """``_DIGITS`` hex digits for each subset of the lexicon.

    Where no subset has a term of the text, all its terms are hashed, and the
    first subset keeps every one of them: such texts agree fully only if their
    terms are the same, and only a text without words has zeros alone.
    """
    row, term = _terms(texts)
    kept = lexicon[(term % np.uint64(SLOTS)).astype(np.int64)]
    pieces = _pieces(row[kept], term[kept], len(texts), SUBSETS)
    untold = ~pieces.any(axis=1)
    if untold.any():
        rest = untold[row]
        pieces[untold] = _pieces(row[rest], term[rest], len(texts), (1.0, *SUBSETS[1:]))[untold]
    return [data.hex() for data in map(bytes, pieces.astype(">u2"))]


def fingerprint(text: str | Column, lexicon: Broadcast) -> Column:
    """Fingerprint of a text column; equal texts have equal fingerprints, null is an empty text."""

    @F.pandas_udf("string")
    def hashed(texts: pd.Series) -> pd.Series:
        out: list[str] = []
        for start in range(0, len(texts), 500):
            part = [t.encode() if t else b"" for t in texts[start:start + 500]]
            out += text_fingerprints(part, lexicon.value)
        return pd.Series(out, dtype=object)

    return hashed(F.col(text) if isinstance(text, str) else text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal hashes among the subsets in which either document has a term; 1 if neither has any."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    none = F.lit("0" * _DIGITS)
    pairs = F.transform(F.sequence(F.lit(0), F.lit(len(SUBSETS) - 1)), lambda i: F.struct(
        F.substring(a, i * _DIGITS + 1, F.lit(_DIGITS)).alias("a"),
        F.substring(b, i * _DIGITS + 1, F.lit(_DIGITS)).alias("b")))
    told = F.filter(pairs, lambda p: (p["a"] != none) | (p["b"] != none))
    return F.when(F.size(told) > 0, F.size(F.filter(told, lambda p: p["a"] == p["b"])) / F.size(told)).otherwise(
        F.lit(1.0))
