"""Helpers that several training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.plans.catalog import scratch_path

SLICE_BYTES = 4 << 20

# Every byte of a UTF-8 text as word matching sees it: A-Z in lower case, all
# other ASCII characters but letters and digits as a space, the rest as it is.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))


def fold_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters,
    with A-Z in lower case."""
    return text.translate(_FOLDED).split() if text else []


def split_text(text: str | Column, separators: str) -> Column:
    """The non-empty pieces of a text between ``separators`` (a pattern); null has none.

    Splitting takes time in proportion to the text; Spark's ``regexp_count``
    and ``regexp_extract_all`` copy the whole text for each match.
    """
    pieces = F.array_remove(F.split(text, separators), "")
    return F.coalesce(pieces, F.array().cast("array<string>"))


def word_array(text: str | Column) -> Column:
    """The words of ``fold_words`` as a Spark array of strings; null has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return split_text(F.translate(text, upper, upper.lower()), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def utf8(column: pa.Array) -> list[bytes | None]:
    """A text column as UTF-8 bytes, without decoding."""
    return column.cast(pa.binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], text: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``size`` bytes of ``text``, or one row.

    Bounds the memory of the Python step whatever the length of the texts.
    """
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(length, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, stop in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def carried(docs: DataFrame, *replaced: str) -> Column:
    """All columns of ``docs`` but the ``replaced`` ones as one struct, ``_row``.

    Inside it no column of the caller can clash with an operator's own.
    """
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in replaced]).alias("_row")


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    Cuts the lineage and survives lost executors, as the folder is shared.
    The files stay until the owner of the checkpoint folder clears it, because
    the returned DataFrame reads them.

    Parquet is written and read a row group at a time, and its size is looked at
    only every hundred rows.  ``rows_at_once`` bounds the rows of a group, for
    tables whose single rows take megabytes.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    if rows_at_once is not None:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
