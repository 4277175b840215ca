"""Side lists: stop words and delimiters.

Both lists come either from plain text files (one entry per line, the form a
user keeps next to the corpus) or from a table of lines tagged with a list
name.  A stop list is taken verbatim; a delimiter line is trimmed of control
characters and spaces at both ends and each remaining character splits text.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Leading and trailing characters U+0000-U+0020 are not delimiters.
_EDGE_CONTROL = r"\A[\x{0}-\x{20}]+|[\x{0}-\x{20}]+\z"
# One code point, line terminators included.
_ONE_CHAR = r"(?s)."


def stop_words_from_table(entries: DataFrame, list_name: str,
                          list_col: str = "list_name", entry_col: str = "entry") -> DataFrame:
    """Distinct entries of one stop list, verbatim (no trimming, no case folding)."""
    return (entries.where(F.col(list_col) == F.lit(list_name))
            .select(F.col(entry_col).alias("word"))
            .where(F.col("word").isNotNull())
            .distinct())


def stop_words_from_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Stop list kept as a text file, one entry per line."""
    return spark.read.text(path).select(F.col("value").alias("word")).distinct()


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Spark's own English stop list (column ``word``)."""
    entries = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame([(w,) for w in entries], "word string")


def delimiter_chars(lines: DataFrame, line_col: str = "line", distinct: bool = True) -> DataFrame:
    """Delimiter characters of the given lines (column ``ch``), one row per distinct one.

    With ``distinct=False`` every occurrence is a row (no shuffle), for
    callers that collect the set anyway.
    """
    trimmed = F.regexp_replace(F.col(line_col), _EDGE_CONTROL, "")
    chars = lines.select(F.explode(F.regexp_extract_all(trimmed, F.lit(_ONE_CHAR), F.lit(0)))
                         .alias("ch"))
    return chars.distinct() if distinct else chars


def delimiters_from_table(lines: DataFrame, list_name: str | None = None,
                          list_col: str = "list_name", line_col: str = "line") -> DataFrame:
    """Delimiter characters per list: columns ``list_name, ch``.

    With ``list_name`` given only that list is returned.
    """
    if list_name is not None:
        lines = lines.where(F.col(list_col) == F.lit(list_name))
    trimmed = F.regexp_replace(F.col(line_col), _EDGE_CONTROL, "")
    return (lines.select(F.col(list_col).alias("list_name"),
                         F.explode(F.regexp_extract_all(trimmed, F.lit(_ONE_CHAR), F.lit(0)))
                         .alias("ch"))
            .distinct())


def delimiters_from_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Delimiter characters of a delimiter file: column ``ch``."""
    return delimiter_chars(spark.read.text(path), line_col="value")


def collect_delimiters(chars: DataFrame, ch_col: str = "ch") -> list[str]:
    """The delimiter set as Python strings, to be compiled into the token regex.

    Repeats are dropped before anything reaches the driver, so the set is
    bounded by the number of characters that exist.
    """
    found = chars.agg(F.collect_set(ch_col)).first()[0]
    return sorted(c for c in found if c)
