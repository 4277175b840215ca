"""Word counts per section and over the whole corpus.

A count table has the columns ``is_total, source, word, cnt``.  File
sections have ``is_total = false``; the corpus total has ``is_total = true``
and ``source = 'all'``.  The flag, not the name, tells them apart, so a file
literally named ``all`` keeps its own section.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_COLUMNS = ["is_total", "source", "word", "cnt"]
TOTAL_SOURCE = "all"
# Section name of rows whose group value is null.
NULL_SECTION = "(null)"


def section_column(col: str) -> F.Column:
    """A group column as a section name: cast to string, null as ``(null)``."""
    return F.coalesce(F.col(col).cast("string"), F.lit(NULL_SECTION))


def count_words(words: DataFrame, section: str = "source") -> DataFrame:
    """Counts per (section, word) and per word over all sections, in one pass.

    Written as grouping sets, so the words are read once and Spark plans an
    ``Expand`` feeding a partial hash aggregate: both groupings are combined
    map-side before the single shuffle.  (A rollup would be wrong: it totals
    by section, not by word.)
    """
    grouped = (words.groupingSets([[section, "word"], ["word"]], section, "word")
               .agg(F.count(F.lit(1)).alias("cnt"), F.grouping(section).alias("_g")))
    is_total = F.col("_g") == 1
    return grouped.select(
        is_total.alias("is_total"),
        F.when(is_total, F.lit(TOTAL_SOURCE)).otherwise(F.col(section)).alias("source"),
        "word", F.col("cnt").cast("long").alias("cnt"))


def count_by_source(words: DataFrame, section: str = "source") -> DataFrame:
    """Occurrences of each word in each section: ``source, word, cnt``."""
    return (words.groupBy(F.col(section).alias("source"), "word")
            .agg(F.count(F.lit(1)).cast("long").alias("cnt")))


def count_corpus(words: DataFrame) -> DataFrame:
    """Occurrences of each word over all sections: ``word, cnt``."""
    return words.groupBy("word").agg(F.count(F.lit(1)).cast("long").alias("cnt"))


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Add up count tables of separate shards, runs or batches.

    Totals are summed from total rows only, never rebuilt from file rows.
    Merging is associative and commutative.
    """
    if not tables:
        raise ValueError("merge_counts needs at least one count table")
    union = reduce(lambda a, b: a.unionByName(b), [t.select(*COUNT_COLUMNS) for t in tables])
    return (union.groupBy("is_total", "source", "word")
            .agg(F.sum("cnt").cast("long").alias("cnt")))


def section_sizes(counts: DataFrame) -> DataFrame:
    """Kept tokens and distinct words of every section of a count table."""
    return (counts.groupBy("is_total", "source")
            .agg(F.sum("cnt").cast("long").alias("kept_tokens"),
                 F.count(F.lit(1)).cast("long").alias("distinct_words")))


def word_source_spread(by_source: DataFrame) -> DataFrame:
    """For each word, the number of file sections holding it and its corpus count.

    Input is ``count_by_source`` output; the corpus count is the sum of the
    section counts, which is what the total section holds.
    """
    return (by_source.groupBy("word")
            .agg(F.count(F.lit(1)).cast("long").alias("n_sources"),
                 F.sum("cnt").cast("long").alias("cnt")))
