"""Approximate word statistics in bounded memory.

Frequent words come from Spark's ``approx_top_k``, a mergeable frequent-items
sketch for each section and the total, combined map-side.  Words and sizes
are gathered in one pass over the text.  Distinct words use Spark's
HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.operators.counting import TOTAL_SOURCE
from wordtally.operators.ranking import SECTION, check_k

# A sketch with a table of M slots is wrong by at most 3.5 / M of all words;
# Spark gives it at least 4 / 3 slots for each tracked word.
_TRACKED_PER_ERROR = 3.5 * 3 / 4


def _by_section(words: DataFrame, section: str, *aggregates: F.Column) -> DataFrame:
    grouped = words.groupingSets([[section], []], section).agg(*aggregates, F.grouping(section).alias("_g"))
    is_total = F.col("_g") == 1
    return grouped.select(
        is_total.alias("is_total"),
        F.when(is_total, F.lit(TOTAL_SOURCE)).otherwise(F.col(section)).alias("source"),
        *[c for c in grouped.columns if c not in (section, "_g")])


def frequent_words(words: DataFrame, k: int, error: float, section: str = "source") -> DataFrame:
    """The ``k`` most frequent words of every section and the total, from one sketch each.

    Columns ``is_total, source, n, _any, _top``: the section's exact size, one
    of its words, and an array of (item, count).  A count is never too low and
    at most ``error x n`` too high; a word may be missing only if its count is
    at most ``2 x error x n`` or ``k`` others are as frequent.
    """
    if not 0 < error <= 1:
        raise ValueError("error must be above 0 and at most 1")
    # Room for more than k words, as the counts of words near the cut are the least certain.
    tracked = max(4 * k, math.ceil(_TRACKED_PER_ERROR / error))
    top = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(tracked))
    return _by_section(words, section, F.count(F.lit(1)).alias("n"), F.min("word").alias("_any"), top.alias("_top"))


def approx_counts(words: DataFrame, support: float = 0.001, section: str = "source") -> DataFrame:
    """Every word that makes up at least ``support`` of its section, with an upper estimate.

    ``est_cnt`` never undercounts and overcounts by less than half of
    ``support x n``; no word below that half is returned.
    """
    if not 0 < support <= 1:
        raise ValueError("support must be above 0 and at most 1")
    # At most 2 / support words can make up half of the support each.
    found = frequent_words(words, math.ceil(2 / support), 0.45 * support, section)
    return (found.select(*SECTION, "n", F.inline("_top"))
            .where(F.col("count") >= F.lit(support) * F.col("n"))
            .select(*SECTION, F.col("item").alias("word"), F.col("count").cast("long").alias("est_cnt")))


def approx_top(words: DataFrame, k: int = 100, error: float = 0.0005, section: str = "source") -> DataFrame:
    """Approximate top ``k`` words per section, ranked by estimated count then word.

    Estimates are at most ``error x n`` too high.  Words below ``2 x error``
    of a section may be missing; a section of such words only shows one of
    them, with count 1.
    """
    found = frequent_words(words, check_k(k), error, section)
    entries = F.transform("_top", lambda e: F.struct((-e["count"]).alias("c"), e["item"].alias("word")))
    one = F.array(F.struct(F.lit(-1).cast("long").alias("c"), F.col("_any").alias("word")))
    entries = F.when(F.size("_top") > 0, F.array_sort(entries)).otherwise(one)
    return (found.select(*SECTION, F.posexplode(entries).alias("_pos", "_e"))
            .select(*SECTION, "_e.word", (-F.col("_e.c")).cast("long").alias("est_cnt"),
                    (F.col("_pos") + 1).cast("long").alias("rnk")))


def approx_distinct(words: DataFrame, rsd: float = 0.01, section: str = "source") -> DataFrame:
    """Estimated number of distinct words per section and overall (HyperLogLog++)."""
    return _by_section(words, section, F.approx_count_distinct("word", rsd).cast("double").alias("est_distinct"))
