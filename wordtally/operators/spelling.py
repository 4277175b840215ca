"""Words that are probably misspelt: one edit away from a much more frequent word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMES = 10


def _best(cnt: str | Column = "cnt", word: str | Column = "word") -> Column:
    """The most frequent word of a group; in ties the first by code point."""
    return F.min(F.struct((-F.col(cnt)).alias("less"), F.col(word).alias("word")))


def _without(word: str, at: Column, letters: int = 1) -> Column:
    return F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + letters, F.length(word)))


def spelling_variants(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """``word, cnt, suggestion, suggestion_cnt`` for words with a neighbour at least ``times`` as frequent.

    ``counts`` has one row for each word (``word, cnt``).  Neighbours are one
    inserted, dropped or replaced character, or two swapped neighbours, apart.
    No pairs of similar words are listed.  Every word leaves out each of its
    characters in turn; words that leave the same rest at the same place differ
    by one replaced character, and the most frequent of them stands for the
    group.  A rest that is itself a word is an insertion or a drop, and swaps
    are looked up directly.  So the work grows with the letters of the
    vocabulary, however many words are alike.
    """
    counts = counts.select("word", "cnt")
    places = counts.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("word")))).where(F.length("word") > 0)
    rests = places.withColumn("rest", _without("word", F.col("at")))
    groups = rests.groupBy("rest", "at").agg(_best().alias("best"), F.count(F.lit(1)).alias("n")).where("n > 1")
    replaced = rests.join(groups, ["rest", "at"]).select("word", "cnt", "best")

    shorter = counts.select(F.col("word").alias("rest"), F.col("cnt").alias("rest_cnt"))
    links = rests.select("word", "cnt", "rest").distinct().join(shorter, "rest")
    dropped = links.select("word", "cnt", F.struct((-F.col("rest_cnt")).alias("less"), F.col("rest").alias("word")).alias("best"))
    inserted = links.groupBy(F.col("rest").alias("word"), F.col("rest_cnt").alias("cnt")).agg(_best().alias("best"))

    first, second = F.substring("word", F.col("at"), F.lit(1)), F.substring("word", F.col("at") + 1, F.lit(1))
    turned = places.where((F.col("at") < F.length("word")) & (first != second)).select(
        "word", "cnt", F.concat(F.substring("word", F.lit(1), F.col("at") - 1), second, first,
                                F.substring("word", F.col("at") + 2, F.length("word"))).alias("rest"))
    swapped = turned.join(shorter, "rest").select(
        "word", "cnt", F.struct((-F.col("rest_cnt")).alias("less"), F.col("rest").alias("word")).alias("best"))

    found = reduce(DataFrame.unionByName, [replaced, dropped, inserted, swapped])
    # A word that is the most frequent of its own group has no such neighbour there.
    return (found.where(-F.col("best.less") >= times * F.col("cnt")).groupBy("word", "cnt").agg(F.min("best").alias("best"))
            .select("word", "cnt", F.col("best.word").alias("suggestion"),
                    (-F.col("best.less")).cast("long").alias("suggestion_cnt")))
