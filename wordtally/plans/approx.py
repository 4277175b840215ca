"""Approximate jobs over the current lines of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.operators.approx import approx_counts, approx_distinct, approx_top
from wordtally.operators.ranking import check_k
from wordtally.plans.batch import _corpus_words


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct words in each section and overall."""
    return approx_distinct(_corpus_words(spark, root), rsd)


def approx_word_counts(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Approximate count of every frequent word per section and overall."""
    return approx_counts(_corpus_words(spark, root), support)


def approx_top_words(spark: SparkSession, root: str, k: int = 100, error: float = 0.0005) -> DataFrame:
    """Approximate top-k words of each section and overall, in bounded memory."""
    check_k(k)
    return approx_top(_corpus_words(spark, root), k, error)
