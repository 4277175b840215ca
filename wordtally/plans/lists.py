"""Jobs that load the side lists of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.plans.catalog import TableFolder
from wordtally.sources.lists import delimiters_from_table


def scan_stop_words(spark: SparkSession, root: str, list_name: str = "english") -> DataFrame:
    """Distinct entries of one stop list, verbatim: ``'The'``, ``'but '`` and ``'the'`` differ."""
    return TableFolder(spark, root).stop_words(list_name)


def scan_delimiters(spark: SparkSession, root: str) -> DataFrame:
    """Delimiter characters of every delimiter list: ``list_name, ch``."""
    return delimiters_from_table(TableFolder(spark, root).table("delimiter_lines"))
