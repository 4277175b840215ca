"""A folder of Parquet tables as the input of word-frequency jobs.

The folder holds ``<name>.parquet`` for the tables a job reads:

* ``text_lines`` — delivered lines of text files (several versions, copies),
* ``file_blobs`` — raw bytes of files from an inbox,
* ``stop_entries`` / ``delimiter_lines`` — side lists, tagged by list name,
* ``stored_counts`` — count tables written by earlier runs,
* ``documents`` — any table with a group column and a text column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.tokens import WordRule
from wordtally.sources.lists import collect_delimiters, delimiter_chars, stop_words_from_table


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs, in a place that all executors share.

    That is the folder of ``spark.checkpoint.dir`` or, without that setting,
    the warehouse folder.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


class TableFolder:
    """Read the tables of one folder and build word rules from its side lists."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def text_lines(self) -> DataFrame:
        return self.table("text_lines")

    def stop_words(self, list_name: str) -> DataFrame:
        return stop_words_from_table(self.table("stop_entries"), list_name)

    def delimiters(self, list_name: str) -> list[str]:
        lines = self.table("delimiter_lines").where(F.col("list_name") == F.lit(list_name))
        return collect_delimiters(delimiter_chars(lines, distinct=False))

    def rule(self, stop: str | None = "english", delimiters: str = "ascii", **options) -> WordRule:
        """Word rule with the named stop list and delimiter list of this folder."""
        return WordRule(delimiters=tuple(self.delimiters(delimiters)),
                        stop_words=None if stop is None else self.stop_words(stop),
                        **options)
