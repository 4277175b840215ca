"""Count tables kept up to date while text lines stream in.

Stream side: Spark's state store drops rows delivered twice
(``dropDuplicates`` on path, version and line number, checkpointed with the
query), so every micro-batch holds only new lines.

Batch side (``foreachBatch``): the counts of the new lines per file version are
appended to a Parquet table, each row with the number of its micro-batch and the
name of the attempt that wrote it.  A micro-batch that runs again after a stop
holds the same lines, so it appends as many rows, and readers take one whole
attempt of each micro-batch.  A micro-batch therefore writes in
proportion to its own lines, and the newest version of each file is chosen when
the table is read.

The top-k table, when asked for, is ranked anew after every micro-batch.  That
reads all stored counts, so the trigger interval sets what it costs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.words import base_name, is_hidden_name
from wordtally.operators.ranking import top_k_of_parts
from wordtally.operators.tokens import WordRule
from wordtally.plans.resumable import VERSION_KEY, counts_of_versions, newest_versions, version_counts
from wordtally.sources.text import chunked

PART_COLUMNS = ["file_path", "file_modified_at", "source", "word", "cnt", "batch", "attempt"]
PART_SCHEMA = ("file_path string, file_modified_at timestamp, source string, word string, "
               "cnt long, batch long, attempt string")
TOP_COLUMNS = ["is_total", "source", "word", "cnt", "rnk"]
TOP_SCHEMA = "is_total boolean, source string, word string, cnt long, rnk long, batch long"


def new_lines(stream: DataFrame) -> DataFrame:
    """Visible lines of a stream, each delivered row once (stateful dedup)."""
    return (stream.where(~is_hidden_name(base_name("file_path")))
            .dropDuplicates(["file_path", "file_modified_at", "line_no"]))


def begin_table(spark: SparkSession, path: str, schema: str) -> None:
    """Make an empty Parquet table at ``path`` unless something is there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def one_attempt(parts: DataFrame) -> DataFrame:
    """The rows of one attempt at each micro-batch: one with the most rows, as a stopped attempt may have fewer.

    Rows without an attempt, from tables of earlier versions, are one attempt.
    """
    attempts = parts.groupBy("batch", "attempt").agg(F.count(F.lit(1)).alias("rows"))
    whole = attempts.groupBy(F.col("batch").alias("_batch")).agg(
        F.max(F.struct("rows", "attempt"))["attempt"].alias("_attempt"))
    same = (F.col("batch") == F.col("_batch")) & F.col("attempt").eqNullSafe(F.col("_attempt"))
    return parts.join(F.broadcast(whole), same, "left_semi")  # one row for each micro-batch


class CountKeeper:
    """``foreachBatch`` sink that keeps count tables up to date under ``root``."""

    def __init__(self, spark: SparkSession, rule: WordRule, root: str, k: int | None = None) -> None:
        self.rule = rule
        self.parts = f"{root.rstrip('/')}/counts"
        self.ranked = f"{root.rstrip('/')}/top"
        self.k = k
        begin_table(spark, self.parts, PART_SCHEMA)
        begin_table(spark, self.ranked, TOP_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch")
        # Spread by line, a word of a file would be counted in every task; a stretch of a file stays together.
        lines = chunked(batch.select(*VERSION_KEY, "line_no", "text")).repartition(*VERSION_KEY, "_chunk")
        fresh = version_counts(lines, self.rule, within=("_chunk",))
        fresh = fresh.withColumn("batch", number).withColumn("attempt", F.lit(uuid.uuid4().hex))
        fresh.select(*PART_COLUMNS).write.mode("append").parquet(self.parts)
        if self.k is not None:
            ranked = top_k_of_parts(newest_versions(one_attempt(self._stored(batch.sparkSession))), self.k)
            ranked.select(*TOP_COLUMNS, number).write.mode("append").parquet(self.ranked)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PART_SCHEMA).parquet(self.parts)

    def counts(self, spark: SparkSession) -> DataFrame:
        """Counts per section and in total over the newest version of each file."""
        return counts_of_versions(one_attempt(self._stored(spark)))

    def top(self, spark: SparkSession) -> DataFrame:
        """The top words as the latest micro-batch published them."""
        published = spark.read.schema(TOP_SCHEMA).parquet(self.ranked)
        latest = published.agg(F.max("batch")).first()[0]
        return published.where(F.col("batch") == F.lit(latest)).select(*TOP_COLUMNS).distinct()
