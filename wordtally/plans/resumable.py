"""The counting job run in ingestion batches, resumable after a stop.

Lines are taken in ``ingested_at`` order, one time slice per batch.  Each
batch writes its partial counts per file version to a fresh folder and then
records that folder, with the time of its newest line, in a commit log.  A
restarted job goes on behind the newest recorded time, whatever the length of
its slices, so lines that arrived since then are counted too.  A batch
interrupted before its record is simply redone into a new folder, so no line is
counted twice or missed.

The final table keeps, for each file path, only the newest version seen in
any committed batch, then sums per (section, word) and per word.  Copies of
a line are exact, so they share ``ingested_at`` and land in the same batch,
where they are removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wordtally.functions.words import base_name, is_hidden_name
from wordtally.operators import counting
from wordtally.operators.ranking import sized
from wordtally.operators.tokens import WordRule, words
from wordtally.plans.catalog import TableFolder, scratch_path
from wordtally.sources.counts import read_counts, write_counts

VERSION_KEY = ["file_path", "file_modified_at"]
DEFAULT_BATCH_SECONDS = 30 * 24 * 3600


def batch_counts(lines: DataFrame, rule: WordRule) -> DataFrame:
    """Partial counts of one batch per file version, plus one marker row per version.

    Marker rows (``word`` null, ``cnt`` 0) record that a version exists even
    when it has no kept word, so it still replaces older versions.
    """
    visible = (lines.select("file_path", "file_modified_at", "line_no", "text")
               .where(~is_hidden_name(base_name("file_path")))
               .distinct())
    return version_counts(visible, rule)


def version_counts(lines: DataFrame, rule: WordRule, within: tuple[str, ...] = ()) -> DataFrame:
    """``batch_counts`` of visible lines that hold no copies.

    With ``within``, columns of ``lines``, each of their values has its own
    counts: lines that lie together by version and these columns are then
    counted without a shuffle.
    """
    visible = lines.withColumn("source", base_name("file_path"))
    counted = (words(visible, rule, keep=[*VERSION_KEY, *within, "source"])
               .groupBy(*VERSION_KEY, *within, "source", "word")
               .agg(F.count(F.lit(1)).cast("long").alias("cnt")).drop(*within))
    markers = visible.select(*VERSION_KEY, "source").distinct().select(
        *VERSION_KEY, "source", F.lit(None).cast("string").alias("word"),
        F.lit(0).cast("long").alias("cnt"))
    return counted.unionByName(markers)


def newest_versions(parts: DataFrame) -> DataFrame:
    """The per-version partial counts of the newest version of each path, without marker rows.

    The replaced versions are dropped, not the newest ones kept: they are far
    fewer as a rule, and once written Spark knows their size, so it shuffles the
    counts for this join only if very many files were rewritten.
    """
    newest = F.max("file_modified_at").over(Window.partitionBy("file_path"))
    replaced = (parts.select(*VERSION_KEY).distinct().withColumn("_newest", newest)
                .where(F.col("file_modified_at") < F.col("_newest")).drop("_newest"))
    return (parts.dropna(subset=[*VERSION_KEY, "word"])
            .join(sized(replaced, "replaced-versions"), VERSION_KEY, "left_anti"))


def counts_of_versions(parts: DataFrame) -> DataFrame:
    """Count table from per-version partial counts: newest version of each path only."""
    grouped = (newest_versions(parts).groupingSets([["source", "word"], ["word"]], "source", "word")
               .agg(F.sum("cnt").alias("cnt"), F.grouping("source").alias("_g")))
    return grouped.select((F.col("_g") == 1).alias("is_total"),
                          F.when(F.col("_g") == 1, F.lit(counting.TOTAL_SOURCE))
                          .otherwise(F.col("source")).alias("source"),
                          "word", F.col("cnt").cast("long").alias("cnt"))


class BatchLog:
    """Commit log of a batched job: one record per finished batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[tuple[int, str]]:
        """Newest ingestion time (microseconds) and folder of each batch, in order."""
        try:
            log = (self.spark.read.option("recursiveFileLookup", "true")
                   .schema("newest long, path string").json(f"{self.root}/_log"))
        except AnalysisException:
            return []
        return sorted((r["newest"], r["path"]) for r in log.collect())

    def commit(self, newest: int, path: str) -> None:
        record = self.spark.createDataFrame([(newest, path)], "newest long, path string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_log/{uuid.uuid4().hex}")


def count_in_batches(lines: DataFrame, rule: WordRule, state: str,
                     batch_seconds: int = DEFAULT_BATCH_SECONDS,
                     max_batches: int | None = None) -> DataFrame | None:
    """Run the counting job over ``lines`` batch by batch, resuming from ``state``.

    ``max_batches`` stops after that many new batches (as a stop would).
    Returns the count table over all committed batches, or ``None`` if no
    batch has been committed yet.
    """
    spark = lines.sparkSession
    log = BatchLog(spark, state)
    done = log.committed()

    def behind(part: DataFrame) -> DataFrame:
        # A plain time range, so the scan prunes row groups by ingested_at.
        return part.where(F.col("ingested_at") > F.timestamp_micros(F.lit(done[-1][0]))) if done else part

    micros = F.unix_micros("ingested_at")
    pending = (behind(lines).groupBy(F.floor(micros / F.lit(batch_seconds * 1_000_000)))
               .agg(F.max(micros).alias("newest")).collect())  # one row for each time slice
    for newest in sorted(r["newest"] for r in pending)[:max_batches]:
        path = f"{state.rstrip('/')}/parts/{uuid.uuid4().hex}"
        in_batch = behind(lines.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(newest))))
        batch_counts(in_batch, rule).write.mode("errorifexists").parquet(path)
        log.commit(newest, path)
        done.append((newest, path))
    if not done:
        return None
    return counts_of_versions(spark.read.parquet(*[path for _, path in done]))


def resumable_count_job(spark: SparkSession, root: str, state: str | None = None,
                        out: str | None = None,
                        batch_seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """The counting job in ingestion batches over ``text_lines``.

    Each run writes the count table anew, to ``out`` or a fresh folder below ``state``.
    """
    tables = TableFolder(spark, root)
    state = state or scratch_path(spark, "batched-count")
    counts = count_in_batches(tables.text_lines(), tables.rule(), state, batch_seconds)
    out = out or f"{state}/counts-{uuid.uuid4().hex}"
    if counts is None:
        counts = spark.createDataFrame([], "is_total boolean, source string, word string, cnt long")
    write_counts(counts, out)
    return read_counts(spark, out)
