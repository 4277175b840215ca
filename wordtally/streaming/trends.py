"""Words that become more frequent from day to day, ranked anew as lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.operators.ranking import check_k, top_k
from wordtally.operators.tokens import WordRule
from wordtally.plans.catalog import TableFolder, scratch_path
from wordtally.streaming.counts import begin_table
from wordtally.streaming.jobs import keep_daily_counts, read_daily_counts, run_to_end, table_stream

RANKED_SCHEMA = "day date, word string, cnt long, rise double, rnk long, batch long"


def rising_words(daily: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words of each day whose share rose most: ``day, word, cnt, rise, rnk``.

    ``daily`` has one row for each day and word (``day, word, cnt``).  ``rise``
    is the word's share of the day's words minus its share of all earlier days'
    words.  The first day has nothing to compare with and gives no rows.
    """
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = daily.groupBy("day").agg(F.sum("cnt").alias("_all"))
    days = days.select("day", "_all", F.sum("_all").over(earlier).alias("_all_before")).where("_all_before > 0")
    own = F.coalesce(F.sum("cnt").over(earlier.partitionBy("word").orderBy("day")), F.lit(0))
    rise = F.col("cnt") / F.col("_all") - F.col("_before") / F.col("_all_before")
    scored = (daily.withColumn("_before", own).join(F.broadcast(days), "day")  # one row for each day
              .select("day", "word", "cnt", rise.alias("rise")).where(F.round("rise", 12) > 0))
    return top_k(scored, k, ["day"], order=[F.round("rise", 12).desc(), F.col("word").asc()])


def keep_trends(lines: DataFrame, rule: WordRule, root: str, k: int = 100):
    """Start a query that keeps daily counts under ``root`` and ranks them after each micro-batch."""
    ranked = f"{root}/ranked"
    begin_table(lines.sparkSession, ranked, RANKED_SCHEMA)

    def publish(spark: SparkSession, batch_id: int) -> None:
        found = rising_words(read_daily_counts(spark, root), k)
        found.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(ranked)

    return keep_daily_counts(lines, rule, root, publish)


def read_trends(spark: SparkSession, root: str) -> DataFrame:
    """The ranking that the latest micro-batch published; one that ran twice wrote equal rows."""
    published = spark.read.schema(RANKED_SCHEMA).parquet(f"{root}/ranked")
    latest = published.agg(F.max("batch").alias("batch"))
    return published.join(F.broadcast(latest), "batch", "left_semi").drop("batch").distinct()


def trending_words(spark: SparkSession, root: str, k: int = 100, out: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """For each day the words that have become more frequent than before, over ``text_lines`` as a stream."""
    check_k(k)
    tables = TableFolder(spark, root)
    base = out or scratch_path(spark, "trends")
    run_to_end(keep_trends(table_stream(spark, tables.root, "text_lines", max_files), tables.rule(), base, k))
    return read_trends(spark, base)
