"""Ranking, top-k and report order of count tables.

Within a section words are ordered by count descending, then word ascending
by code point (Spark compares strings as UTF-8 bytes, which is code point
order).  Ranks are distinct inside ties.

The corpus total is one section holding the whole vocabulary, so a plain
``Window.partitionBy(section)`` sends all of it to one task.  The operators
here avoid that:

* ``top_k`` salts the section by a hash of the row, ranks within (section,
  salt) in parallel, keeps k per salt and ranks the survivors, which are at
  most k x salts rows per section.
* ``top_k_of_parts`` adds up partial counts and cuts them to k words in the
  same place, one shuffle for both; only large sections are salted.
* ``rank_all`` and ``report_positions`` sort the whole table with a range
  partitioned shuffle and number the rows from per-partition offsets, so no
  task holds more than one range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.counting import TOTAL_SOURCE
from wordtally.plans.catalog import scratch_path

SECTION = ["is_total", "source"]
DEFAULT_SALTS = 64
# Rows of partial counts that a section may have in one task.
LARGE_SECTION = 1_000_000
_ROW_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def check_k(k: object, name: str = "k") -> int:
    """Return ``k`` if it is a positive integer, else raise ``ValueError``."""
    if isinstance(k, bool) or not isinstance(k, int) or k <= 0:
        raise ValueError(f"{name} must be a positive integer, got {k!r}")
    return k


def word_order(cnt: str = "cnt", word: str = "word") -> list[Column]:
    return [F.col(cnt).desc(), F.col(word).asc()]


def top_k(counts: DataFrame, k: int, sections: list[str] | None = None,
          salts: int = DEFAULT_SALTS, order: list[Column] | None = None) -> DataFrame:
    """First ``k`` words of every section with their rank ``rnk`` (BIGINT).

    ``order`` (default: count descending, then word) must be a total order
    within a section.  A section with fewer words is kept whole; the cut may
    fall inside a tie.  The last step holds at most ``k x salts`` rows of a
    section in one task.
    """
    k = check_k(k)
    sections = SECTION if sections is None else sections
    order = word_order() if order is None else order
    salt = F.pmod(F.xxhash64(*counts.columns), F.lit(salts))
    within_salt = F.row_number().over(Window.partitionBy(*sections, "_salt").orderBy(*order))
    within_section = F.row_number().over(Window.partitionBy(*sections).orderBy(*order))
    return (counts.withColumn("_salt", salt).withColumn("rnk", within_salt).where(F.col("rnk") <= k).drop("_salt")
            .withColumn("rnk", within_section).where(F.col("rnk") <= k)
            .withColumn("rnk", F.col("rnk").cast("long")))


def top_k_of_parts(parts: DataFrame, k: int, large: int = LARGE_SECTION) -> DataFrame:
    """``top_k`` of each source and in total, from partial counts (``source, word, cnt``) yet to be added up.

    The partial counts are shuffled once, by section, so each task adds up whole
    sections and passes on ``k`` words of each.  A section of more than ``large``
    rows is dealt over several tasks by word.
    """
    k = check_k(k)
    larger = parts.groupBy("source").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > large)
    salt = F.when(F.col("_rows").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("word"), F.lit(DEFAULT_SALTS)))
    sums = (parts.join(F.broadcast(larger), "source", "left")  # at most one row for each ``large`` rows of parts
            .select("source", salt.alias("_salt"), "word", "cnt").repartition("source", "_salt")
            .groupBy("source", "_salt", "word").agg(F.sum("cnt").cast("long").alias("cnt")))
    within_salt = F.row_number().over(Window.partitionBy("source", "_salt").orderBy(*word_order()))
    within_source = F.row_number().over(Window.partitionBy("source").orderBy(*word_order()))
    by_source = (sums.withColumn("rnk", within_salt).where(F.col("rnk") <= k)
                 .withColumn("rnk", within_source).where(F.col("rnk") <= k)
                 .withColumn("rnk", F.col("rnk").cast("long"))
                 .select(F.lit(False).alias("is_total"), "source", "word", "cnt", "rnk"))
    total = sums.groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt")).select(
        F.lit(True).alias("is_total"), F.lit(TOTAL_SOURCE).alias("source"), "word", "cnt")
    return by_source.unionByName(top_k(total, k))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partitions
    (row positions).  The folder is ``spark.checkpoint.dir`` or, without that
    setting, the warehouse folder; both are shared storage on a cluster.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir"))
    return df.checkpoint(eager=True)


def sized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, for tables that are probably small.

    Spark then knows the size before it plans a join: a small table is broadcast
    and the other side isn't shuffled, a large one is joined by shuffle.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def global_positions(df: DataFrame, order: list[Column], pos: str = "pos") -> DataFrame:
    """Number all rows 1, 2, 3... in ``order`` (which must be a total order).

    Range partitioned sort, then position = rows in earlier partitions + row
    index in the partition.  The per-partition row counts are a table with
    one row per partition, so broadcasting it is safe at any data size.
    """
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_rid", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    ordered = ordered.select(
        *[c for c in ordered.columns if c != "_rid"],
        F.shiftright("_rid", _ROW_BITS).alias("_pid"),
        F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_local"))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(pos, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_offset", "_local"))


def report_positions(counts: DataFrame) -> DataFrame:
    """All counts in report order with their position ``pos`` over the whole table.

    Order: file sections before the total, then source, then count
    descending, then word.
    """
    order = [F.col("is_total").asc(), F.col("source").asc(), *word_order()]
    return global_positions(counts, order).drop("_pid")


def rank_all(counts: DataFrame, sections: list[str] | None = None) -> DataFrame:
    """Rank every word of every section (no cut): adds ``rnk`` (BIGINT).

    The rank is the global position minus the position where the section
    starts.  Section starts are found per (partition, section) pair, a table
    with at most partitions + sections rows, and joined back on that pair, so
    the join is never keyed by the huge total section alone.
    """
    sections = SECTION if sections is None else sections
    order = [*[F.col(c).asc() for c in sections], *word_order()]
    pos = global_positions(counts, order, pos="_pos")
    per_part = pos.groupBy("_pid", *sections).agg(F.min("_pos").alias("_pmin"))
    starts = per_part.groupBy(*sections).agg(F.min("_pmin").alias("_start"))
    anchor = per_part.join(starts, sections).select("_pid", *sections, "_start")
    return (pos.join(anchor, ["_pid", *sections])
            .withColumn("rnk", (F.col("_pos") - F.col("_start") + 1).cast("long"))
            .drop("_pid", "_pos", "_start"))
