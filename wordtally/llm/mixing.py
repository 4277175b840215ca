"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a token budget.  Whole passes over the source (epochs) come
first; the rest of the budget is a sample without replacement in which good
documents are likelier: each document draws an exponential key, divided by its
quality, and documents are taken in order of their keys until their sizes fill
the budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.support import split_text, stored
from wordtally.operators.ranking import global_positions

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET = 1.5       # words of the mix, as a share of all words
MOST_EPOCHS = 2.0  # times that a source may be repeated


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.size(split_text(text, r"[\x20\x09-\x0D]+")).cast("long")


def text_quality(text: str = "text") -> Column:
    """Share of letters and white space among the characters of a text, from 0.1 to 1."""
    share = (F.length(F.regexp_replace(F.col(text), r"[^\p{L}\s]+", ""))
             / F.greatest(F.length(F.col(text)), F.lit(1)))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, budget: float = BUDGET,
                   most: float = MOST_EPOCHS) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size), one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``budget`` times all sizes.  No target exceeds ``most`` times the source's
    size; what is above is shared again by weight among the others.
    """
    order = [F.col("source").asc_nulls_last()]
    ranked = global_positions(sizes.select("source", "source_size"), order)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("pos") - 1) % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("_w")), "source-weights")
    # Targets are min(cap, level x weight); the level rises until they add up.
    cap = F.col("source_size") * F.lit(float(most))
    total, full = ranked.agg(F.sum("source_size") * F.lit(float(budget)), F.sum(cap)).first()
    level, before = 0.0, None
    while total and total < full and level != before:
        before = level
        capped = cap <= F.lit(level) * F.col("_w")
        fixed, free = ranked.agg(F.sum(F.when(capped, cap).otherwise(0.0)),
                                 F.sum(F.when(capped, 0.0).otherwise(F.col("_w")))).first()
        level = (total - fixed) / free if free else math.inf
    if total and total >= full:
        level = math.inf
    return ranked.select("source", "source_size", F.least(cap, F.lit(level) * F.col("_w")).alias("target"))


def _in_slices(keyed: DataFrame, slices: int | None) -> DataFrame:
    """``keyed`` cut into ranges of source and key of about even numbers of rows, numbered by ``_slice``.

    Rows that agree in all of these columns take the same place in the mix, so
    a group of them may be cut anywhere.
    """
    order = ["source", "_key", "doc_id", "size", "_tie"]
    keyed = keyed.withColumn("_tie", F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(slices, *order) if slices else keyed.repartitionByRange(*order)
    return stored(ranged.drop("_tie").withColumn("_slice", F.spark_partition_id()), "mix-order")


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 0, slices: int | None = None) -> DataFrame:
    """``docs`` (doc_id, source, size, quality) with ``source_size, target, copies``.

    ``copies`` says how often the mix takes the document.  ``targets`` has the
    columns of ``source_targets``.  The last document of a source is taken if
    that brings the source nearer to its target.  Equal inputs give equal
    mixes.  Sizes are summed in slices of the order by source and key, so a
    source of any size and quality spreads over many tasks; ``slices`` is their
    number (default: the session's shuffle partitions).
    """
    docs = docs.select("doc_id", "source", "size", "quality")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(2.0**53)
    keyed = _in_slices(docs.withColumn("_key", -F.log(uniform) / F.col("quality")), slices)
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy(F.col("source").alias("_s"), F.col("_slice").alias("_b")).agg(F.sum("size").alias("_n"))
               .select("_s", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    per_slice = offsets.join(targets, F.col("_s").eqNullSafe(F.col("source"))).drop("source")
    earlier = (Window.partitionBy("source", "_slice").orderBy("_key", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (keyed.withColumn("_before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .join(per_slice, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_b"))))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    one_more = (F.col("_offset") + F.col("_before") + F.col("size") / 2 <= rest) & (rest > 0)
    return placed.select(*docs.columns, "source_size", "target",
                         (epochs + one_more.cast("long")).cast("long").alias("copies"))


def document_mix(docs: DataFrame, **options) -> DataFrame:
    """Mix documents (doc_id, text, source) to ``source_targets``: doc_id, source, size,
    quality, source_size, target, copies.

    Null and empty texts have size 0 and cost nothing.  Rows that share an id
    are separate documents.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"), text_quality().alias("quality")),
                   "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_sources(sized, source_targets(sizes, **options))


def words_taken_by_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    mix = document_mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                      "source", "copies")
