"""The mix reaches its targets, repeats nothing too often, and is the same each time."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from invented import ODD_TEXTS, prose
from wordtally.llm.mixing import _in_slices, document_mix, mix_sources, source_targets


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 900)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # 4500 words by weights 5, 2, 1, 5; "a" stops at 200 and null at 1800, which leaves 2500 for
    # weights 2 and 1: "b" gets 1666.7 and "c" 833.3.
    assert got == pytest.approx({"a": 200, None: 1800, "b": 5000 / 3, "c": 2500 / 3})


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(1, 60)), rng.choice(["web", "web", "web", "books", None, "é"]), 1)
            for i in range(3000)]
    rows += [(5000 + i, text, "odd", 1) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mix = document_mix(docs).collect()
    assert len(mix) == len(rows) and max(r.copies for r in mix) <= 2
    assert {r.doc_id: r["size"] for r in mix} == {i: len((text or "").split()) for i, text, *_ in rows}
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert own[0].source_size == sum(r["size"] for r in own)
    assert sorted(mix, key=repr) == sorted(document_mix(docs.repartition(7)).collect(), key=repr)


def test_slices_take_the_same_documents_as_one_order(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"),
                                    (F.col("id") % 9).alias("size"), F.lit(0.7).alias("quality"))
    targets = spark.createDataFrame([("s", 7996, 3000.0)], "source string, source_size long, target double")
    whole, sliced = (sorted(map(tuple, mix_sources(docs, targets, slices=n).collect())) for n in (1, 40))
    assert whole == sliced


def test_mix_equals_one_walk_through_each_source(spark):
    rng = random.Random(12)
    rows = [(i, rng.choice(["a", "a", "b", None]), rng.randrange(30), rng.choice([0.1, 0.5, 1.0])) for i in range(600)]
    rows += [(7000, "a", 5, 0.5)] * 40  # one row many times
    schema = "doc_id long, source string, size long, quality double"
    docs = spark.createDataFrame(rows, schema)
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes)
    draws = {r.doc_id: r.u for r in docs.select("doc_id", (
        (F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 11) + 0.5) / 2.0**53).alias("u")).distinct().collect()}
    expected = []
    for source, size, target in targets.collect():
        epochs, taken = int(target // size), 0
        own = sorted((-math.log(draws[r[0]]) / r[3], *r) for r in rows if r[1] == source)
        for _, doc, _, words, _ in own:
            rest = target - epochs * size
            expected.append((doc, source, epochs + (rest > 0 and taken + words / 2 <= rest)))
            taken += words
    got = mix_sources(docs, targets, slices=9).select("doc_id", "source", "copies").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((d, s, int(c)) for d, s, c in expected), key=repr)


@pytest.mark.parametrize("quality", [0.1, 1.0])
def test_no_slice_is_far_above_the_others(spark, quality):
    keyed = spark.range(0, 40_000, 1, 8).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(1).alias("size"),
        (-F.log((F.col("id") + 0.5) / 40_000) / quality).alias("_key"))
    repeated = keyed.where("doc_id = 5").crossJoin(spark.range(20_000)).drop("id")  # a third of all rows are one row
    sizes = [r["count"] for r in _in_slices(keyed.union(repeated), 20).groupBy("_slice").count().collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 3 * 60_000 / 20


def test_good_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(1).alias("size"),
                                    F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.2).alias("quality"))
    targets = spark.createDataFrame([("s", 4000, 1000.0)], "source string, source_size long, target double")
    taken = {r.good: r.n for r in mix_sources(docs, targets).groupBy((F.col("doc_id") % 2 == 0).alias("good"))
             .agg(F.sum("copies").alias("n")).collect()}
    assert taken[True] > 3 * taken[False]


def test_tables_without_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert all(r["size"] == 0 for r in document_mix(docs).collect())
    assert document_mix(docs.where("false")).collect() == []
