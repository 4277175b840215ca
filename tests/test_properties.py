"""Laws of counting and merging, checked on generated and real inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from wordtally.operators.counting import COUNT_COLUMNS, count_words, merge_counts
from wordtally.operators.tokens import WordRule, words
from wordtally.plans.batch import counts_of_lines, tokenize_lines

VOCAB = ["king", "lord", "Love", "queen", "the", "and", "1599", "act2", "ΣΟΦΟΣ", "İstar", "a", "ab"]


def _table(df):
    return sorted(tuple(r) for r in df.select(*COUNT_COLUMNS).collect())


def test_totals_equal_sum_of_sections(spark, data_dir):
    counts = counts_of_lines(spark, str(data_dir / "odd"))
    files = counts.where("not is_total").groupBy("word").sum("cnt").collect()
    totals = counts.where("is_total").select("word", "cnt").collect()
    assert sorted(tuple(r) for r in files) == sorted(tuple(r) for r in totals)
    kept = tokenize_lines(spark, str(data_dir / "odd")).count()
    assert sum(r["cnt"] for r in totals) == kept


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2", "all"]),
                          st.lists(st.sampled_from(VOCAB), max_size=12).map(" ".join)),
                min_size=1, max_size=20),
       st.integers(min_value=1, max_value=5))
def test_merging_parts_equals_counting_whole(spark, docs, parts):
    df = spark.createDataFrame(docs, "source string, text string")
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    rule = WordRule(stop_words=stop)
    whole = count_words(words(df, rule, keep=["source"]))
    pieces = [count_words(words(df.where(f"pmod(hash(text, source), {parts}) = {i}"), rule,
                                keep=["source"])) for i in range(parts)]
    assert _table(merge_counts(*pieces)) == _table(whole)


def test_partitioning_changes_nothing(spark, data_dir):
    root = str(data_dir / "sf0.001")
    base = _table(counts_of_lines(spark, root))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _table(counts_of_lines(spark, root)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
