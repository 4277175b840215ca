"""Batched and streaming jobs: stopped, restarted, and equal to the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import rows_of
from wordtally.operators.counting import COUNT_COLUMNS
from wordtally.operators.ranking import top_k, top_k_of_parts
from wordtally.operators.tokens import WordRule
from wordtally.plans.batch import counts_of_lines
from wordtally.plans.catalog import TableFolder
from wordtally.plans.resumable import VERSION_KEY, count_in_batches, resumable_count_job, version_counts
from wordtally.sources.text import chunked
from wordtally.streaming.counts import CountKeeper


def _table(df):
    return sorted(tuple(r) for r in df.select(*COUNT_COLUMNS).collect())


def _stage_lines(spark, root, folder, parts=6):
    # Split the table into files in ingestion order (one write, one file per
    # range), so a stream sees several batches.
    lines = spark.read.parquet(f"{root}/text_lines.parquet")
    lines.repartitionByRange(parts, "ingested_at").write.parquet(folder)
    return sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))


def test_resumable_job_resumes_after_stop(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    tables = TableFolder(spark, root)
    rule = tables.rule()
    state = f"{scratch}/state"
    first = count_in_batches(tables.text_lines(), rule, state, 7 * 86400, max_batches=3)
    assert first is not None
    final = count_in_batches(tables.text_lines(), rule, state, 7 * 86400)
    again = count_in_batches(tables.text_lines(), rule, state, 7 * 86400)
    expected = _table(counts_of_lines(spark, root))
    assert _table(final) == expected
    assert _table(again) == expected


def test_micro_batch_that_runs_again_counts_once(spark, scratch):
    keeper = CountKeeper(spark, WordRule(delimiters=(" ",), stop_words=None), scratch, k=2)
    assert keeper.counts(spark).collect() == keeper.top(spark).collect() == []
    first, second = _made_up_lines(spark, range(1, 4)), _made_up_lines(spark, [40])
    for number, batch in enumerate([first, second, second]):
        keeper(batch, min(number, 1))  # the last one repeats the second
    counts = _words_of(keeper.counts(spark))
    # File 1 was rewritten on day 40, so its first words are gone.
    assert counts == {"common": 6, "word2": 1, "word3": 1, "word40": 1, "rewritten": 1}
    top = keeper.top(spark)
    assert sorted((r.word, r.rnk) for r in top.where("is_total").collect()) == [("common", 1), ("rewritten", 2)]


def test_stopped_attempt_at_a_micro_batch_does_not_count(spark, scratch):
    keeper = CountKeeper(spark, WordRule(delimiters=(" ",), stop_words=None), scratch, k=2)
    keeper(_made_up_lines(spark, range(1, 4)), 0)
    expected = _table(keeper.counts(spark))
    # Made up for the test: an attempt that was stopped after some of its rows, and one that ran to its end.
    stored = spark.read.parquet(keeper.parts)
    some = stored.where("file_path = '/c/f1.txt'").withColumn("attempt", F.lit("zzz")).localCheckpoint()
    some.write.mode("append").parquet(keeper.parts)
    assert _table(keeper.counts(spark)) == expected
    keeper(_made_up_lines(spark, range(1, 4)), 0)
    assert _table(keeper.counts(spark)) == expected


def test_stored_counts_are_not_shuffled_by_file(spark, scratch, capsys):
    keeper = CountKeeper(spark, WordRule(delimiters=(" ",), stop_words=None), scratch)
    keeper(_made_up_lines(spark, range(1, 400)), 0)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4k")  # less than the names of all files, more than those of the rewritten ones
    try:
        keeper.counts(spark).explain()
    finally:
        spark.conf.set(setting, before)
    plan = capsys.readouterr().out
    assert "hashpartitioning(word" in plan or "hashpartitioning(source" in plan
    assert "hashpartitioning(file_path" not in plan and "SortMergeJoin" not in plan


def test_lines_that_lie_together_are_counted_without_a_shuffle(spark, capsys):
    lines = chunked(_made_up_lines(spark, range(1, 4)), 2).repartition(*VERSION_KEY, "_chunk")
    counted = version_counts(lines, WordRule(delimiters=(" ",), stop_words=None), within=("_chunk",))
    counted.where("word IS NOT NULL").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sum(r["cnt"] for r in counted.collect()) == 9


def test_top_words_of_partial_counts(spark):
    # Source c has too many rows for one task when `large` is 20; counts are tied and spread over several rows.
    rows = [(s, f"w{i % n}", 1 + i % 3) for s, n in (("a", 3), ("b", 5), ("c", 40)) for i in range(n * 2)]
    parts = spark.createDataFrame(rows, "source string, word string, cnt long").repartition(4)
    summed = parts.groupingSets([["source", "word"], ["word"]], "source", "word").agg(
        F.sum("cnt").alias("cnt"), (F.grouping("source") == 1).alias("is_total"))
    counts = summed.select("is_total", F.when(F.col("is_total"), "all").otherwise(F.col("source")).alias("source"),
                           "word", "cnt")
    for k in (1, 4, 100):
        expected = rows_of(top_k(counts, k).select(*COUNT_COLUMNS, "rnk").collect())
        for large in (20, 1000):
            assert rows_of(top_k_of_parts(parts, k, large).select(*COUNT_COLUMNS, "rnk").collect()) == expected


def _made_up_lines(spark, days):
    """Lines made up for the test: one new file on each day, and a rewrite of the first file on day 40."""
    rows = [(f"/c/f{d}.txt", d, 1, f"common word{d} common", d) for d in days]
    rows += [("/c/f1.txt", 40, 1, "rewritten", 40)] if 40 in days else []
    day = "timestamp_seconds({} * 86400)".format
    return spark.createDataFrame(rows, "file_path string, m long, line_no long, text string, i long").selectExpr(
        "file_path", f"{day('m')} AS file_modified_at", "line_no", "text", f"{day('i')} AS ingested_at")


def _words_of(df):
    return {r["word"]: r["cnt"] for r in df.where("is_total").collect()}


def test_resumable_job_with_other_slices_and_new_lines(spark, scratch):
    rule = WordRule(delimiters=(" ",), stop_words=None)
    state = f"{scratch}/state"
    first = count_in_batches(_made_up_lines(spark, range(1, 36)), rule, state, 30 * 86400, max_batches=1)
    assert _words_of(first)["common"] == 2 * 29  # days 1 to 29
    second = count_in_batches(_made_up_lines(spark, range(1, 36)), rule, state, 20 * 86400)
    assert _words_of(second)["common"] == 2 * 35
    # Days 36 to 45 lie in a slice that was begun before.
    third = count_in_batches(_made_up_lines(spark, range(1, 46)), rule, state, 20 * 86400)
    counts = _words_of(third)
    assert counts["common"] == 2 * 44 and counts["rewritten"] == 1 and "word1" not in counts


def test_resumable_job_runs_again_on_its_state(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    runs = [_table(resumable_count_job(spark, root, f"{scratch}/state")) for _ in range(2)]
    assert runs[0] == runs[1] == _table(counts_of_lines(spark, root))
