"""Ranking, top-k and the text report on hand-worked inputs."""

from __future__ import annotations

import glob

import pytest

from wordtally.operators.counting import count_words
from wordtally.operators.ranking import check_k, rank_all, top_k
from wordtally.operators.tokens import WordRule, words

CORPUS = {
    "a.txt": "The King, the KING; the king!\nLord and lady: 1599 42 1st\nO my lord--'tis love's end.\n",
    "b.txt": "Love the queen.\r\n\r\nqueen? Queen! king 3.14 act2",
    "c.txt": "the and 123 of\n",
}
PUNCTUATION = ",;!:-'.?"

EXPECTED_REPORT = """a.txt
1:king,3
2:lord,2
3:1st,1
---------------
b.txt
1:queen,3
2:act2,1
3:king,1
---------------
all
1:king,4
2:queen,3
3:lord,2
"""


def _small_counts(spark):
    docs = spark.createDataFrame(list(CORPUS.items()), "source string, text string")
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    return count_words(words(docs, WordRule(tuple(PUNCTUATION), stop), keep=["source"]))


def test_full_sections_without_padding(spark):
    ranked = top_k(_small_counts(spark), 100)
    sizes = {r["source"]: r["n"] for r in ranked.groupBy("source").count()
             .withColumnRenamed("count", "n").collect()}
    assert sizes == {"a.txt": 7, "b.txt": 4, "all": 9}


def test_total_is_taken_before_the_cut(spark):
    counts = spark.createDataFrame(
        [(False, "p", "aaa", 3), (False, "p", "zzz", 2), (False, "q", "bbb", 3),
         (False, "q", "zzz", 2), (True, "all", "zzz", 4), (True, "all", "aaa", 3),
         (True, "all", "bbb", 3)], "is_total boolean, source string, word string, cnt long")
    got = {(r["source"], r["word"], r["cnt"]) for r in top_k(counts, 1).collect()}
    assert got == {("p", "aaa", 3), ("q", "bbb", 3), ("all", "zzz", 4)}


@pytest.mark.parametrize("bad", [0, -1, "ten", 2.5, True])
def test_bad_k_is_rejected(bad):
    with pytest.raises(ValueError):
        check_k(bad)


def test_salted_top_k_matches_plain_ranking(spark):
    counts = _small_counts(spark)
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    try:
        salted = {tuple(r) for r in top_k(counts, 3, salts=4).collect()}
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    plain = {tuple(r) for r in top_k(counts, 3).collect()}
    assert salted == plain


def test_rank_all_prefix_is_top_k(spark, data_dir):
    from wordtally.plans.batch import counts_of_lines

    counts = counts_of_lines(spark, str(data_dir / "sf0.001"))
    full = rank_all(counts).select("is_total", "source", "word", "cnt", "rnk")
    for k in (1, 5, 100):
        cut = {tuple(r) for r in full.where(f"rnk <= {k}").collect()}
        assert cut == {tuple(r) for r in top_k(counts, k).select(*full.columns).collect()}
    top5 = {tuple(r) for r in top_k(counts, 5).collect()}
    top6 = {tuple(r) for r in top_k(counts, 6).collect()}
    assert top5 <= top6


def test_program_over_text_files(spark, scratch):
    import os

    from wordtally.plans.program import frequency_report_of_files

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    for name, text in CORPUS.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    with open(os.path.join(scratch, "stop"), "w") as fh:
        fh.write("the\nand\n")
    with open(os.path.join(scratch, "punc"), "w") as fh:
        fh.write(",\n ;! \n\n:\n-\n'\n.\n?\n")
    out = os.path.join(scratch, "out")
    frequency_report_of_files(spark, folder, out, os.path.join(scratch, "stop"),
                              os.path.join(scratch, "punc"), 3,
                              counts_out=os.path.join(scratch, "counts"))
    files = glob.glob(f"{out}/part-*")
    with open(files[0], "rb") as fh:
        data = fh.read()
    assert data == "".join(line + "\t\n" for line in EXPECTED_REPORT.splitlines()).encode()
    with pytest.raises(ValueError):
        frequency_report_of_files(spark, folder, out + "2", os.path.join(scratch, "stop"),
                                  os.path.join(scratch, "punc"), 0)
