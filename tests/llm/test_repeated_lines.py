"""Repeated passages go, everything else stays byte for byte."""

from __future__ import annotations

import random

from invented import ODD_TEXTS, prose
from wordtally.llm.repeated_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, _key int, _places string"  # with names the operator uses itself


def cut(spark, texts: list) -> dict:
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], SCHEMA)
    found = drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "_key", "_places", "removed_lines"]
    rows = found.collect()
    assert len(rows) == len(texts) and {(r["_key"], r["_places"]) for r in rows} == {(1, "x")}
    return {r.doc_id: (r.text, r.removed_lines) for r in rows}


def lines(rng: random.Random, number: int, words: int = 12) -> str:
    return "\n".join(prose(rng, words, 10**6) for _ in range(number))


def test_passage_stays_in_the_first_document_only(spark):
    rng = random.Random(1)
    passage, single, short = lines(rng, 6), lines(rng, 1, 60), lines(rng, 3)
    own = [lines(rng, 4) for _ in range(8)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n\n{passage}\n{own[3]}", f"{passage}\n{own[4]}",
             f"{own[5]}\n{single}", f"{single}\n{own[6]}\n{short}", f"{own[7]}\n{short}"]
    got = cut(spark, texts)
    assert got[0] == (texts[0], 0) and got[3] == (texts[3], 0)
    assert got[1] == (f"{own[2]}\n\n{own[3]}", 6) and got[2] == (own[4], 6)
    assert got[4] == (f"{own[6]}\n{short}", 1)
    assert got[5] == (texts[5], 0)  # 36 words are too few


def test_repeats_within_a_document_and_copies(spark):
    rng = random.Random(2)
    passage, other = lines(rng, 8), lines(rng, 2)
    got = cut(spark, [f"{passage}\n{other}\n{passage}", passage, passage])
    assert got == {0: (f"{passage}\n{other}", 8), 1: ("", 8), 2: ("", 8)}


def test_lines_that_other_documents_hold_in_pairs_only_stay(spark):
    rng = random.Random(4)
    parts = lines(rng, 8).split("\n")
    pairs = [f"{a}\n{b}" for a, b in zip(parts, parts[1:])]
    texts = [*pairs, "\n".join(parts)]  # the whole passage occurs nowhere else
    assert cut(spark, texts) == {i: (text, 0) for i, text in enumerate(texts)}


def test_passage_goes_whole_though_others_hold_parts_of_it(spark):
    rng = random.Random(5)
    parts = [lines(rng, 1, words) for words in (30, 30, 1, 12, 12, 40, 2)]
    part, passage = "\n".join(parts[1:5]), "\n".join(parts)
    got = cut(spark, [part, passage, f"{lines(rng, 1)}\n{passage}"])
    assert got[0] == (part, 0) and got[1][1] == 4 and got[2][1] == 7


def test_first_occurrence_stays_where_a_text_repeats_one_line(spark):
    line = lines(random.Random(6), 1, 20)
    assert cut(spark, ["\n".join([line] * 9)]) == {0: ("\n".join([line] * 3), 6)}


def test_odd_texts_stay_as_they_are(spark):
    texts = [*ODD_TEXTS, *ODD_TEXTS[:-1], "crlf line\r\n\r\nend\n", "\n\n\n"]
    assert cut(spark, texts) == {i: (text, 0) for i, text in enumerate(texts)}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
