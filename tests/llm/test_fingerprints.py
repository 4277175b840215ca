"""Fingerprints agree for equal texts and tell how alike others are."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from invented import ODD_TEXTS, prose
from wordtally.llm.fingerprints import fingerprint, fit_lexicon, likeness


def test_likeness_falls_with_the_share_of_new_words(spark):
    rng = random.Random(10)
    rows = []
    for i in range(200):
        words = prose(rng, 300, 20_000).split()
        changed = {k: " ".join(words[:len(words) - k] + prose(rng, k, 20_000).split()) for k in (0, 6, 150, 300)}
        rows.append((i, *(changed[k] for k in (0, 0, 6, 150, 300))))
    table = spark.createDataFrame(rows, "doc_id long, text string, same string, few string, half string, other string")
    lexicon = fit_lexicon(table)
    prints = table.select(*[fingerprint(c, lexicon).alias(c) for c in table.columns[1:]])
    prints = spark.createDataFrame(prints.collect(), prints.schema)
    near = prints.select(*[likeness("text", c).alias(c) for c in prints.columns[1:]])
    mean = near.agg(*[F.avg(c).alias(c) for c in near.columns], F.min("same").alias("least")).first()
    assert mean.least == 1 and mean.same > mean.few > mean.half > mean.other
    assert mean.few > 0.6 and mean.other < 0.1


def test_word_order_and_repeats_do_not_count(spark):
    docs = spark.createDataFrame([("b a c",), ("C, a b b a",), ("d e f",)], "text string")
    lexicon = fit_lexicon(docs, band=(0.0, 1.0))
    one, two, three = (r[0] for r in docs.select(fingerprint("text", lexicon)).collect())
    assert one == two != three


def test_texts_without_a_term_in_the_band_differ(spark):
    texts = ["alpha beta gamma", "delta epsilon", "Beta, alpha gamma", "zeta", "eta", "theta", "iota", ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    lexicon = fit_lexicon(docs, band=(0.9, 1.0))  # no term is that frequent
    assert not lexicon.value.any()
    prints = [r[0] for r in docs.select(fingerprint("text", lexicon)).collect()]
    assert prints[0] == prints[2] and len(set(prints)) == len(texts) - 1
    pairs = [(a, b) for i, a in enumerate(prints) for b in prints[:i]]
    near = spark.createDataFrame(pairs, "a string, b string").select("a", "b", likeness("a", "b").alias("near"))
    assert all((r.near == 1) == (r.a == r.b) for r in near.collect())


def test_odd_texts_have_fingerprints(spark):
    docs = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    prints = [r[0] for r in docs.select(fingerprint("text", fit_lexicon(docs))).collect()]
    assert prints[0] == prints[1] == prints[2] and len({len(p) for p in prints}) == 1
    none = docs.where("false")
    assert none.select(fingerprint("text", fit_lexicon(none))).collect() == []
