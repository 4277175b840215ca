"""Find licence notices in documents with a positional index of rare words.

All steps are Spark expressions.  Each document keeps the places of the words
that licence notices are made of; function words count only beside one of the
others, where they may belong to a key phrase.  A notice is looked up
where the document holds the highest-IDF word of the notice's mandatory key
phrase: each place of one of its words, less the word's place in the notice, is
a start where the notice may stand.  Words that agree on a start are gathered,
and a notice counts where every word of its key phrase stands in its place.
"""

from __future__ import annotations

from itertools import chain
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.support import carried, stored, word_array

#: Phrases that name a licence by themselves.
NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence notices: label, text, mandatory key phrase (part of the text).
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
     "general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]

#: Words too frequent in any text to be worth a posting of their own.
FUNCTION_WORDS = frozenset("a an and any are be by can for in is it of on or the this to with you".split())


def _key_start(notice: str, phrase: str) -> int:
    words, key = notice.split(), phrase.split()
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def _indexed(notice: str, phrase: str) -> list[tuple[int, str]]:
    """Words of a notice that have postings, with their places: all of the key phrase, and no other function words."""
    start = _key_start(notice, phrase)
    return [(i, w) for i, w in enumerate(notice.split())
            if w not in FUNCTION_WORDS or start <= i < start + len(phrase.split())]


def _key_mask(notice: str, phrase: str) -> int:
    """Bits of the notice's indexed words that belong to its key phrase."""
    start = _key_start(notice, phrase)
    return sum(1 << bit for bit, (i, _) in enumerate(_indexed(notice, phrase))
               if start <= i < start + len(phrase.split()))


VOCABULARY = sorted({w for _, notice, _ in NOTICES for w in notice.split() if w not in FUNCTION_WORDS}
                    | {w for phrase in NAMED for w in phrase.split()})
KEY_FUNCTION_WORDS = sorted({w for *_, phrase in NOTICES for w in phrase.split()} & FUNCTION_WORDS)


def licence_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words`` and ``found``: word and place of each licence word."""
    listed = docs.withColumn("_w", word_array(text_col))
    placed = F.transform("_w", lambda w, i: F.struct(w.alias("word"), i.cast("long").alias("place")))

    def counts(x: Column) -> Column:
        beside = [F.coalesce(F.get("_w", (x["place"] + step).cast("int")).isin(VOCABULARY), F.lit(False))
                  for step in (-1, 1)]
        return x["word"].isin(VOCABULARY) | (x["word"].isin(KEY_FUNCTION_WORDS) & (beside[0] | beside[1]))

    return listed.select(*[c for c in docs.columns if c != text_col], F.size("_w").cast("long").alias("n_words"),
                         F.filter(placed, counts).alias("found"))


def _named(phrase: str, label: str) -> Column:
    """(label, place) wherever the words of ``phrase``, all in the vocabulary, stand consecutively.

    Every one of its words has a posting, so they are neighbours in ``found``.
    """
    words = phrase.split()

    def begins(x: Column, i: Column) -> Column:
        test = x["word"] == words[0]
        for k, word in enumerate(words[1:], 1):
            later = F.get(F.col("found"), i + k)
            test &= (later["word"] == word) & (later["place"] == x["place"] + k)
        return F.coalesce(test, F.lit(False))

    return F.transform(F.filter("found", begins),
                       lambda x: F.struct(F.lit(label).alias("label"), x["place"].alias("place")))


def notices(words: DataFrame, row: str = "_number") -> DataFrame:
    """(row, labels, coverage) for rows of ``licence_words`` that hold a notice.

    ``coverage`` is the IDF-weighted share of the best notice's words that stand in place.
    """
    total, = words.agg(F.count(F.lit(1))).first()
    counted = (words.select(F.explode(F.array_distinct(F.transform("found", lambda x: x["word"]))).alias("word"))
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect())  # at most the vocabulary
    seen = {r.word: r.n for r in counted}
    rarity = {w: log((total + 1) / (seen.get(w, 0) + 1)) + 1e-3 for w in VOCABULARY}
    rarity |= dict.fromkeys(KEY_FUNCTION_WORDS, 1e-3)
    idf = F.create_map(*chain.from_iterable((F.lit(w), F.lit(v)) for w, v in rarity.items()))
    index: dict[str, list[Column]] = {w: [] for w in [*VOCABULARY, *KEY_FUNCTION_WORDS]}
    for number, (_, notice, phrase) in enumerate(NOTICES):
        for bit, (place, word) in enumerate(_indexed(notice, phrase)):
            index[word].append(F.struct(F.lit(number).alias("notice"), F.lit(place).cast("long").alias("at"),
                                        F.lit(1 << bit).cast("long").alias("bit")))
    postings = F.create_map(*chain.from_iterable((F.lit(w), F.array(*p)) for w, p in index.items() if p))
    facts = F.array(*[F.struct(
        F.lit(label).alias("label"), F.lit(_key_mask(notice, phrase)).cast("long").alias("key"),
        F.lit(sum(rarity[w] for _, w in _indexed(notice, phrase))).alias("weight")) for label, notice, phrase in NOTICES])

    # Without the rarest word of its key phrase a notice can't count, so no other word of it is looked up.
    rarest = [max((w for w in phrase.split() if w not in FUNCTION_WORDS), key=rarity.get) for _, _, phrase in NOTICES]
    own = F.array_distinct(F.transform("found", lambda x: x["word"]))
    begun = F.array_compact(F.array(*[F.when(F.array_contains("_own", w), F.lit(i)) for i, w in enumerate(rarest)]))
    # ``_begun`` comes first: beside explode it would be worked out again for every word.
    aligned = (words.where(F.size("found") > 0).select(row, "found", own.alias("_own"))
               .select(row, "found", begun.alias("_begun")).where(F.size("_begun") > 0)
               .select(row, "_begun", F.explode("found").alias("_x"))
               .select(row, "_begun", "_x.place", idf[F.col("_x.word")].alias("_idf"),
                       F.explode(postings[F.col("_x.word")]).alias("_p"))
               .where(F.array_contains("_begun", F.col("_p.notice")))
               .groupBy(row, "_p.notice", (F.col("place") - F.col("_p.at")).alias("_start"))
               .agg(F.bit_or("_p.bit").alias("_bits"), F.sum("_idf").alias("_sum")))
    fact = F.get(facts, F.col("notice"))
    return (aligned.where(F.col("_bits").bitwiseAND(fact["key"]) == fact["key"])
            .groupBy(row).agg(F.collect_set(fact["label"]).alias("labels"),
                              F.max(F.least(F.col("_sum") / fact["weight"], F.lit(1.0))).alias("coverage")))


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with what they say about licences.

    ``n_words``; ``named``: places of the phrases in ``NAMED`` as (label,
    place); ``labels``: sorted distinct labels of phrases and notices;
    ``score``: how much of the best notice is there, 1 for a named licence, 0
    for none.  Null and empty texts have no words, an empty ``named`` and no
    labels.  Repeated rows are scanned each for itself.
    """
    new = ("n_words", "named", "labels", "score")
    words = stored(licence_words(docs.select(carried(docs, text_col, *new), F.col(text_col).alias("_text")), "_text")
                   .withColumn("_number", F.monotonically_increasing_id()), "licence-words")
    named = F.concat(*[_named(phrase, label) for phrase, label in NAMED.items()])
    found = words.join(notices(words), "_number", "left").withColumn("named", named)
    names = F.transform("named", lambda x: x["label"])
    return found.select(
        "_row.*", "n_words", "named",
        F.array_sort(F.array_union(names, F.coalesce("labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce("coverage", F.lit(0.0))).alias("score"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its licence phrases and labels."""
    found = scan_licences(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    places = F.transform("named", lambda x: x["place"])
    names = F.array_sort(F.array_distinct(F.transform("named", lambda x: x["label"])))
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(names, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
