"""Licence phrases against a search of every place, and notices in their usual wordings."""

from __future__ import annotations

import random

from invented import ODD_TEXTS, ascii_words, prose
from wordtally.llm.licences import NAMED, NOTICES, scan_licences

SCHEMA = "doc_id long, text string, score string, _row int"  # with names the operator uses itself


def scanned(spark, texts: list) -> list:
    rows = [(i, text, "x", 3) for i, text in enumerate(texts)]
    found = scan_licences(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "_row", "n_words", "named", "labels", "score"]
    return sorted(found.collect(), key=lambda r: r.doc_id)


def brute_force(text: str | None) -> list:
    words = ascii_words(text)
    return sorted((label, i) for phrase, label in NAMED.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_equal_a_search_of_every_place(spark):
    rng = random.Random(7)
    parts = ["MIT License", "mit", "license", "Apache-License", "general public", "GENERAL PUBLIC LICENSE", "apache", "x"]
    texts = [*ODD_TEXTS, "mit license " * 3000]
    texts += [" ".join(rng.choice(parts) if rng.random() < 0.5 else prose(rng, 2) for _ in range(40)) for _ in range(100)]
    rows = scanned(spark, texts)
    assert [sorted((n.label, n.place) for n in r.named) for r in rows] == [brute_force(t) for t in texts]
    assert [r.n_words for r in rows] == [len(ascii_words(t)) for t in texts]
    assert all((r.score == 1) == bool(r.named) or not r.named for r in rows)


def test_notices_add_labels(spark):
    rng = random.Random(8)
    around = [prose(rng, 30) for _ in range(6)]
    texts = [
        f"{around[0]} Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        f"Licensed under CC BY-SA 4.0. {around[1]}",
        f"{around[2]} Redistribution and use in source and binary forms, with or without modification, are permitted",
        f"{around[3]} redistribution in forms of use",
        around[4]]
    rows = scanned(spark, texts)
    assert [r.labels for r in rows] == [["mit"], ["cc-by-sa"], ["bsd"], [], []]
    assert all(0 < r.score <= 1 for r in rows[:3]) and rows[3].score == rows[4].score == 0


def test_key_phrases_are_checked_word_by_word(spark):
    near = ["see cc at 4 0 today", "redistribution or use of source or binary forms",
            "permission was hereby granted free without charge", "cc 4 by 0", "all rights were reserved"]
    assert [r.labels for r in scanned(spark, near)] == [[]] * len(near)


def test_notices_equal_a_search_for_key_phrases(spark):
    rng = random.Random(11)
    pieces = [w for *_, phrase in NOTICES for w in (phrase, phrase.replace(" and ", " or "), phrase.split(" ", 1)[-1])]
    texts = [" ".join(rng.choice([*pieces, "of", "by", "x y", "is"]) for _ in range(rng.randrange(9))) for _ in range(400)]
    want = [sorted({label for label, _, phrase in NOTICES if f" {phrase} " in f" {text} "}
                   | {label for label, _ in brute_force(text)}) for text in texts]
    assert [r.labels for r in scanned(spark, texts)] == want


def test_text_with_several_notices_gets_all_their_labels(spark):
    everything = ("Licensed under the Apache License. Subject to the terms of the Mozilla Public License. Redistribution "
                  "and use in source and binary forms. Licensed under CC BY-NC 4.0. All rights reserved.")
    others = ["cc nc", "nc", *["All rights reserved"] * 20]  # makes words of the other notices rarer, to several degrees
    rows = scanned(spark, [everything, *others, *["no licence"] * 20])
    assert rows[0].labels == ["all-rights-reserved", "apache", "bsd", "cc-by-nc", "mpl"]


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).collect() == []
