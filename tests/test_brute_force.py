"""Jobs without reference SQL, checked against plain-Python versions."""

from __future__ import annotations

import string
from collections import Counter

from tests.conftest import duck
from tests.test_word_rule import python_words
from wordtally.plans import batch, reference_sql


def _ranked(section_words: dict[str, list[str]], k: int) -> set[tuple]:
    rows = set()
    total = Counter()
    sections = {}
    for source, ws in section_words.items():
        c = Counter(ws)
        if c:
            sections[(False, source)] = c
        total.update(c)
    if total:
        sections[(True, "all")] = total
    for (is_total, source), c in sections.items():
        ordered = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        for rnk, (word, cnt) in enumerate(ordered[:k], start=1):
            rows.add((is_total, source, word, cnt, rnk))
    return rows


def test_top_words_defaults(spark, data_dir):
    from pyspark.ml.feature import StopWordsRemover

    root = str(data_dir / "odd")
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    lines = duck(root).execute(reference_sql.CURRENT_LINES_SQL).fetchall()
    per_source: dict[str, list[str]] = {}
    for source, _, _, _, text in lines:
        per_source.setdefault(source, []).extend(python_words(text, string.punctuation, stop))
    got = {tuple(r) for r in batch.top_words_defaults(spark, root).collect()}
    assert got == _ranked(per_source, 100)
