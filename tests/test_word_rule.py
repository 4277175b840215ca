"""The word rule on hand-worked edge cases and against a plain Python version."""

from __future__ import annotations

import re
import unicodedata

import pytest

from wordtally.operators.tokens import WordRule, words
from wordtally.sources.lists import collect_delimiters, delimiter_chars

# (text, delimiters, stop entries, expected words as a multiset)
CASES = [
    ("a an sir lord", "", [], ["sir", "lord"]),
    ("well-met o'er king's", "-'", [], ["well", "met", "king"]),
    ("lord, lord", "", [], ["lord,", "lord"]),
    ("aaa]bbb^ccc\\ddd&&eee-fff", "]^\\&-", [], ["aaa", "bbb", "ccc", "ddd", "eee", "fff"]),
    ("aaa\tbbb\fccc ddd eee", "", [], ["aaa", "bbb\fccc", "ddd eee"]),
    ("THE And but", "", ["the", "the", "And", "but "], ["and", "but"]),
    ("007 3.14 -12 1e5 ١٢٣ ²²²", "", [],
     ["3.14", "-12", "1e5", "²²²"]),
    ("123 ", "", [], ["123 "]),
    ("foo_bar", "", [], ["foo_bar"]),
    ("ÉTÉ Straße", "", [], ["été", "straße"]),
    ("İs", "", [], []),
    ("\U0001F600a", "", [], []),
    (" ... ", ".", [], []),
    (None, "", [], []),
    ("ΟΔΟΣ λόγοΣ", "", [], ["οδος", "λόγος"]),
]


def _words_of(spark, text, delims, stop):
    df = spark.createDataFrame([(text,)], "text string")
    stop_df = spark.createDataFrame([(s,) for s in stop], "word string")
    rule = WordRule(delimiters=tuple(delims), stop_words=stop_df)
    return sorted(r["word"] for r in words(df, rule).collect())


@pytest.mark.parametrize("text,delims,stop,expected", CASES)
def test_edge_cases(spark, text, delims, stop, expected):
    assert _words_of(spark, text, delims, stop) == sorted(expected)


def python_words(text, delims, stop, min_len=3):
    """Plain Python statement of the word rule, used as a brute-force check."""
    if text is None:
        return []
    cut = set(delims) | set(" \t\n\r")
    tokens = [t for t in re.split("[" + re.escape("".join(sorted(cut))) + "]", text) if t]
    kept = []
    for t in tokens:
        if len(t) < min_len:
            continue
        if all(unicodedata.category(c) == "Nd" for c in t):
            continue
        if t.lower() in stop:
            continue
        kept.append(t.lower())
    return kept


def test_matches_python_on_odd_lines(spark, data_dir):
    root = data_dir / "odd"
    lines = spark.read.parquet(str(root / "text_lines.parquet")).select("text")
    delim_rows = spark.read.parquet(str(root / "delimiter_lines.parquet"))
    delims = collect_delimiters(delimiter_chars(delim_rows.where("list_name = 'ascii'")))
    stop = {r["entry"] for r in spark.read.parquet(str(root / "stop_entries.parquet"))
            .where("list_name = 'english'").collect()}
    stop_df = spark.createDataFrame([(s,) for s in stop], "word string")
    got = sorted(r["word"] for r in words(lines, WordRule(tuple(delims), stop_df)).collect())
    texts = [r["text"] for r in lines.collect()]
    expected = sorted(w for t in texts for w in python_words(t, delims, stop))
    assert got == expected


def test_delimiter_lines_are_trimmed_and_literal(spark):
    lines = spark.createDataFrame([("  :;<=>?@  ",), ("]^\\&-",), ("",), ("\t“”\r",)], "line string")
    assert sorted(collect_delimiters(delimiter_chars(lines))) == sorted(":;<=>?@]^\\&-“”")


def test_options_keep_case_digits_and_short_tokens(spark):
    df = spark.createDataFrame([("King king THE the 7 a",)], "text string")
    stop = spark.createDataFrame([("the",)], "word string")
    rule = WordRule(stop_words=stop, min_len=1, drop_numeric=False, lowercase=False)
    assert sorted(r["word"] for r in words(df, rule).collect()) == ["7", "King", "a", "king"]


def test_invalid_min_len_is_rejected():
    with pytest.raises(ValueError):
        WordRule(min_len=-1)
