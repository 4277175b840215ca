"""Counts after edits equal those of encoding the edited text from the start."""

from __future__ import annotations

import base64
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from invented import ODD_TEXTS
from wordtally.llm.token_counts import (
    LEAF, PATTERN, CountTree, TokenCounter, count_tokens, edit_tokens, read_ranks)

ALPHABET = ["a", "the", " ", "  ", "\n", "'", "'s", "1", "23", "é", "!", "?!", "𝒳", "\t", "word", " x"]


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(read_ranks())


@pytest.fixture(scope="module")
def encoded():
    """Number of tokens that the encoder makes of a whole text."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, read_ranks().splitlines())}
    encoding = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_edits_equal_the_encoder_on_the_whole_text(counter, encoded):
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choices(ALPHABET, k=rng.choice([0, 3, 50, 600])))
        tree = CountTree.of_text(text, counter)
        for _ in range(6):
            start = rng.randrange(len(text) + 1)
            removed = min(rng.choice([0, 1, 7, 200]), len(text) - start)
            new = "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 5, 80])))
            text = text[:start] + new + text[start + removed:]
            tree.edit(text, start, removed, len(new))
            assert (tree.total, tree.chars[1]) == (encoded(text), len(text))
            assert sum(c for c, _ in tree.leaves) == len(text) and all(c for c, _ in tree.leaves)


def test_small_edit_encodes_little_even_after_a_large_one(counter, encoded):
    text = "some words of a long text " * 4000
    tree = CountTree.of_text(text, counter)
    for place, new in [(50_000, "new"), (60_000, "many more words " * 25_000), (200_000, "x"), (200_000, "y")]:
        text = text[:place] + new + text[place:]
        assert tree.edit(text, place, 0, len(new)) < len(new) + 1000
    assert tree.total == encoded(text)


def test_words_added_one_by_one_make_no_small_leaves(counter):
    text = "word"
    tree = CountTree.of_text(text, counter)
    for _ in range(1000):
        text = text[:4] + " word" + text[4:]
        tree.edit(text, 4, 0, 5)
    assert tree.total == 1001 and len(tree.leaves) <= 1001 / LEAF + 1


def test_table_of_edits_goes_on_from_stored_leaves(spark, scratch, encoded):
    edits = [(3, 2, "new words"), (None, None, None), (10**6, 5, " end")]
    rows = [(i, text, edits, "x") for i, text in enumerate(ODD_TEXTS)] + [(99, "plain text", None, "x")]
    edit_type = "array<struct<start: int, removed: int, inserted: string>>"
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {edit_type}, `_te.xt` string")
    count_tokens(docs, read_ranks()).write.parquet(f"{scratch}/counted")
    counted = spark.read.parquet(f"{scratch}/counted")
    assert counted.columns == ["doc_id", "edits", "_te.xt", "text", "n_tokens", "leaves"]
    edit_tokens(counted, read_ranks()).write.parquet(f"{scratch}/edited")
    edited = spark.read.parquet(f"{scratch}/edited")
    assert edited.columns == ["doc_id", "_te.xt", "text", "n_tokens", "leaves", "encoded_chars"]
    again = edit_tokens(edited.withColumn("edits", F.expr(f"CAST(array(struct(2, 1, 'é é')) AS {edit_type})")),
                        read_ranks())
    first, second, third = ({r.doc_id: r for r in df.collect()} for df in (counted, edited, again))
    for i, text, applied, _ in rows:
        assert first[i].n_tokens == encoded(text)
        if applied:
            text = (text or "")[:3] + "new words" + (text or "")[5:] + " end"
        assert (second[i].text, second[i].n_tokens) == (text, encoded(text))
        text = text[:2] + "é é" + text[3:]
        assert (third[i].text, third[i].n_tokens) == (text, encoded(text))
        assert third[i].encoded_chars <= 1000 or len(text) > 10_000
    assert edit_tokens(counted.where("false"), read_ranks()).collect() == []
