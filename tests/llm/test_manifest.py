"""Roots and proofs equal those of a plain recursive tree."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from invented import ODD_TEXTS, prose
from wordtally.llm import manifest
from wordtally.llm.manifest import merkle_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, i long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of ``nodes`` and for each the digests beside its path."""
    beside: list[list[str]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(below):
            for j in leaves:
                beside[j] += [nodes[k] for k in range(i // 8 * 8, min(i // 8 * 8 + 8, len(nodes))) if k != i]
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        below = [sum(below[i:i + 8], []) for i in range(0, len(below), 8)]
    return nodes[0], beside


def check(spark, rows: list[tuple]) -> None:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row[:5])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([d for *_, d in sorted(groups[g])]) for g in names}
    root, beside = tree([built[g][0] for g in names])
    want = sorted((i if known else None, d, built[g][0], root, "".join(inner + beside[n]))
                  for n, g in enumerate(names)
                  for (known, i, d), inner in zip(sorted(groups[g]), built[g][1]) if known)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = merkle_proofs(docs, current={"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(
        F.col("text"))}).collect()
    assert len(got) == len(rows)
    assert sorted((r.id, r.leaf, r.subroot, r.root, r.siblings) for r in got if r.id is not None) == want
    changed = {r[0] for r in rows if r[0] is not None and r[0] % 3 == 0 and r[4] and r[4] != r[4].lower()}
    assert {r.id for r in got if not r.verified} == changed
    assert all((r.folded_root == root) == r.verified for r in got)


def corpus(size: int) -> list[tuple]:
    rng = random.Random(size)
    rows = [(i, rng.choice(["a", None]), rng.choice(["en", "en", "en", "de", None, "", "é", "-"]), i,
             prose(rng, 3).replace("w1", "W1"), "x", 0) for i in range(size)]
    rows += [(10**17 + i, "a", "en", None, text, None, 1) for i, text in enumerate(ODD_TEXTS)]
    return rows + rows[:9] + [(None, None, None, None, None, None, None)]


def test_proofs_equal_those_of_a_plain_tree(spark):
    check(spark, corpus(300))


def test_trees_of_several_levels_of_superblocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "SPAN", 8)
    check(spark, corpus(700) + [(10**6 + i, "s", f"lang{i}", 1, "T", "", 0) for i in range(70)])


def test_one_row_and_none(spark):
    check(spark, [(5, "a", "en", 1, "Text", "", 0)])
    assert merkle_proofs(spark.createDataFrame([], SCHEMA)).collect() == []
