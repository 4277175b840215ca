"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from invented import ODD_TEXTS, ascii_words, prose
from wordtally.llm import near_duplicates
from wordtally.llm.near_duplicates import drop_duplicates, duplicate_classes

SCHEMA = "doc_id long, text string, _h string, class_id int"  # with names the operator uses itself


def shingle_set(text: str | None) -> set:
    words = ascii_words(text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows: list[tuple]) -> dict:
    """Smallest id that links between equal texts or sets of similarity 0.8 reach."""
    root = {i: i for i, *_ in rows}
    sets = {i: shingle_set(text) for i, text, *_ in rows}
    texts = {i: text or "" for i, text, *_ in rows}
    linked = [(a, b) for a, b in combinations(sorted(root), 2) if texts[a] == texts[b]
              or sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def corpus() -> list[tuple]:
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for group in range(25):
        original = prose(rng, rng.choice([6, 40, 200, 600]))
        texts += [original] + [edited(rng, original, k) for k in range(group % 6)] + [original.upper()]
    passage = prose(rng, 150)  # shared by texts that are alike only in part
    texts += [f"{passage} {prose(rng, 60)}" for _ in range(30)]
    rng.shuffle(texts)
    return [(i, text, "kept", 7) for i, text in enumerate(texts + texts[:20])]


def test_classes_equal_those_of_all_pairs(spark):
    rows = corpus()
    got = duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_chain_joins_texts_that_the_densest_one_does_not_match(spark):
    rng = random.Random(3)
    words = prose(rng, 400).split()
    texts = []
    for _ in range(6):  # each is near its neighbours only
        texts.append(" ".join(words))
        start = len(texts) * 60 - 60
        words[start:start + 30] = prose(rng, 30, 10**6).split()
    rows = [(i, text, "", 0) for i, text in enumerate(texts)]
    assert set(brute_force(rows).values()) == {0}
    got = duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.class_id for r in got} == {0}


def test_rare_links_in_a_large_group_of_less_similar_texts(spark):
    rng = random.Random(0)
    original = prose(rng, 300)
    rows = [(i, edited(rng, original, 5), "", 0) for i in range(150)]  # most pairs are just below the limit
    got = duplicate_classes(spark.createDataFrame(rows, SCHEMA), exact=True).collect()
    assert {r.doc_id: r.class_id for r in got} == brute_force(rows)


def test_large_groups_of_edited_copies_in_a_fixed_number_of_turns(spark):
    rng = random.Random(12)
    rows = []
    for _ in range(4):
        original = prose(rng, 300)
        rows += [(len(rows) + i, edited(rng, original, i % 12), "", 0) for i in range(200)]
    want = brute_force(rows)
    got = {r.doc_id: r.class_id for r in duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    found = sum(got[i] == root for i, root in want.items() if i != root)
    assert found >= 0.98 * sum(i != root for i, root in want.items())
    assert all(want[i] == want[root] for i, root in got.items())  # no text joins a class it isn't linked to


def test_one_document_of_each_class_stays(spark):
    rows = corpus()
    kept = drop_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "_h", "class_id"]
    found = kept.collect()
    assert sorted(r.doc_id for r in found) == sorted(set(brute_force(rows).values()))
    assert {(r["_h"], r.class_id) for r in found} == {("kept", 7)}


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "same text here", "", 0), (4, "same text here", "", 0), (4, "same text here", "", 0),
            (None, "another text", "", 0), (None, None, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id, r.class_id) for r in duplicate_classes(docs).collect()), key=repr)
    assert got == [(4, 4), (4, 4), (None, 4), (None, None), (None, None)]
    assert sorted(str(r.text) for r in drop_duplicates(docs).collect()) == ["None", "another text", "same text here"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert duplicate_classes(docs).collect() == [] and drop_duplicates(docs).collect() == []


def less_similar_texts() -> list[tuple]:
    rng = random.Random(0)
    original = prose(rng, 300)
    return [(i, edited(rng, original, 5), "", 0) for i in range(150)]  # most pairs are just below the limit


def test_no_link_is_missed_without_options(spark):
    rows = less_similar_texts()
    got = duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in got} == brute_force(rows)


def test_one_document_of_each_class_stays_where_links_are_rare(spark):
    rows = less_similar_texts()
    kept = drop_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(brute_force(rows).values()))


def test_no_link_is_missed_between_the_parts_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 1 << 14)  # about 50 texts
    rows = less_similar_texts()
    got = duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in got} == brute_force(rows)


def test_documents_left_apart_are_not_listed_as_pairs(spark):
    groups = spark.range(1, 2000).selectExpr("0L AS a", "id AS b")
    roots = spark.createDataFrame([], "node long, root long")
    cells = near_duplicates._cells(groups, roots, groups.selectExpr("b", "300L AS _size"))
    assert cells.count() < 3 * 2000
