"""Similar texts, word associations and trends against plain versions and reference SQL."""

from __future__ import annotations

import random
from datetime import date
from math import sqrt

import numpy as np
import pytest

from tests.conftest import duck
from wordtally.functions import vectors
from wordtally.operators.similarity import _nearest, similar_sources
from wordtally.plans import batch, reference_sql
from wordtally.streaming.trends import  rising_words, trending_words

JOBS = {"similar_files": batch.similar_files, "word_associations": batch.word_associations,
        "trending_words": trending_words}


def by_rank(rows, number: int) -> dict:
    """Rows by section and rank; column ``number`` is compared with a tolerance."""
    return {(r[0], r[-1]): tuple(pytest.approx(v, rel=1e-9) if i == number else v for i, v in enumerate(r))
            for r in map(tuple, rows)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    found = JOBS[name](spark, root)
    number = [i for i, (_, kind) in enumerate(found.dtypes) if kind == "double"][0]
    want = duck(root).execute(getattr(reference_sql, name.upper() + "_SQL")).fetchall()
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and rows
    assert {(r[0], r[-1]): r for r in rows} == by_rank(want, number)


@pytest.mark.parametrize("block", [1, 3, 128])
def test_similar_sources_equal_all_cosines(spark, block):
    rng = random.Random(3)
    texts = {f"t{i:02}": {w: float(rng.randrange(1, 9)) for w in rng.sample("abcdefghijkl", rng.randrange(1, 5))}
             for i in range(25)}
    texts["copy"], texts["alone"] = texts["t03"], {"z": 2.0}
    rows = [(s, w, x) for s, own in texts.items() for w, x in own.items()] + [("t00", "everywhere", 0.0)]
    want = {}
    for a, own in texts.items():
        alike = {b: sum(x * other.get(w, 0) for w, x in own.items())
                 / sqrt(sum(x * x for x in own.values()) * sum(x * x for x in other.values()))
                 for b, other in texts.items() if b != a and own.keys() & other.keys()}
        nearest = sorted(alike, key=lambda b: (-round(alike[b], 6), b))[:4]
        want |= {(a, n + 1): (b, pytest.approx(alike[b])) for n, b in enumerate(nearest)}
    got = similar_sources(spark.createDataFrame(rows, "source string, word string, score double"), 4, block).collect()
    assert {(r.source, r.rnk): (r.similar_source, r.similarity) for r in got} == want
    assert all(r.similarity <= 1 for r in got)


@pytest.mark.parametrize("dense", [0, 32, 10**6])
def test_products_of_sparse_vectors(monkeypatch, dense):
    monkeypatch.setattr(vectors, "DENSE", dense)  # all value by value, mixed, all as matrices
    monkeypatch.setattr(vectors, "EXPANDED", 50)
    rng = np.random.default_rng(2)
    a, b = (rng.random((n, 60)) * (rng.random((n, 60)) < rng.random(60) ** 4) for n in (30, 40))
    left, right = (vectors.Vectors(*np.nonzero(m), m[np.nonzero(m)], len(m)) for m in (a, b))
    assert np.allclose(left.products(right), a @ b.T)


def test_only_the_nearest_texts_leave_a_comparison():
    total = np.array([[0.5, 0.0, 0.5000001, 0.9, 0.5], [0.0, 0.0, 0.2, 0.0, 0.0]])
    found = _nearest(total, 10, 20, 2).to_pydict()
    assert set(zip(found["_no"], found["_other"])) == {(10, 23), (10, 20), (11, 22)}


def test_no_scores_give_no_similar_sources(spark):
    assert similar_sources(spark.createDataFrame([], "source string, word string, score double")).collect() == []


def test_rising_words_by_hand(spark):
    days = [date(2024, 1, n) for n in (1, 2, 5)]
    rows = [(days[0], "old", 3), (days[0], "same", 1), (days[1], "new", 1), (days[1], "same", 1), (days[2], "old", 2)]
    got = rising_words(spark.createDataFrame(rows, "day date, word string, cnt long")).collect()
    assert {(r.day.day, r.word, r.cnt, r.rise, r.rnk) for r in got} == {
        (2, "new", 1, 0.5, 1), (2, "same", 1, 0.25, 2), (5, "old", 2, 0.5, 1)}
