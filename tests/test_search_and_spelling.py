"""Search and spelling variants against plain versions on small count tables."""

from __future__ import annotations

import random
from itertools import permutations
from math import log

import pytest

from tests.conftest import duck
from wordtally.operators.spelling import spelling_variants
from wordtally.plans import batch, reference_sql


def one_edit(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` with one character inserted, dropped or replaced, or two neighbours swapped."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    differ = [i for i, (x, y) in enumerate(zip(a, b)) if x != y] if len(a) == len(b) else []
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def test_spelling_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("abé𝒳") for _ in range(rng.randrange(6))): rng.choice([1, 2, 3, 10, 30, 300, 10**12])
              for _ in range(900)}
    best: dict = {}
    for a, b in permutations(counts, 2):
        if counts[b] >= 10 * counts[a] and one_edit(a, b):
            best[a] = min(best.get(a, (0, "")), (-counts[b], b))
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, cnt long")).collect()
    assert {tuple(r) for r in got} == {(a, counts[a], b, -n) for a, (n, b) in best.items()} and len(got) == len(best)
    assert spelling_variants(spark.createDataFrame([], "word string, cnt long")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_names_as_requests_match_reference_sql(spark, data_dir, folder):
    root = str(data_dir / folder)
    got = {(r.request, r.rnk): (r.source, r.score) for r in batch.search_files(spark, root).collect()}
    want = {(q, n): (s, pytest.approx(x)) for q, s, x, n in duck(root).execute(reference_sql.SEARCH_FILES_SQL).fetchall()}
    assert got == want and got
