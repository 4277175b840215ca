"""Rearranged texts are cut where a plain search cuts them and can be restored."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from invented import ODD_TEXTS, prose
from wordtally.llm.infilling import LineSkipList, fill_in_middle, restored_text

SCHEMA = "doc_id long, text string, output string, `a.b` int"  # with a name the operator uses itself


def plain(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return text, len(lines), "plain", None, None
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(lines), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(lines), "psm", len(prefix), len(middle)


def test_every_rank_is_found():
    rng = random.Random(1)
    for size in [0, 1, 2, 5, 40, 3000]:
        lines = ["é𝒳a"[:rng.randrange(4)] * rng.randrange(5) + "\n" for _ in range(size)]
        lanes = LineSkipList("".join(lines).encode())
        assert lanes.lines == size
        for rank in range(size + 1) if size < 100 else rng.sample(range(size + 1), 100):
            assert lanes.code_points_before(rank) == sum(map(len, lines[:rank]))
    assert len(lanes.lanes) > 3


def test_outputs_equal_a_plain_version_and_are_restored(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "\n", "\n\n\na", "a\r\nb", "has <P> inside\nx", "<", "<P\nS>\n<M", "P>\n<\nS>", "x\n" * 5000]
    texts += ["\n".join(prose(rng, rng.randrange(6)) for _ in range(rng.randrange(40))) for _ in range(300)]
    rows = [(i, text, "mine", 3) for i, text in enumerate(texts)] + [(None, "a\nb\n", None, None)] * 2
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("restored", restored_text()).collect()
    want = sorted(((i, *plain(i, text), text or "") for i, text, *_ in rows), key=repr)
    assert sorted(((r.row.doc_id, r.output, r.lines, r.form, r.prefix_chars, r.middle_chars, r.restored)
                   for r in made), key=repr) == want
    assert {r.row["output"] for r in made} == {"mine", None} and {r.form for r in made} == {"plain", "psm", "spm"}


def test_share_of_rearranged_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "a\nb", "", 0) for i in range(1000)], SCHEMA)
    plain_ones = fill_in_middle(docs, share=30).where("form = 'plain'").count()
    assert 640 < plain_ones < 760
    assert fill_in_middle(docs.where("false")).collect() == []
