"""The toxicity model learns pairs of words and is measured on documents it has not seen."""

from __future__ import annotations

import random

from invented import ODD_TEXTS, prose
from wordtally.llm.toxicity import in_holdout, score_toxicity, train_toxicity


def test_pair_of_words_is_toxic_only_together(spark):
    # Made-up rule for the test: "grob" and "flint" are harmless alone and toxic together.
    rng = random.Random(6)
    rows = []
    for i in range(4000):
        marks = [w for w in ("grob", "flint") if rng.random() < 0.5]
        rows.append((i, " ".join([*marks, prose(rng, 8, 40)]), int(len(marks) == 2), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    labels = docs.where(~in_holdout()).select("doc_id", "toxic")
    scored = score_toxicity(docs, train_toxicity(docs.drop("toxic"), labels)).where(in_holdout()).collect()
    right = sum((r.score >= 0.5) == (r.toxic == 1) for r in scored)
    assert len(scored) > 600 and right >= 0.95 * len(scored)


def test_held_out_accuracy_on_labelled_documents(spark, data_dir):
    folder = data_dir / "sf0.1"
    docs = spark.read.parquet(str(folder / "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(str(folder / "labels.parquet")).select("doc_id", "toxic")
    machine = train_toxicity(docs, labels.where(~in_holdout()))
    held = score_toxicity(docs, machine).join(labels.where(in_holdout()).where("toxic is not null"), "doc_id").collect()
    toxic = [r.score >= 0.5 for r in held if r.toxic]
    clean = [r.score >= 0.5 for r in held if not r.toxic]
    assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.03 * len(clean)


def test_odd_texts_and_tables_get_scores(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = score_toxicity(docs, train_toxicity(docs, no_labels)).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r.score < 0.5 for r in scored)
    assert score_toxicity(docs.where("false"), train_toxicity(docs, no_labels)).collect() == []
