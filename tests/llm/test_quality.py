"""Term vectors equal explicit sums, and the network is measured on documents it has not seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from invented import ODD_TEXTS, prose
from wordtally.llm.quality import (
    fit_network, fit_temperature, in_quality_holdout, random_vectors, score_quality, term_vectors, text_terms,
    train_quality)


def test_terms_of_tokens():
    doc, word, form = text_terms(pa.array(["The the, Theatre", None, " \n", "THE  é9 x"]))
    assert doc.tolist() == [0, 0, 0, 3, 3, 3]
    assert word[0] == word[1] == word[3] and len(set(word.tolist())) == 4
    assert form[0] == form[2] and len({*form[:2].tolist(), *form[3:].tolist()}) == 5


def test_term_vectors_equal_explicit_sums(spark):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, *[prose(rng, rng.randrange(12), 30) for _ in range(200)]]
    own, sums = random_vectors(), np.zeros((1 << 14, 32))
    for text in texts:
        _, word, form = text_terms(pa.array([text], pa.string()))
        for i in range(len(word)):
            for j in range(max(i - 2, 0), min(i + 3, len(word))):
                if j != i:
                    sums[word[i]] += own[word[j]] + own[form[j]]
                    sums[form[i]] += own[word[j]] + own[form[j]]
    seen = np.flatnonzero(np.abs(sums).sum(axis=1))
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    sums[seen] -= sums[seen].mean(axis=0)
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    got = term_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert np.allclose(got, sums)


def test_held_out_accuracy_on_labelled_documents(spark, data_dir):
    folder = data_dir / "sf0.1"
    docs = spark.read.parquet(str(folder / "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(str(folder / "labels.parquet")).select("doc_id", "quality")
    vectors = term_vectors(docs)
    network = train_quality(docs, labels.where(~in_quality_holdout()), vectors)
    held = (score_quality(docs, vectors, network).join(labels.where(in_quality_holdout()), "doc_id")
            .where("quality is not null").collect())
    good = [r.score >= 0.7 for r in held if r.quality]
    poor = [r.score >= 0.7 for r in held if not r.quality]
    assert sum(good) >= 0.98 * len(good) and sum(poor) <= 0.05 * len(poor)


def test_network_learns_what_no_single_layer_can():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 4))
    label = ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(6000) < 0.2)).astype(float)  # one label in five is wrong
    score = fit_network(x[:5000], label[:5000]).score(x[5000:])
    assert ((score > 0.5) == (x[5000:, 0] * x[5000:, 1] > 0)).mean() > 0.9


def test_temperature_takes_back_too_much_or_too_little_certainty():
    rng = np.random.default_rng(4)
    log_odds = rng.normal(0, 2, 20_000)
    label = (rng.random(20_000) < 1 / (1 + np.exp(-log_odds))).astype(float)
    assert fit_temperature(3 * log_odds, label) == pytest.approx(3, rel=0.1)
    assert fit_temperature(log_odds / 4, label) == pytest.approx(0.25, rel=0.1)


def test_odd_texts_and_tables_get_scores(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, `a.b` int")
    none = spark.createDataFrame([], "doc_id long, quality int")
    vectors = term_vectors(docs)
    scored = score_quality(docs, vectors, train_quality(docs, none, vectors)).collect()
    assert [r.score for r in scored] == pytest.approx([0.5] * len(ODD_TEXTS), abs=0.5)
    empty = docs.where("false")
    assert not term_vectors(empty).any() and score_quality(empty, vectors, fit_network(np.zeros((0, 64)), np.zeros(0))).collect() == []
