"""Text quality from pooled random-indexing word vectors and a small network.

Random indexing (Sahlgren, 2005) gives every term a fixed sparse random vector
and describes a term by the sum of the vectors that occur around it, so terms
used in like surroundings get like vectors without any matrix factorisation.
Here a token has two terms: its word, and its form, which says how capitals,
digits and signs follow each other in it and whether the word before was the
same.  Terms are hashed into a fixed number of slots, and the surroundings are
summed over the whole corpus.

A document is the mean vector of its words and of its forms.  A two-layer
network, trained with numpy on a bounded sample of labelled documents, turns it
into a probability, which a temperature fitted on documents left out of the
training brings into line with how often the label really is 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.support import SLICE_BYTES, mix64, slices, utf8

SLOTS = 1 << 14             # hashed terms; bounds the table of vectors
DIMENSIONS = 32
NONZERO = 4                 # entries of a term's own random vector
REACH = 2                   # tokens on each side that count as surroundings
SAMPLE_DOCUMENTS = 20_000   # most labelled documents that the network is trained on
HIDDEN = 16
EPOCHS = 60
GOOD = 0.7

_BYTES = np.arange(256)
_WHITE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
# What a byte adds to a word: signs nothing, capitals the same as small letters.
_LETTER = np.where(_UPPER | _LOWER | _DIGIT, mix64(np.where(_UPPER, _BYTES + 32, _BYTES)), 0).astype(np.uint64)
# What a byte adds to a form: letters and digits their kind, signs themselves.
_KIND = np.where(_UPPER, 65, np.where(_LOWER, 97, np.where(_DIGIT, 48, _BYTES))).astype(np.uint8)
_POWERS = mix64(np.arange(1, (1 << 16) + 1)) | np.uint64(1)


def _hash_runs(value: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One hash for each run of ``value``, of the given sizes (all above 0)."""
    start = np.cumsum(size) - size
    place = np.arange(len(value)) - np.repeat(start, size)
    return mix64(np.add.reduceat(value * _POWERS[place & 0xFFFF], start)) if len(size) else np.zeros(0, np.uint64)


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, word slot, form slot) of every token of the texts, in order."""
    encoded = [t or b"" for t in utf8(texts)]
    data = np.frombuffer(b" ".join(encoded), dtype=np.uint8)
    length = np.array([len(t) for t in encoded], dtype=np.int64)
    inside = ~_WHITE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, size = edges[::2], edges[1::2] - edges[::2]
    doc = np.searchsorted(np.cumsum(length + 1), start, side="right")
    data = data[inside]
    word = _hash_runs(_LETTER[data], size)
    kind = _KIND[data]
    new = np.diff(kind.astype(np.int16), prepend=-1) != 0
    first = np.cumsum(size) - size
    new[first] = True
    form = _hash_runs(kind[new].astype(np.uint64), np.add.reduceat(new.astype(np.int64), first) if len(first) else size)
    again = np.zeros(len(word), dtype=bool)
    again[1:] = (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])
    form = np.where(again, mix64(form + np.uint64(1)), form)
    return doc, (word % np.uint64(SLOTS)).astype(np.int64), (form % np.uint64(SLOTS)).astype(np.int64)


def random_vectors(slots: int = SLOTS, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The fixed sparse vector of every slot: ``NONZERO`` entries of 1 or -1."""
    vectors = np.zeros((slots, dimensions))
    for i in range(NONZERO):
        h = mix64(np.arange(slots, dtype=np.uint64) * np.uint64(NONZERO) + np.uint64(i + 1))
        np.add.at(vectors, (np.arange(slots), (h >> np.uint64(8)) % np.uint64(dimensions)),
                  np.where(h & np.uint64(1), 1, -1))
    return vectors


def _slot_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors = np.ascontiguousarray(random_vectors().T)
    sums = np.zeros((DIMENSIONS, SLOTS))
    for part in slices(batches, "text", SLICE_BYTES // 4):
        doc, word, form = text_terms(part.column("text"))
        same = [(doc[step:] == doc[:-step]).astype(float) for step in range(1, REACH + 1)]
        for vector, total in zip(vectors, sums):
            own = vector[word] + vector[form]
            near = np.zeros(len(own))  # for each token the sum over those near it in its text
            for step, inside in enumerate(same, 1):
                near[step:] += own[:-step] * inside
                near[:-step] += own[step:] * inside
            total += np.bincount(word, near, SLOTS) + np.bincount(form, near, SLOTS)
    seen = np.flatnonzero(np.abs(sums).sum(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen, pa.int32()), *[pa.array(total[seen].astype(np.int64)) for total in sums]],
        names=["slot", *[f"v{i}" for i in range(DIMENSIONS)]])


def term_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Vectors (slots x dimensions) of all terms, from their surroundings in every text of ``docs``.

    Each task sums its texts first, so what is shuffled, and what reaches the
    Spark driver, is bounded by the number of slots.  Vectors have the mean
    vector taken off and length 1; a slot that never occurs has length 0.
    """
    names = [f"v{i}" for i in range(DIMENSIONS)]
    sums = (docs.select(F.col(f"`{text_col}`").alias("text"))
            .mapInArrow(_slot_sums, "slot int, " + ", ".join(f"{n} long" for n in names))
            .groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
    vectors = np.zeros((SLOTS, DIMENSIONS))
    slot = sums.column("slot").to_numpy()
    vectors[slot] = np.stack([sums.column(n).to_numpy() for n in names], axis=1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    if len(slot):
        vectors[slot] -= vectors[slot].mean(axis=0)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row for each text: the mean vector of its words, then that of its forms; 0 without tokens."""
    doc, word, form = text_terms(texts)
    columns = np.ascontiguousarray(vectors.T)
    sums = [np.bincount(doc, column[slot], len(texts)) for slot in (word, form) for column in columns]
    return np.stack(sums, axis=1) / np.maximum(np.bincount(doc, minlength=len(texts)), 1)[:, None]


@dataclass(frozen=True)
class QualityNetwork:
    """Two layers over standardised inputs, and the temperature of their log-odds."""

    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_temperature(log_odds: np.ndarray, label: np.ndarray) -> float:
    """The temperature between 0.1 and 10 at which the probabilities fit the labels best (log loss).

    Labels count as a little less than certain, the less the more there are
    (Platt, 1999), so a network without errors isn't made ever surer.
    """
    good = label.sum()
    wanted = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    steps = np.geomspace(0.1, 10, 201)
    loss = [(np.logaddexp(0, log_odds / t) - wanted * log_odds / t).mean() for t in steps]
    return float(steps[np.argmin(loss)])


def fit_network(x: np.ndarray, label: np.ndarray, hidden: int = HIDDEN, epochs: int = EPOCHS, rate: float = 0.01,
                decay: float = 1e-4, seed: int = 0) -> QualityNetwork:
    """Train on four fifths of the rows (Adam, mini-batches) and calibrate on the others.

    Without any row the network gives 0.5 to everything.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    left_out, chosen = order[:len(x) // 5], order[len(x) // 5:]
    mean = x[chosen].mean(axis=0) if len(chosen) else np.zeros(x.shape[1])
    scale = np.maximum(x[chosen].std(axis=0), 1e-6) if len(chosen) else np.ones(x.shape[1])
    z = (x - mean) / scale
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs if len(chosen) else 0):
        for batch in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 128)):
            step += 1
            inner = np.tanh(z[batch] @ weights[0] + weights[1])
            error = (_sigmoid(inner @ weights[2] + weights[3]) - label[batch]) / len(batch)
            back = error[:, None] * weights[2] * (1 - inner ** 2)
            slopes = [z[batch].T @ back + decay * weights[0], back.sum(axis=0),
                      inner.T @ error + decay * weights[2], error.sum(keepdims=True)]
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    network = QualityNetwork(mean, scale, (weights[0], weights[1], weights[2], float(weights[3][0])))
    temperature = fit_temperature(network.log_odds(x[left_out]), label[left_out]) if len(left_out) else 1.0
    return QualityNetwork(mean, scale, network.layers, temperature)


def train_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, most: int = SAMPLE_DOCUMENTS,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityNetwork:
    """Train a network on at most about ``most`` labelled documents, chosen by a hash of their id.

    Rows without a label, or whose id is null, are not used.  One pooled vector
    for each sampled document reaches the Spark driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vectors)  # SLOTS rows, whatever the corpus

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES // 4):
            x = pooled(part.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("label"), pa.array(list(x), pa.list_(pa.float64()))],
                names=["id", "label", "x"])

    known = labels.where(F.col(f"`{label_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).join(known, "id")
              .select(F.xxhash64("id", "text").alias("id"), "label", "text")
              .mapInArrow(pool, "id long, label int, x array<double>").toArrow().sort_by("id"))
    x = sample.column("x").combine_chunks().flatten().to_numpy().reshape(-1, 2 * vectors.shape[1])
    return fit_network(x, sample.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: QualityNetwork, text_col: str = "text",
                  into: str = "score") -> DataFrame:
    """``docs`` with every column and, as ``into``, the probability that the text is good.

    Null and empty texts have the zero vector, and so a score of their own.
    Only the text is an input.
    """
    model = docs.sparkSession.sparkContext.broadcast((vectors, network))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [model.value[1].score(pooled(part.column("text"), model.value[0]))
                 for part in slices([batch], "text", SLICE_BYTES // 4)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(into, score(F.col(f"`{text_col}`")))


def in_quality_holdout(id_col: str = "doc_id"):
    """Whether a document is kept from training: one in four, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score; the network never sees labels of held-out documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_quality_holdout())
    vectors = term_vectors(docs)
    scored = score_quality(docs, vectors, train_quality(docs, labels, vectors))
    return scored.select("doc_id", in_quality_holdout().alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
