"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its words and of their beginnings (so that inflected
forms share a term), hashed into a fixed number of slots.  The model gives each
slot a weight and a small vector; the score adds the weights and, for each pair
of terms, the product of their vectors, so it can learn that two terms are
toxic only together (Rendle, "Factorization Machines", 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.support import fold_words, mix64, slices, stored, utf8

SLOTS = 1 << 20
PREFIXES = (4, 5, 6)        # bytes of a word's beginning that are terms of their own
SAMPLE_DOCUMENTS = 20_000   # most labelled documents that the model is fitted on
TERMS = (512, 1024, 2048)   # how many slots the model may use; documents left out of a first fit decide
FACTORS = 8
EPOCHS = 30


@dataclass(frozen=True)
class FactorizationMachine:
    """Bias, and for each used slot (sorted) its weight and factor vector."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, row: np.ndarray, slot: np.ndarray, rows: int) -> np.ndarray:
        """Probability of the label for each of ``rows`` documents, given (row, slot) pairs."""
        at = np.minimum(np.searchsorted(self.slots, slot), len(self.slots) - 1)
        used = self.slots[at] == slot
        return _sigmoid(_margin(self.bias, self.weights, self.factors, row[used], at[used], rows)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margin(bias: float, weights: np.ndarray, factors: np.ndarray, row: np.ndarray, term: np.ndarray,
            rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each document and the sum of its terms' vectors.

    The pair sum is half the squared sum of the vectors less their squares.
    """
    total = np.zeros((rows, factors.shape[1]))
    np.add.at(total, row, factors[term])
    squares = np.bincount(row, (factors[term] ** 2).sum(axis=1), minlength=rows)
    linear = np.bincount(row, weights[term], minlength=rows)
    return bias + linear + ((total ** 2).sum(axis=1) - squares) / 2, total


def text_slots(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, slot) pairs of the terms of each text, sorted."""
    words: list[bytes] = []
    number = []
    for text in texts:
        found = fold_words(text)
        words += found
        number.append(len(found))
    codes, terms = pd.factorize(np.array(words, dtype=object))
    row = np.repeat(np.arange(len(texts)), number)
    keys = np.unique(row * max(len(terms), 1) + codes)
    row, code = np.divmod(keys, max(len(terms), 1))
    forms = [np.array(list(terms), dtype=object)]
    forms += [np.array([t[:n] + b"*" if len(t) >= n else b"" for t in terms], dtype=object) for n in PREFIXES]
    pairs = []
    for form in forms:
        slot = (mix64(pd.util.hash_array(form, categorize=False)) % np.uint64(SLOTS)).astype(np.int64)
        has = np.array([bool(t) for t in form], dtype=bool)[code]
        pairs.append(row[has] * SLOTS + slot[code[has]])
    return np.divmod(np.unique(np.concatenate(pairs)), SLOTS)


def fit_machine(row: np.ndarray, slot: np.ndarray, label: np.ndarray, used: np.ndarray, factors: int = FACTORS,
                epochs: int = EPOCHS, rate: float = 0.1, decay: float = 1e-3, seed: int = 0) -> FactorizationMachine:
    """Fit a machine to (row, slot) pairs of documents with 0/1 ``label``, sorted by row.

    Runs AdaGrad on mini-batches of documents, with the slots in ``used`` as
    terms.  Without any document the machine scores everything close to 0.
    """
    rng = np.random.default_rng(seed)
    share = min(max(label.mean(), 1e-6), 1 - 1e-6) if len(label) else 1e-6
    used = np.sort(used) if len(used) else np.zeros(1, dtype=np.int64)
    terms = len(used)
    at = np.minimum(np.searchsorted(used, slot), len(used) - 1)
    kept = used[at] == slot
    row, term = row[kept], at[kept]
    starts = np.searchsorted(row, np.arange(len(label) + 1))

    bias = float(np.log(share / (1 - share)))
    weights, vectors = np.zeros(terms), rng.normal(0, 0.01, (terms, factors))
    weight_sum, vector_sum = np.full(terms, 1e-6), np.full((terms, factors), 1e-6)
    batches = max(len(label) // 256, min(len(label) // 16, 32), 1)  # few documents still need many steps
    for _ in range(epochs if len(label) else 0):
        for batch in np.array_split(rng.permutation(len(label)), batches):
            size = starts[batch + 1] - starts[batch]
            doc = np.repeat(np.arange(len(batch)), size)
            own = term[np.repeat(starts[batch] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            margin, total = _margin(bias, weights, vectors, doc, own, len(batch))
            error = (_sigmoid(margin) - label[batch]) / max(len(batch), 1)
            bias -= rate * error.sum()
            distinct, place = np.unique(own, return_inverse=True)
            step = np.bincount(place, error[doc], minlength=len(distinct)) + decay * weights[distinct] / len(label)
            weight_sum[distinct] += step ** 2
            weights[distinct] -= rate * step / np.sqrt(weight_sum[distinct])
            step = np.zeros((len(distinct), factors))
            np.add.at(step, place, error[doc, None] * (total[doc] - vectors[own]))
            step += decay * vectors[distinct] / len(label)
            vector_sum[distinct] += step ** 2
            vectors[distinct] -= rate / 10 * step / np.sqrt(vector_sum[distinct])
    return FactorizationMachine(bias, used, weights, vectors)


def _slot_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        row, slot = text_slots(utf8(part.column("text")))
        cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("id", "label", "left_out")),
             pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(slot, pa.int32()))],
            names=["id", "label", "left_out", "slots"])


def _telling_slots(sample: DataFrame, most: int) -> np.ndarray:
    """The ``most`` slots whose documents differ most from chance in their labels, best first."""
    docs, positive = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = min(max(positive / max(docs, 1), 1e-6), 1 - 1e-6)
    counts = sample.select("label", F.explode("slots").alias("slot")).groupBy("slot").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("n_label"))
    deviation = F.abs(F.col("n_label") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)) + 1)
    best = counts.orderBy(deviation.desc(), "slot").limit(most).collect()
    return np.array([r.slot for r in best], dtype=np.int64)


def _log_loss(machine: FactorizationMachine, row: np.ndarray, slot: np.ndarray, label: np.ndarray) -> float:
    score = np.clip(machine.score(row, slot, len(label)), 1e-6, 1 - 1e-6)
    return float(-np.log(np.where(label == 1, score, 1 - score)).mean())


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   terms: tuple[int, ...] = TERMS) -> FactorizationMachine:
    """Fit a machine on at most about ``most`` labelled documents, chosen by a hash of their id.

    Spark counts how often each slot occurs with each label.  How many of the
    most telling slots are used is settled on a fifth of the sample that is left
    out of a first fit; the machine is then fitted on the whole sample.  Only
    those slots of the sampled documents reach the Spark driver, at most
    ``most`` times the largest of ``terms``, however long the texts are.  Rows
    without a label, or whose id is null, are not used.
    """
    known = labels.where(F.col(f"`{label_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = stored(
        docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).join(chosen, "id")
        .select(F.xxhash64("id", "text").alias("id"), "label", (F.pmod(F.hash("id"), F.lit(5)) == 0).alias("left_out"),
                "text")
        .mapInArrow(_slot_rows, "id long, label int, left_out boolean, slots array<int>"), "labelled-slots")
    first, best = (_telling_slots(rows, max(terms)) for rows in (sample.where("not left_out"), sample))
    wanted = np.union1d(first, best)

    def only_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slots")
            used = np.isin(slots.flatten().to_numpy(), wanted)
            cuts = np.concatenate([[0], np.cumsum(used)])[slots.offsets.to_numpy() - slots.offsets[0].as_py()]
            yield batch.set_column(3, "slots", pa.ListArray.from_arrays(
                pa.array(cuts, pa.int32()), slots.flatten().filter(pa.array(used))))

    found = sample.mapInArrow(only_wanted, sample.schema).toArrow().sort_by("id")
    slots = found.column("slots").combine_chunks()
    size = np.diff(slots.offsets.to_numpy()) if len(slots) else np.zeros(0, dtype=np.int64)
    row, slot = np.repeat(np.arange(len(size)), size), slots.flatten().to_numpy()
    label, left_out = found.column("label").to_numpy(), found.column("left_out").to_numpy()
    number = terms[0]
    if left_out.any() and not left_out.all():
        part = {side: (np.cumsum(side_rows) - 1, side_rows) for side, side_rows in ((0, ~left_out), (1, left_out))}
        pairs = [(new[row[own[row]]], slot[own[row]], label[own]) for new, own in part.values()]
        number = min(terms, key=lambda n: _log_loss(fit_machine(*pairs[0], first[:n]), *pairs[1]))
    return fit_machine(row, slot, label, best[:number])


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text",
                   into: str = "score") -> DataFrame:
    """``docs`` with every column and, as ``into``, the probability that the text is toxic.

    Null and empty texts have no terms and get the model's base rate.  Only
    the text is an input.
    """
    model = docs.sparkSession.sparkContext.broadcast(machine)  # at most max(TERMS) rows, whatever the corpus

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out, start, size = [], 0, 0
        encoded = [t.encode() if t else b"" for t in texts]
        for i, text in enumerate([*encoded, None]):
            size += len(text or b"")
            if text is None or size > 4 << 20:
                part = encoded[start:i + 1]
                out.append(model.value.score(*text_slots(part), len(part)))
                start, size = i + 1, 0
        return pd.Series(np.concatenate(out)) if out else pd.Series([], dtype=float)

    return docs.withColumn(into, score(F.col(text_col)))


def in_holdout(id_col: str = "doc_id", folds: int = 5):
    """Whether a document is kept from training: one in ``folds``, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score; the model never sees labels of held-out documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_holdout())
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels))
    return scored.select("doc_id", in_holdout().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
