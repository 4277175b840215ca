"""Prepare a training corpus from raw documents.

``run`` takes the documents of a table folder through ``STAGES``: toxic
documents go, repeated passages are cut, one document of each group of near
copies stays, documents that hold benchmark passages go, and what is left is
mixed to the sources' target weights.  Each stage's result is written as
Parquet and read back, so a lost executor never sends the job back to the start.

Every stage takes and returns all columns of its documents, whatever their
names.  A null text counts as an empty one, which no stage but the mix can
remove; rows that repeat an id are one document to the near-duplicate stage and
separate ones to the others; a null id is an id of its own.  An empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.decontamination import contamination
from wordtally.llm.mixing import document_mix
from wordtally.llm.near_duplicates import drop_duplicates
from wordtally.llm.repeated_lines import drop_repeated_lines
from wordtally.llm.support import carried, stored
from wordtally.llm.toxicity import in_holdout, score_toxicity, train_toxicity

TOXIC = 0.5


def _apart(docs: DataFrame) -> DataFrame:
    """What the stages work on (doc_id, text, source), a key of the row, and all other columns as ``_row``.

    Inside ``_row`` no column of the caller can clash with one of an operator.
    The key is never null and equal for rows that agree in id, text and source.
    """
    return docs.select("doc_id", "text", "source", F.xxhash64("doc_id", "text", "source").alias("_key"),
                       carried(docs, "text"))


def _together(columns: list[str]) -> list[Column]:
    """The columns that ``_apart`` took apart."""
    return [F.col("text") if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below ``TOXIC``; the model is fitted on the folder's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_holdout())
    scored = score_toxicity(_apart(docs), train_toxicity(docs, labels))
    return scored.where(F.col("score") < TOXIC).select(_together(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier document holds."""
    return drop_repeated_lines(_apart(docs)).select(_together(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates."""
    return drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten consecutive words with the folder's benchmark."""
    rows = _apart(docs)
    found = contamination(rows.select("_key", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="_key")
    return rows.join(found.where("n_hit > 0").select("_key"), "_key", "left_anti").select(
        _together(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with ``copies``: how often each is taken."""
    rows = _apart(docs)
    mix = document_mix(rows.select(F.col("_key").alias("doc_id"), "text", "source"))
    taken = mix.groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    kept = _together([c for c in docs.columns if c != "copies"])
    return rows.join(taken, "_key").select(*kept, F.col("_copies").alias("copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
