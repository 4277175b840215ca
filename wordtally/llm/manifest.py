"""Merkle manifest of a table: one root for all rows and a proof for each.

Every row is a leaf, the SHA-256 of its columns.  The leaves of a group (a
language, say) stand in the order of their ids, and every eight consecutive
nodes become one node until a single one, the group's subroot, is left.  The
subroots become the root of the whole table in the same way.  A row's proof is
the list of nodes beside its path to the root: with them, anyone who holds the
row can compute the root and so see whether the row has changed.

Trees are cut into superblocks of 4,096 nodes, so a group of any size is
spread over many tasks.  Going up, each superblock is reduced to its own root,
and those roots are the nodes of the next, much smaller table.  Going down, the
nodes of a superblock are cogrouped with the one row that describes what lies
outside it; the same call then finishes the superblock, joins the proofs and
folds them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.support import stored
from wordtally.operators.ranking import global_positions

ARITY = 8
LEVELS = 4
SPAN = ARITY ** LEVELS  # nodes of a superblock
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES = "tree string, i long, n long, digest string"
_OUTSIDE = "tree string, block long, subroot string, root string, path array<string>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 (hex) of the columns: ``-`` for null, else the byte count, ``:`` and the value as text."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _join(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _reduced(nodes: list[str], size: int) -> list[list[str]]:
    """A superblock's nodes and all levels above them, for a tree of ``size`` nodes.

    A tree of several superblocks takes every level of each; a tree of one
    stops as soon as a single node is left.
    """
    levels = [nodes]
    while len(levels) <= LEVELS if size > SPAN else len(levels[-1]) > 1:
        levels.append([_join(levels[-1][i:i + ARITY]) for i in range(0, len(levels[-1]), ARITY)])
    return levels


def _paths(levels: list[list[str]], outside: list[str]) -> list[list[str]]:
    """For every node the digests left and right of its path, level by level, then ``outside``."""
    paths = [outside]
    for level in reversed(levels[:-1]):
        paths = [["".join(level[i - i % ARITY:i]), "".join(level[i + 1:i - i % ARITY + ARITY]), *paths[i // ARITY]]
                 for i in range(len(level))]
    return paths


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its path lead to."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = _join([left, leaf, right])
    return leaf


def _superblock_root(rows: pd.DataFrame) -> pd.DataFrame:
    rows, size = rows.sort_values("i"), int(rows["n"].iloc[0])
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "i": int(rows["i"].iloc[0]) // SPAN,
                         "n": -(-size // SPAN), "digest": _reduced(list(rows["digest"]), size)[-1][0]})


def _inner_paths(rows: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    rows, outer = rows.sort_values("i"), outside.iloc[0]
    levels = _reduced(list(rows["digest"]), int(rows["n"].iloc[0]))
    return pd.DataFrame({"tree": rows["tree"], "block": rows["i"], "subroot": outer["subroot"],
                         "root": outer["root"], "path": _paths(levels, list(outer["path"]))})


def _leaf_proofs(rows: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    rows, outer = rows.sort_values("i"), outside.iloc[0]
    levels = _reduced(list(rows["digest"]), int(rows["n"].iloc[0]))
    paths = _paths(levels, list(outer["path"]))
    return pd.DataFrame({"id": rows["id"], "leaf": rows["digest"], "subroot": outer["subroot"], "root": outer["root"],
                         "siblings": ["".join(path) for path in paths],
                         "folded_root": [fold(leaf, path) for leaf, path in zip(rows["current"], paths)]})


def _superblocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("i") / SPAN)).groupBy("tree", "block")


def _levels_above(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tables of superblock roots above them; the last has one node for each tree."""
    levels = [nodes]
    while not levels[-1].where("n > 1").isEmpty():
        levels.append(stored(_superblocks(levels[-1]).applyInPandas(_superblock_root, _NODES), "manifest-nodes"))
    return levels


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``i`` (from 0) in their tree and the tree's size ``n``.

    Rows are numbered over the whole table and then from the start of their
    tree; starts are joined by range partition and tree, so no join key holds a
    whole tree.
    """
    placed = global_positions(rows, [F.col("tree"), *[F.col(c) for c in order]], "_pos")
    parts = placed.groupBy("_pid", "tree").agg(F.min("_pos").alias("_low"), F.count(F.lit(1)).alias("_rows"))
    trees = parts.groupBy("tree").agg(F.min("_low").alias("_start"), F.sum("_rows").alias("n"))
    starts = parts.select("_pid", "tree").join(trees, "tree")
    return placed.join(starts, ["_pid", "tree"]).withColumn("i", F.col("_pos") - F.col("_start")).select(
        *rows.columns, "i", "n")


def merkle_proofs(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, group_col: str = "lang",
                  id_col: str = "doc_id", current: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: id, leaf, subroot, root, siblings, folded_root, verified.

    ``siblings`` is the proof: the digests beside the row's path, level by level
    up to the root, 64 characters each.  ``current`` gives columns as they are
    read now, where that may differ from what the manifest was made of;
    ``folded_root`` is what the row as it is now leads to, and ``verified`` says
    whether that is the root.

    A null group comes first and is a group of its own.  Rows that share an id
    stand in the order of their digests; a null id comes first.  Columns that
    are not in ``columns`` don't count.  An empty table has no rows and no root.
    """
    now = {c: (current or {}).get(c, F.col(f"`{c}`")) for c in columns}
    kind = docs.schema[id_col].dataType.simpleString()
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{id_col}`").alias("_id"), row_digest([F.col(f"`{c}`") for c in columns]).alias("digest"),
        row_digest(list(now.values())).alias("current"))
    # Ids pass through pandas as text, which keeps nulls and large numbers as they are.
    leaves = stored(leaves, "manifest-digests")  # sorting reads its input twice; the texts are read once
    leaves = stored(_numbered(leaves, ["_id", "digest"]).withColumn("id", F.col("_id").cast("string"))
                    .drop("_id"), "manifest-leaves")
    groups = _levels_above(leaves.select("tree", "i", "n", "digest"))
    subroots = groups[-1].select("tree", "digest").withColumn("one", F.lit(""))
    by_name = Window.partitionBy("one").orderBy("tree")  # one short row for each group
    subroots = stored(subroots.select(
        "tree", "digest", (F.row_number().over(by_name) - 1).cast("long").alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy("one")).alias("n")), "manifest-subroots")
    tops = _levels_above(subroots.select(F.lit("").alias("tree"), "i", "n", "digest"))

    outside = tops[-1].select("tree", F.lit(0).cast("long").alias("block"), F.lit("").alias("subroot"),
                              F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))
    for level in reversed(tops[:-1]):
        outside = _with_outside(level, outside).applyInPandas(_inner_paths, _OUTSIDE)
    outside = outside.select(F.col("block").alias("i"), "root", "path").join(subroots, "i").select(
        "tree", F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "root", "path")
    for level in reversed(groups[1:-1]):
        outside = _with_outside(level, outside).applyInPandas(_inner_paths, _OUTSIDE)
    proofs = _with_outside(leaves, outside).applyInPandas(
        _leaf_proofs, "id string, leaf string, subroot string, root string, siblings string, folded_root string")
    return proofs.withColumn("id", F.col("id").cast(kind)).withColumn("verified", F.col("folded_root") == F.col("root"))


def _with_outside(nodes: DataFrame, outside: DataFrame):
    return _superblocks(nodes).cogroup(outside.groupBy("tree", "block"))


def tampered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, after a third of them had their capitals A-Z changed to small letters.

    Shows which changed rows the manifest finds: those whose text held a capital.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    return merkle_proofs(docs, current={"text": text}).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
        "folded_root", "verified")
