"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of each language, in order of doc_id, are the leaves of a binary hash tree, and
the roots of these trees are the leaves of one tree above them.  A tree is worked off in
blocks of neighbouring leaves.  First every block is reduced to its top node, and the top
nodes, a table smaller by the size of a block, are treated in the same way until one is
left.  On the way back each block meets the nodes that its leaves need from outside it, and
one task finishes the block's proofs and folds them.  No task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.tables import read_table, stored
from retail_marts.operators.joins import broadcast_checked
from retail_marts.operators.ranking import global_position

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
BLOCK_LEVELS = 12  # a block has 2^12 leaves
PROOF = "proof array<string>, sides string, subroot string, root string"


def node(children: Iterable[str]) -> str:
    """Digest of one or two child nodes."""
    return sha256("".join(children).encode()).hexdigest()


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and the value as text, or "-" for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: str, proof: Iterable[str], sides: str) -> str:
    """The root that ``leaf`` leads to.

    ``sides`` says for each node of ``proof`` whether it stands left (L) or right (R) of the
    path; where the path has no neighbour (-), the proof holds an empty string.
    """
    for neighbour, side in zip(proof, sides):
        leaf = node([neighbour, leaf] if side == "L" else [leaf, neighbour])
    return leaf


def _levels(block: pd.DataFrame) -> list[list[str]]:
    """The nodes of a block, level by level; a tree smaller than a block ends at its root."""
    levels = [block.sort_values("pos")["leaf"].tolist()]
    for _ in range(min(BLOCK_LEVELS, int(block["size"].iloc[0] - 1).bit_length())):
        below = levels[-1]
        levels.append([node(below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _top(block: pd.DataFrame) -> pd.DataFrame:
    tree, size, pos = (int(block[c].iloc[0]) for c in ("tree", "size", "pos"))
    above = [tree, -(-size >> BLOCK_LEVELS), pos >> BLOCK_LEVELS, _levels(block)[-1][0]]
    return pd.DataFrame([above], columns=["tree", "size", "pos", "leaf"])


def _finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a block's leaves, joined to the proof of its top node, and the root that each claim leads to."""
    *levels, _ = _levels(block)
    above = outer.iloc[0]
    block = block.sort_values("pos")
    proofs, sides = [], []
    for i in range(len(block)):
        inside = [(nodes, (i >> level) ^ 1) for level, nodes in enumerate(levels)]
        proofs.append([nodes[j] if j < len(nodes) else "" for nodes, j in inside] + list(above["proof"]))
        sides.append("".join("-" if j >= len(nodes) else "R" if j & 1 else "L" for nodes, j in inside) + above["sides"])
    found = block[["tree", "pos", "id", "leaf"]].assign(proof=proofs, sides=sides, subroot=above["subroot"], root=above["root"])
    return found.assign(folded_root=list(map(fold, block["claim"], proofs, sides)))


def prove(leaves: DataFrame, many: bool) -> DataFrame:
    """Proof of every leaf and the root that its claim leads to.

    ``leaves``: tree, size (leaves of the tree), pos (from 0, without gaps), id, leaf and
    claim (the digest that the proof is applied to).  With ``many`` trees, their roots are
    the leaves of one tree above, in order of ``tree``.
    """
    block = F.shiftright("pos", BLOCK_LEVELS).alias("block")
    narrow = leaves.select("tree", "size", "pos", "leaf")
    tops = stored(narrow.groupBy("tree", block).applyInPandas(_top, "tree long, size long, pos long, leaf string"), "merkle-nodes")
    nodes = tops.withColumn("id", F.lit(None).cast("long")).withColumn("claim", F.col("leaf"))
    above = ["tree", F.col("pos").alias("block"), "proof", "sides", "subroot", "root"]
    if not tops.where("size > 1").isEmpty():
        outer = prove(nodes, many).select(*above)
    elif many:
        roots = nodes.select(F.lit(0).cast("long").alias("tree"), F.lit(tops.count()).cast("long").alias("size"), F.col("tree").alias("pos"), "id", "leaf", "claim")
        outer = prove(roots, False).withColumn("subroot", F.col("leaf"))
        outer = outer.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("block"), *above[2:])
    else:
        empty = F.array().cast("array<string>").alias("proof"), F.lit("").alias("sides")
        outer = tops.select(*above[:2], *empty, F.lit("").alias("subroot"), F.col("leaf").alias("root"))
    blocks = leaves.select("*", block).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
    return blocks.applyInPandas(_finish, f"tree long, pos long, id long, leaf string, {PROOF}, folded_root string")


def manifest(docs: DataFrame, claimed: dict[str, Column] | None = None) -> DataFrame:
    """Digests and proofs of all rows: doc_id, leaf, proof, sides, subroot, root, folded_root.

    ``docs`` needs the columns of ``FIELDS``, with integer doc_ids; others are ignored.
    ``claimed`` replaces columns, say by what a copy of the dataset holds: ``folded_root`` is
    the root that the row so changed leads to, and differs from ``root`` where the change
    matters.  Null values have a digest of their own, null languages a tree of their own,
    before all others; null doc_ids come first.  Repeated rows are leaves each.  An empty
    table has no rows and no root.
    """
    claimed = claimed or {}
    digest = leaf_digest([F.col(c) for c in FIELDS])
    claim = leaf_digest([claimed.get(c, F.col(c)) for c in FIELDS])
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("id"), "lang", digest.alias("leaf"), claim.alias("claim")), "leaves")
    placed = global_position(rows, [F.col("lang").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf")], "place")
    trees = placed.groupBy(F.col("lang").alias("_lang")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = broadcast_checked(stored(global_position(trees, [F.col("first")], "tree"), "trees"))
    leaves = placed.join(trees, F.col("lang").eqNullSafe(F.col("_lang")))
    leaves = leaves.select((F.col("tree") - 1).alias("tree"), "size", (F.col("place") - F.col("first")).alias("pos"), "id", "leaf", "claim")
    return prove(leaves, True).select(F.col("id").alias("doc_id"), "leaf", "proof", "sides", "subroot", "root", "folded_root")


def check_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, with a changed length in about one of seven rows that must be noticed."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = {"n_chars": F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    found = manifest(read_table(spark, folder, "documents"), claimed)
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
