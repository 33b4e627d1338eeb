"""Shards of a corpus that are equal in bytes, tokens and rows at once.

Documents with equal texts form a group and stay together, unless they are more than a
shard holds; such a group is cut into parts, smaller ones if it would fill a shard in one
dimension and leave it empty in another.  Groups are packed by their
share of a shard's bytes, tokens and rows: the largest come first, and each goes where the
dot product of its shares with what is left of the shard is highest.  Only groups that
matter for the balance are packed one by one, and there is a bound on their number.  The
countless small ones are hashed into bundles of many sizes, each packed like a group, so
that the smallest bundles even out what the others leave; long and short texts go into
bundles of their own, as they fill a shard in different dimensions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.llm.mixing import token_count
from retail_marts.llm.tables import read_table, stored

SHARDS = 40
SMALL = 64  # groups of less than a 64th of a shard go into bundles
FINER = 4  # times that a lopsided group is cut finer at most
LEVELS = 10  # sizes of bundles, each half of the one before
ROW_BYTES = 16  # counted for every row beside its text
ROWS_AT_ONCE = 1 << 17  # rows of a shard that one task numbers, about
DIMENSIONS = ["size", "tokens", "rows"]


def text_size(text: Column) -> Column:
    """Bytes that a row takes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _text_id(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _bundle(text_id: Column, long: Column, shards: int) -> Column:
    """Number of a small group's bundle; the bundles of each level hold half as much as those before."""
    draw = (F.pmod(F.xxhash64(text_id), F.lit(1 << 30)) + 1) / float(1 << 30)
    level = F.least(F.floor(-F.log2(draw)), F.lit(LEVELS - 1))
    width = 4 * shards
    return (2 * level + long.cast("long")) * width + F.pmod(text_id, F.lit(width))


def pack(shares: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item, given its share of a shard in every dimension."""
    left = np.ones((shards, shares.shape[1]))
    found = np.zeros(len(shares), np.int64)
    for item in np.argsort(-shares.max(axis=1), kind="stable"):
        found[item] = best = int(np.argmax(left @ shares[item]))
        left[best] -= shares[item]
    return found


def plan(docs: DataFrame, shards: int) -> tuple[DataFrame, DataFrame, float]:
    """Groups that are packed by themselves (_text, parts), the shard of each item (_item, _part, shard) and the mean size of a row.

    At most ``3 * SMALL * shards`` groups are large enough for the first table, and the
    second one adds a fixed number of bundles, so both are small whatever the corpus.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", _text_id(F.col("text")).alias("text_id"), text_size(F.col("text")).alias("size"), token_count(F.col("text")).alias("tokens"))
    texts = stored(texts, "text-sizes")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    whole = texts.agg(*sums).first()
    room = {d: max(1, whole[d] or 0) / shards for d in DIMENSIONS}
    shares = [F.col(d) / room[d] for d in DIMENSIONS]
    groups = texts.groupBy("text_id").agg(*sums).withColumn("share", F.greatest(*shares)).where(F.col("share") >= 1 / SMALL)
    uneven = F.least(F.try_divide("share", F.least(*shares)), F.lit(float(FINER)))
    parts = F.when(F.col("share") <= 1, 1).otherwise(F.ceil(F.col("share") * F.coalesce(uneven, F.lit(FINER)))).cast("long")
    own = stored(groups.select(F.col("text_id").alias("_text"), parts.alias("parts")), "large-groups")
    items = texts.join(F.broadcast(own), F.col("text_id") == F.col("_text"), "left")
    mean = room["size"] / room["rows"]
    items = items.groupBy(*_item(F.col("text_id"), F.col("size") > mean, shards)).agg(*sums).orderBy("_item", "_part").toArrow()
    shares = np.column_stack([items[d].to_numpy() / room[d] for d in DIMENSIONS])
    placed = zip(items["_item"].to_pylist(), items["_part"].to_pylist(), pack(shares, shards).tolist())
    return own, spark.createDataFrame(list(placed), "_item long, _part long, shard int"), mean


def _item(text_id: Column, long: Column, shards: int) -> tuple[Column, Column]:
    """What a row is packed with: part of a large group, or (part -1) a bundle."""
    large = F.col("_text").isNotNull()
    item = F.when(large, text_id).otherwise(_bundle(text_id, long, shards))
    part = F.when(large, F.pmod(F.xxhash64("doc_id"), "parts")).otherwise(-1)
    return item.alias("_item"), part.alias("_part")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each row of ``docs`` (as ``row``) with its shard, from 0.

    ``docs`` needs doc_id and text; other columns are kept and ignored.  Null texts count as
    empty ones.  Repeated rows with one doc_id stay together.  The shards depend on the
    documents only, not on how they are stored.
    """
    own, placed, mean = plan(docs, shards)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _text_id(F.col("text")).alias("text_id"))
    rows = rows.join(F.broadcast(own), F.col("text_id") == F.col("_text"), "left")
    rows = rows.select("row", *_item(F.col("text_id"), text_size(F.col("row.text")) > mean, shards))
    return rows.join(F.broadcast(placed), ["_item", "_part"]).select("row", "shard")


def number_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``slot``: places in each shard, from 0 and without gaps.

    A shard is numbered in pieces of bounded size, which follow each other.
    """
    count, shards = rows.agg(F.count("*"), F.max("shard") + 1).first()
    pieces = 1 + count // (ROWS_AT_ONCE * (shards or 1))
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_piece").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "_piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy(*order))
    return rows.withColumn("slot", place).join(starts, ["shard", "_piece"]).withColumn("slot", F.col("_start") + F.col("slot") - 1).drop("_piece", "_start")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` below ``path``, one folder ``shard=<number>`` for each shard.

    Rows are dealt to tasks by shard and text, so that a shard can have many writers.
    """
    rows = assign_shards(docs, shards).select("row.*", F.col("shard").alias("shard"))
    rows.repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(8))).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; ``law`` names what is equal among the shards."""
    rows = assign_shards(read_table(spark, folder, "documents").select("doc_id", "text"))
    crc = F.crc32(F.coalesce("row.text", F.lit("")).cast("binary"))
    rows = rows.select("row.doc_id", text_size(F.col("row.text")).alias("size"), crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    slots = number_slots(stored(rows, "shards"), ["doc_id", "text_crc32"])
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
