"""SimHash near-duplicates: exact Hamming-distance links between 64-bit fingerprints.

Equal fingerprints are merged first.  The others are laid out in tiles by the number of
one bits in each 16-bit quarter.  Two fingerprints within ``radius`` bits have quarter
counts that differ by at most ``radius`` in total, so only such pairs of tiles are
compared, with exclusive-or and bit counts on whole arrays; no link is lost.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.llm.components import connected_components, roots, unite
from retail_marts.llm.tables import read_table, stored

SEED = 42
QUARTERS = 4
BLOCK = 1 << 20  # comparisons held in memory at once
GROUP_ROWS = 1 << 20  # fingerprints a comparing task holds
VISITORS = 1 << 24  # distinct fingerprints per slice of visitors


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles; zero without words."""
    words = text.lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK // 64):
        ones += np.unpackbits(hashes[at : at + BLOCK // 64].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits) of every row of ``docs``; a null text has no words."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        found = (fingerprint(text.as_py() or b"", shingle) for text in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return docs.select("doc_id", bits(F.col("text").cast("binary")).alias("bits"))


def _near(radius: int) -> list[list[int]]:
    """Steps between tiles to compare, each pair of tiles once, the own tile included."""
    steps = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    return [list(s) for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]


def _compare(radius: int):
    def run(table: pa.Table) -> pa.Table:
        tile, bits, doc, visits = (table[c].to_numpy() for c in ("tile", "bits", "doc", "visits"))
        bits = bits.view(np.uint64)
        nodes, node = np.unique(doc, return_inverse=True)
        parent = np.arange(len(nodes))
        order = np.lexsort((visits, tile))
        cuts = np.flatnonzero(np.diff(tile[order])) + 1
        for rows in np.split(order, cuts):
            guests, own = rows[visits[rows]], rows[~visits[rows]]
            for at in range(0, len(own), 1024):
                some = own[at : at + 1024]
                for start in range(0, len(guests), BLOCK // 1024):
                    guest = guests[start : start + BLOCK // 1024]
                    i, j = np.nonzero(np.bitwise_count(bits[guest][:, None] ^ bits[some]) <= radius)
                    unite(parent, node[guest[i]], node[some[j]])
        root = roots(parent, np.arange(len(nodes)))
        linked = root != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[root[linked]]})

    return run


def link_fingerprints(found: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect what lies within ``radius`` bits; ``found``: (bits, doc), bits distinct.

    A task returns a spanning forest of the links it finds, never all pairs.
    """
    count = found.count()
    slices = 1 + count // VISITORS
    quarter = [F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(0xFFFF)) for i in range(QUARTERS)]
    tiled = found.select("bits", "doc", *(q.alias(f"q{i}") for i, q in enumerate(quarter)))
    code = lambda parts: sum((p * (17**i) for i, p in enumerate(parts)), F.lit(0)).cast("int").alias("tile")
    own = tiled.select(
        code([F.col(f"q{i}") for i in range(QUARTERS)]), "bits", "doc", F.lit(False).alias("visits"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
    )
    steps = F.array(*(F.array(*map(F.lit, s)) for s in _near(radius)))
    moved = tiled.withColumn("step", F.explode(steps)).select(
        "bits", "doc", *((F.col(f"q{i}") + F.col("step")[i]).alias(f"q{i}") for i in range(QUARTERS))
    )
    inside = F.expr(" and ".join(f"q{i} between 0 and 16" for i in range(QUARTERS)))
    guests = moved.where(inside).select(
        code([F.col(f"q{i}") for i in range(QUARTERS)]), "bits", "doc", F.lit(True).alias("visits"),
        F.pmod(F.xxhash64("bits"), F.lit(slices)).cast("int").alias("slice"),
    )
    # At most 17^4 tiles exist, whatever the input.
    guests = guests.join(F.broadcast(own.select("tile").distinct()), "tile", "left_semi")
    groups = 1 + count * len(_near(radius)) // GROUP_ROWS
    rows = own.unionByName(guests).withColumn("part", F.pmod(F.xxhash64("tile"), F.lit(groups)))
    return rows.groupBy("part", "slice").applyInArrow(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, fingerprint (16 hexadecimal digits), component_id (the
    smallest doc_id that can be reached over links of at most ``radius`` bits).
    Texts without words (null, empty, blank) share the fingerprint zero.  Rows that
    repeat a doc_id count as one document with several texts.  An empty table gives an
    empty result.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    found = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("doc")), "distinct-fingerprints")
    links = link_fingerprints(found.where("doc is not null"), radius)
    labels = connected_components(links)
    component = found.join(labels, found.doc == labels.node, "left").select(
        "bits", F.coalesce("component", "doc").alias("component_id")
    )
    return prints.join(component, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_representatives(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its component, repeated rows once."""
    kept = near_duplicates(docs, shingle, radius).where("doc_id <=> component_id").select(F.col("doc_id").alias("_doc"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_id"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi")
    again = F.row_number().over(Window.partitionBy("doc_id", "text_id").orderBy("doc_id"))
    return rows.withColumn("again", again).where("again = 1").select("row.*")


def simhash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, three bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
