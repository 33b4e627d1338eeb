"""Resampling a corpus towards the distribution of a target text collection.

Both corpora are counted in hashed features (runs of one to three words).  The log ratio of
their frequencies gives each feature a gain, kept in one array, and a document's weight is
the sum over its features.  Gumbel noise on the weights and a cut at a fixed share of the
documents then draw a sample without replacement.  The cut is found without sorting the
corpus: each partition reports the median of its remaining keys, the median of these
medians, weighted by how many keys stand behind each, discards at least a quarter of all
keys, and so on until the exact key is found.  Only the winners are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.tables import read_table, stored
from retail_marts.llm.tokens import portions, text_bytes
from retail_marts.operators.ranking import global_position

BUCKETS = 10_000
SCALE = 1000  # gains and scores are whole thousandths
PERCENT = 5  # of the eligible documents that are drawn
MIN_WORDS = 20  # of a document that can be drawn
SEED = 42
WORDS_AT_ONCE = 1 << 18
LONG_WORD = 64  # bytes; the few longer words are hashed one by one

# Letters, digits and all bytes above ASCII make words; A-Z count as a-z, other bytes as 0.
_FOLDED = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()], np.uint8)


def _crc_steps() -> np.ndarray:
    """How the CRC-32 register changes with each byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC = _crc_steps()


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The folded bytes of all texts; start, length and text of every word."""
    data, offsets = text_bytes(texts)
    data = _FOLDED[data]
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    starts = np.flatnonzero(begins)
    return data, starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(offsets, starts, "right") - 1


def _crc_words(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each CRC-32 of ``crc`` continued over the bytes of one word."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    long = int(np.searchsorted(-sizes, -LONG_WORD))
    state = ~crc[order]
    for at in range(int(sizes[long]) if long < len(sizes) else 0):
        some = slice(long, int(np.searchsorted(-sizes, -at)))
        state[some] = _CRC[(state[some] ^ data[starts[some] + at]) & 255] ^ (state[some] >> 8)
    found = np.empty_like(crc)
    found[order] = ~state
    for i, start, size in zip(order[:long], starts[:long], sizes[:long]):
        found[i] = zlib.crc32(data[start : start + size], int(crc[i]))
    return found


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and bucket of every run of one to three words, in pieces of bounded size."""
    data, starts, sizes, text = _words(texts)
    for at in range(0, len(starts), WORDS_AT_ONCE):
        low = max(0, at - 2)  # runs that end here can begin two words earlier
        start, size, of = (x[low : at + WORDS_AT_ONCE] for x in (starts, sizes, text))
        new = at - low
        crc = np.zeros(len(start), np.uint32)
        for before in range(3):
            crc = _crc_words(crc, data, start[before:], size[before:])
            # What crosses from one text into the next is no feature.
            kept = of[before:] == of[: len(of) - before]
            kept[: max(0, new - before)] = False
            yield of[before:][kept], (crc[kept] % BUCKETS).astype(np.int64)
            spaced = ~crc[:-1]
            crc = ~(_CRC[(spaced ^ 32) & 255] ^ (spaced >> 8))


def count_features(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts (column ``text``)."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for low, high in portions(batch["text"]):
                for _, bucket in features(batch["text"][low:high]):
                    total += np.bincount(bucket, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[found[0].to_numpy()] = found[1].to_numpy()
    return total


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one occurrence of each bucket adds to a document's weight."""
    ratio = (target + 1) * (int(raw.sum()) + BUCKETS) / ((raw + 1) * (int(target.sum()) + BUCKETS))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row."""

    def score(batches):
        for batch in batches:
            n_words, n_features, weight = (np.zeros(len(batch), np.int64) for _ in range(3))
            for low, high in portions(batch["text"]):
                for nr, (text, bucket) in enumerate(features(batch["text"][low:high])):
                    size = high - low
                    n_words[low:high] += np.bincount(text, minlength=size) * (nr % 3 == 0)
                    n_features[low:high] += np.bincount(text, minlength=size)
                    # Exact in doubles: sums stay far below 2^53.
                    weight[low:high] += np.bincount(text, gain[bucket], size).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (n_words, n_features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths that depends on doc_id and ``seed`` only."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(even)))


def _key(rank: Column | int, doc: Column | int) -> Column:
    """Keys in this order: the highest score first, then the smallest doc_id."""
    whole = lambda x: (x if isinstance(x, Column) else F.lit(x)).cast("long")
    return F.struct(whole(rank).alias("rank"), whole(doc).alias("doc"))


def _middle(rank: np.ndarray, doc: np.ndarray) -> tuple[int, int | None, int | None]:
    """How many keys there are, and the lower median of them."""
    if not len(rank):
        return 0, None, None
    middle = np.lexsort((doc, rank))[(len(rank) - 1) // 2]
    return len(rank), int(rank[middle]), int(doc[middle])


def _medians(keys: DataFrame, pivot: tuple[int, int]) -> list[list[tuple[int, int, int]]]:
    """Of each partition the keys below, at and above ``pivot``: their number and median."""

    def split(batches):
        held = [(b["rank"].to_numpy(), b["doc"].to_numpy()) for b in batches]
        rank, doc = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*held)) if held else (np.zeros(0, np.int64),) * 2
        below = (rank < pivot[0]) | (rank == pivot[0]) & (doc < pivot[1])
        same = (rank == pivot[0]) & (doc == pivot[1])
        found = [(side, *_middle(rank[part], doc[part])) for side, part in enumerate((below, same, ~below & ~same))]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["side", "n", "rank", "doc"])

    sides = [[], [], []]
    for row in keys.mapInArrow(split, "side long, n long, rank long, doc long").where("n > 0").collect():
        sides[row.side].append((row["rank"], row.doc, row.n))
    return sides


def kth_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The k-th smallest key (rank, doc) of ``keys``, k from 1, by medians of partition medians."""
    pivot, held = (np.iinfo(np.int64).max,) * 2, None
    while True:
        below, same, above = _medians(keys, pivot)
        less, equal = (sum(n for *_, n in side) for side in (below, same))
        if less < k <= less + equal:
            return pivot
        low = k <= less
        remain = below if low else above
        k -= 0 if low else less + equal
        key, at = _key(F.col("rank"), F.col("doc")), _key(*pivot)
        keys = keys.where(key < at if low else key > at)
        left = sum(n for *_, n in remain)
        if held and left * 8 <= held:
            keys, held = stored(keys, "remaining-keys"), left
        held = held or left
        passed = 0
        for rank, doc, n in sorted(remain):
            passed += n
            if 2 * passed >= left:
                pivot = rank, doc
                break


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Weight, noisy score and rank in the sample of every row: doc_id, n_features, weight, score, rank.

    ``docs`` needs an integer doc_id and text, ``target`` text; other columns are ignored.
    Drawn are ``percent`` of the rows with at least ``min_words`` words, rounded down; the
    others have no rank.  Null and empty texts have no features and weight 0.  Equal scores
    go by doc_id, null doc_ids last; repeated rows take a place each.
    """
    gain = gains(count_features(docs), count_features(target))
    scored = stored(weigh(docs, gain).withColumn("score", F.col("weight") + noise(seed)), "weighted-documents")
    columns = ["doc_id", "n_features", "weight", "score"]
    key = _key(-F.col("score"), F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    keys = scored.where(F.col("n_words") >= min_words).select(key.alias("key")).select("key.*")
    k = keys.count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select(*columns, unranked)
    won = (F.col("n_words") >= min_words) & (key <= _key(*kth_key(keys, k)))
    winners = global_position(scored.where(won), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    # Repeated rows at the cut can be more than there are places.
    winners = winners.select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))
    return winners.union(scored.where(~won).select(*columns, unranked))


def sample(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The drawn rows of ``docs``, whole; settings as for :func:`resample`."""
    drawn = resample(docs, target, **settings).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi")


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are most like the benchmark texts, with some chance for all others."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
