"""Stupid-backoff language-model scores of documents, from counts over the whole corpus.

Each document is scored with the n-gram counts of all *other* documents.  Documents are
grouped in chunks.  A chunk sends the hashes and counts of its distinct n-grams to
count tables partitioned by hash range; each table adds up the counts and sends back the
totals, which join the chunk's own n-grams and are summed per document.  A frequent
n-gram is one entry per chunk, so none can overload a table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.tables import read_table, stored
from retail_marts.llm.tokens import pair_hashes, word_hashes

ORDER = 3
BACKOFF = 0.4
CHUNK_BYTES = 8 << 20


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers byte plane by byte plane, compressed."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def ngrams(texts: pa.Array, order: int, bits: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each length up to ``order`` the hash of the n-gram that ends at each word; each word's text and place in it.

    Entries whose place is less than the length minus one have no such n-gram.
    """
    word, bounds = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found = [word]
    for _ in range(1, order):
        longer = np.zeros_like(word)
        longer[1:] = pair_hashes(found[-1][:-1], word[1:])
        found.append(longer)
    return [g >> np.uint64(64 - bits) for g in found], text, np.arange(len(word)) - bounds[text]


def _send(order: int, bits: int, tables: int):
    width = np.uint64(-(-(1 << bits) // tables))

    def run(chunk: pa.Table) -> pa.Table:
        grams, _, place = ngrams(chunk["text"].combine_chunks(), order, bits)
        keys, counts = np.unique(np.concatenate([g[place >= k] for k, g in enumerate(grams)]), return_counts=True)
        # Tables that none of the n-grams belong to get no row, however many tables there are.
        parts, starts = np.unique(keys // width, return_index=True)
        cuts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
        return pa.table({
            "chunk": pa.array(np.full(len(parts), chunk["chunk"][0].as_py())),
            "part": pa.array(parts.astype(np.int64)),
            "keys": pa.array([_pack(np.diff(keys[cut], prepend=np.uint64(0))) for cut in cuts], pa.binary()),
            "counts": pa.array([_pack(counts[cut]) for cut in cuts], pa.binary()),
        })

    return run


def _add_up(table: pa.Table) -> pa.Table:
    keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
    counts = np.concatenate([_unpack(c) for c in table["counts"].to_pylist()])
    _, entry = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(entry, counts).astype(np.uint64)[entry]
    back = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"chunk": table["chunk"], "part": table["part"], "totals": pa.array([_pack(b) for b in back], pa.binary())})


def _score(order: int, bits: int, backoff: float):
    def run(chunk: pa.Table, sent: pa.Table) -> pa.Table:
        grams, text, place = ngrams(chunk["text"].combine_chunks(), order, bits)
        rows = chunk.num_rows
        parts = sent.sort_by("part")["totals"].to_pylist()
        totals = np.concatenate([np.zeros(0, np.uint64), *map(_unpack, parts)]).astype(np.int64)
        found = [np.unique(gram[place >= k], return_inverse=True) for k, gram in enumerate(grams)]
        keys = np.sort(np.concatenate([distinct for distinct, _ in found]))
        keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
        others = []
        for k, (distinct, entry) in enumerate(found):
            _, own, times = np.unique(text[place >= k] * len(distinct) + entry, return_inverse=True, return_counts=True)
            count = np.zeros(len(text), np.int64)
            count[place >= k] = totals[np.searchsorted(keys, distinct)][entry] - times[own]
            others.append(count)
        # A word that no other text has counts as seen once, so that every score is finite.
        value, used = np.log(np.maximum(others[0], 1)), np.zeros(len(text), np.int64)
        for k in range(1, order):
            seen = np.flatnonzero(others[k])
            value[seen] = np.log(others[k][seen]) - np.log(others[k - 1][seen - 1])
            used[seen] = k
        value += math.log(backoff) * (np.minimum(place, order - 1) - used)
        return pa.table({
            "doc_id": chunk["doc_id"].cast(pa.int64()),
            "n_words": pa.array(np.bincount(text, minlength=rows)),
            "unigrams": pa.array(np.bincount(text[used == 0], minlength=rows)),
            "part_score": pa.array(np.bincount(text, value, rows)),
        })

    return run


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """Log score of every document under the n-gram counts of all other documents.

    A word scores the relative frequency of the longest n-gram, up to ``order`` words,
    that ends at it and that another document has, times ``backoff`` for each shorter
    length taken; a word that no other document has counts as seen once.  Words are split
    at white space, with A-Z lower-cased.  Returns one row per input row: doc_id, n_words,
    log_score (natural logarithm, summed) and perplexity.  A null or empty text has 0
    words, score 0 and a null perplexity.  Copies of a text are other documents.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    bits = min(64, 22 + size.bit_length())  # few n-grams share a hash at any corpus size
    chunked = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), "doc_id", F.col("text").cast("binary").alias("text"))
    sent = chunked.groupBy("chunk").applyInArrow(
        _send(order, bits, chunks), "chunk long, part long, keys binary, counts binary"
    )
    totals = sent.groupBy("part").applyInArrow(_add_up, "chunk long, part long, totals binary")
    scores = chunked.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        _score(order, bits, backoff), "doc_id long, n_words long, unigrams long, part_score double"
    )
    scores = stored(scores, "ngram-scores")
    words = scores.agg(F.sum("n_words")).first()[0] or 0
    log_score = F.col("part_score") - F.col("unigrams") * F.log(F.greatest(F.lit(words) - F.col("n_words"), F.lit(1)))
    return scores.select("doc_id", "n_words", log_score.alias("log_score")).withColumn(
        "perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words")))
    )


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Trigram stupid-backoff scores of all documents."""
    return score_documents(read_table(spark, folder, "documents"))
