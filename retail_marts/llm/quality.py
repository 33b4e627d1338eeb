"""Quality classifier by importance resampling with hashed n-gram models.

Two generative models of hashed words, marks and pairs of them are counted on labelled
rows: one of target text, one of raw text (targets and rejects alike).  A document's log
weight is its log probability under the first minus that under the second.  Gumbel noise
on the log weights and a top-k cut then resample the corpus without replacement.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.tables import read_table, stored
from retail_marts.llm.tokens import WORDS_AND_MARKS, pair_hashes, portions, word_hashes

FEATURES = 1 << 18  # size of both models, whatever the corpus
LABELLED_ROWS = 20_000  # the models are fitted on about so many labelled rows at most
TEMPERATURE = 0.25  # scale of the Gumbel noise; 0 keeps exactly the k heaviest documents
LOST_TARGETS = 0.002  # share of target documents that the choice of k may give up
SEED = 17
STEPS = 1 << 20  # steps per unit of the noisy log weights that are compared
AGAIN = np.uint64(1)  # stands for any word that follows itself


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, marks and pairs of all texts, and the text that each comes from."""
    word, bounds = word_hashes(texts, WORDS_AND_MARKS, fold=False)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pair = np.where(word[:-1] == word[1:], AGAIN, pair_hashes(word[:-1], word[1:]))
    inside = text[:-1] == text[1:]
    hashes = np.concatenate([word, pair[inside]])
    return (hashes % np.uint64(FEATURES)).astype(np.int64), np.concatenate([text, text[1:][inside]])


def log_weight(ratio: np.ndarray) -> object:
    """A column function: the sum of ``ratio`` over a text's features; 0 for a text without words."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for low, high in portions(texts):
            feature, text = features(texts[low:high])
            found.append(np.bincount(text, ratio[feature], high - low))
        return pa.array(np.concatenate(found))

    return weigh


def _counts(sample: DataFrame) -> np.ndarray:
    """Counts of all features in rejected (row 0) and target documents (row 1) of a bounded sample."""

    def count(batches):
        total = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            good = batch["good"].to_numpy(zero_copy_only=False).astype(np.int64)
            for low, high in portions(batch["text"]):
                feature, text = features(batch["text"][low:high])
                total += np.bincount(good[low:high][text] * FEATURES + feature, minlength=2 * FEATURES).reshape(2, -1)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], ["feature", "bad", "good"])

    found = sample.mapInArrow(count, "feature long, bad long, good long").groupBy("feature").sum("bad", "good")
    feature, *counts = (found.toArrow()[i].to_numpy() for i in range(3))  # a row per feature at most
    total = np.zeros((2, FEATURES))
    total[:, feature] = counts
    return total


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> tuple[np.ndarray, float] | None:
    """Log ratio of each feature, and the log weight that all but a few target documents reach.

    ``labels``: doc_id, good (boolean).  About ``rows`` labelled documents, drawn by a
    hash of doc_id, are used; three quarters of them for the models, the others to place
    the cut.  None without both target and rejected documents.
    """
    labels = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    share = min(1.0, rows / max(1, labels.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 20)) / (1 << 20)
    picked = labels.where(draw < share)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
    check = F.pmod(F.xxhash64("doc_id", F.lit(SEED + 1)), F.lit(4)) == 0
    sample = stored(sample.select("text", "good", check.alias("check")), "labelled-texts")
    bad, good = _counts(sample.where("not check"))
    if not bad.any() or not good.any():
        return None
    log = lambda counts: np.log((counts + 1) / (counts + 1).sum())
    ratio = log(good) - log(bad + good)
    reached = sample.where("check and good").select(log_weight(ratio)("text").alias("w"))
    cut = reached.agg(F.percentile("w", F.lit(LOST_TARGETS))).first()[0]
    return ratio, min(0.0, cut or 0.0)


def _kth_largest(keys: DataFrame, k: int) -> int:
    """The k-th largest of a long column ``key``, found by counting leading bits, then the next."""
    found = 0
    for bits in (36, 24, 12, 0):
        inside = keys if bits == 36 else keys.where(F.shiftright("key", bits + 12) == found)
        counts = inside.groupBy(F.shiftright("key", bits).alias("head")).count().orderBy(F.desc("head")).collect()
        for head, count in counts:
            found = head
            if k <= count:
                break
            k -= count
    return found


def noisy_weight(weight: Column, seed: int = SEED) -> Column:
    """Log weight plus Gumbel noise that depends on doc_id and ``seed`` only, as a whole number of steps."""
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    return F.round((weight - F.log(-F.log(even)) * TEMPERATURE) * STEPS).cast("long")


def score_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Column]:
    """(doc_id, log_weight, kept) of every document, and the condition under which a row of ``docs`` is kept.

    k is the number of documents in the whole corpus whose log weight reaches the cut of
    :func:`fit`; documents tied at the k-th place are all kept.  Null and empty texts weigh
    0 and so count as ordinary.  Without labels of both kinds all documents are kept.
    """
    model = fit(docs, labels)
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("log_weight"), F.lit(True).alias("kept")), F.lit(True)
    ratio, cut = model
    weigh = log_weight(ratio)
    scores = stored(docs.select("doc_id", weigh("text").alias("log_weight")), "quality")
    keys = scores.select("log_weight", noisy_weight(F.col("log_weight")).alias("key"))
    k = keys.where(F.col("log_weight") >= cut).count()
    least = _kth_largest(keys, k) if k else math.inf
    kept = lambda weight: noisy_weight(weight) >= F.lit(least)
    return scores.withColumn("kept", kept(F.col("log_weight"))), kept(weigh("text"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Log weight of every document, and whether resampling keeps it."""
    return score_documents(read_table(spark, folder, "documents"), quality_labels(spark, folder))[0]
