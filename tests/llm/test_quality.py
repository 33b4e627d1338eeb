"""The quality classifier: held-out accuracy, whole results, odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_marts.llm import quality


def corpus(prose):
    clean = {i: prose(20 + i % 50, i) for i in range(2000)}
    junk = {i: " | ".join(prose(30, i).upper().split()) + " !!" for i in range(2000, 2200)}
    junk |= {i: "again " * 40 for i in range(2200, 2300)}
    return clean, junk


def test_held_out_documents_are_told_apart(spark, make_docs, prose):
    clean, junk = corpus(prose)
    labels = spark.createDataFrame([(i, i in clean) for i in clean | junk if i % 2], "doc_id long, good boolean")
    docs = make_docs(clean | junk | {9000: None, 9001: ""})
    scores, keep = quality.score_documents(docs, labels)
    kept = {r.doc_id: r.kept for r in scores.collect()}
    assert len(kept) == 2302 and kept[9000] and kept[9001]
    assert sum(kept[i] for i in clean if i % 2 == 0) >= 970
    assert sum(kept[i] for i in junk if i % 2 == 0) <= 3
    assert {r.doc_id for r in docs.where(keep).collect()} == {i for i, k in kept.items() if k}


def test_without_labels_everything_is_kept(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, good boolean")
    assert quality.score_documents(make_docs({1: "a", 2: None}), none)[0].where("kept").count() == 2


def test_kth_largest_with_ties(spark):
    keys = [-(1 << 40), -5, -5, 0, 7, 7, 7, 1 << 50]
    table = spark.createDataFrame([(k,) for k in keys], "key long")
    assert [quality._kth_largest(table, k) for k in range(1, 9)] == sorted(keys, reverse=True)


def test_noise_follows_the_seed(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"))
    one, two = (rows.select(quality.noisy_weight(F.lit(0.0), s).alias("key")).agg(F.sum("key")).first()[0] for s in (1, 2))
    assert one != two
