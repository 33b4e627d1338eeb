"""Balance, groups of copies and slots of the shards."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_marts.llm import sharding


def test_items_go_where_the_dot_product_is_highest():
    shares = np.array([[0.9, 0.1], [0.1, 0.8], [0.7, 0.2], [0.2, 0.7]])
    found = sharding.pack(shares, 2)
    # The first two fit side by side; then the one heavy in the first dimension joins the second shard's rest.
    left, expected = np.ones((2, 2)), {}
    for item in sorted(range(4), key=lambda i: -shares[i].max()):
        expected[item] = max(range(2), key=lambda s: (left[s] @ shares[item], -s))
        left[expected[item]] -= shares[item]
    assert found.tolist() == [expected[i] for i in range(4)]


@pytest.fixture(scope="module")
def docs(make_docs, prose):
    texts = [(i, prose(5 + i % 60, i)) for i in range(3000)]
    texts += [(10_000 + i, "one text that a third of all rows hold") for i in range(1500)]
    texts += [(20_000 + i, prose(40, -1)) for i in range(30)]
    texts += [(30_000, None), (30_001, ""), (30_002, prose(900, 7)), (30_003, "ü"), (30_003, "ü")]
    return make_docs(texts).withColumn("shard", F.lit("clashes"))


def test_shards_are_even_and_keep_copies_together(docs):
    rows = sharding.assign_shards(docs, 8).collect()
    assert Counter(r.row.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    size, tokens, count, places = Counter(), Counter(), Counter(), defaultdict(set)
    for r in rows:
        size[r.shard] += len((r.row.text or "").encode()) + 16
        tokens[r.shard] += len((r.row.text or "").split())
        count[r.shard] += 1
        places[r.row.text or ""].add(r.shard)
    for of in (size, tokens, count):
        assert len(of) == 8 and max(of.values()) - min(of.values()) < 0.05 * sum(of.values()) / 8
    split = {text: found for text, found in places.items() if len(found) > 1}
    assert list(split) == ["one text that a third of all rows hold"]


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_AT_ONCE", 10)
    rows = spark.range(500).select((F.col("id") % 7).cast("int").alias("shard"), F.col("id").alias("doc_id"))
    slots = defaultdict(list)
    for r in sharding.number_slots(rows, ["doc_id"]).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_written_shards_hold_every_row(spark, docs, workdir):
    path = os.path.join(workdir, "shards")
    sharding.write_shards(docs.drop("shard"), path, 4)
    back = spark.read.parquet(path)
    assert back.select("shard").distinct().count() == 4
    assert back.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).isEmpty() and back.count() == docs.count()


def test_empty_table(make_docs):
    assert sharding.assign_shards(make_docs({})).count() == 0
