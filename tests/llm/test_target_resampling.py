"""Weights and draws against plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retail_marts.llm import target_resampling as resampling


def buckets(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    runs = (" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def expected(docs, target, percent=5, min_words=20):
    raw, aim = (sum((buckets(t)[1] for t in texts), Counter()) for texts in ([t for _, t in docs], target))
    s, t = raw.total() + 10_000, aim.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * s / ((raw[b] + 1) * t)))
    rows, ranked = [], []
    for doc, text in docs:
        words, found = buckets(text)
        weight = sum(n * gain(b) for b, n in found.items())
        h = int(sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc, found.total(), weight, score))
        if words >= min_words:
            ranked.append((-score, doc))
    place = {doc: nr for nr, (_, doc) in enumerate(sorted(ranked)[: len(ranked) * percent // 100], 1)}
    return sorted((*row, place.get(row[0])) for row in rows)


def test_matches_plain_python(spark, make_docs, prose, monkeypatch):
    docs = [(i, prose(12 + i % 40, i).replace(" ", " Ünd-", i % 3)) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "..."), (903, "x" * 300 + " y"), (904, prose(20_000, 3)), (905, "a"), (906, "A b\nc4")]
    target = [prose(30, 1000 + i) for i in range(9)] + [None]
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", 700)
    for percent in (5, 40):
        found = resampling.resample(make_docs(docs).withColumn("score", F.lit("clashes")), aim, percent=percent)
        assert sorted(map(tuple, found.collect())) == expected(docs, target, percent)
    assert {r.doc_id for r in resampling.sample(make_docs(docs), aim).collect()} == {r[0] for r in expected(docs, target) if r[4]}


def test_texts_do_not_run_into_each_other():
    texts = pa.array(["one", "two three", None, "four"])
    assert sorted(text for texts_, _ in resampling.features(texts) for text in texts_) == [0, 1, 1, 1, 3]


@pytest.mark.parametrize("size", [1, 2, 57, 3000])
def test_selection_finds_every_kind_of_key(spark, size):
    draw = random.Random(size)
    keys = [(draw.randrange(-9, 9), draw.randrange(50)) for _ in range(size)]
    table = spark.createDataFrame(keys, "rank long, doc long").repartition(5)
    for k in {1, 1 + size // 2, size}:
        assert resampling.kth_key(table, k) == sorted(keys)[k - 1]


def test_repeated_rows_and_empty_tables(make_docs, prose):
    same = make_docs([(1, prose(30, 1))] * 50)
    assert sorted(r["rank"] for r in resampling.resample(same, same, percent=10).collect() if r["rank"]) == [1, 2, 3, 4, 5]
    assert resampling.resample(make_docs({}), make_docs({})).count() == 0
