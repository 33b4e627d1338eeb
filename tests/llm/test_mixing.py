"""Budgets over the tree of sources, and the documents taken for them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from retail_marts.llm import mixing


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("head", "en", "a", 100), ("head", "en", "b", 1000), ("head", "de", "a", 1000), ("tail", "en", "c", 50), ("tail", None, "d", 10)],
        "domain string, lang string, source string, tokens long",
    )
    take = lambda budget, weights: {(r.domain, r.lang, r.source): r["take"] for r in mixing.share_budget(leaves, budget, weights, 1).collect()}
    even = take(800, {})  # tail has 60 of its 400; head's 740 go half to each language, and a's shortage to b
    assert even == pytest.approx({
        ("head", "en", "a"): 100, ("head", "en", "b"): 270, ("head", "de", "a"): 370, ("tail", "en", "c"): 50, ("tail", None, "d"): 10,
    })
    assert sum(take(9999, {}).values()) == pytest.approx(2160)
    weighted = take(100, {"domain": {"head": 3.0, "tail": 1.0}, "lang": {"en": 1.0, "de": 0.0}, "source": {"a": 1.0, "b": 1.0}})
    assert weighted["head", "de", "a"] == 0 and weighted["head", "en", "a"] == pytest.approx(37.5)


@pytest.fixture(scope="module")
def corpus(make_docs, prose):
    hub = make_docs({i: prose(10 + i % 9, i) for i in range(600)}, source="hub")
    small = make_docs({i: prose(10 + i % 9, i) for i in range(1000, 1060)}, source="small")
    odd = make_docs([(2000, None), (2001, ""), (2002, "one two"), (2002, "one two")], lang=None, source=None)
    return hub.union(small).union(odd)


def test_documents_meet_the_budget(corpus):
    rows = mixing.mix(corpus.withColumnRenamed("n_chars", "copies"), 4000, {"source": {"hub": 1.0, "small": 1.0}}, 3).collect()
    taken, have = defaultdict(int), defaultdict(int)
    for r in rows:
        taken[r.row.source] += r.n_tokens * r.copies
        have[r.row.source] += r.n_tokens
        assert 0 <= r.copies <= 3
    assert len(rows) == 664
    assert taken["small"] == 3 * have["small"] or taken["small"] > 1300
    assert 3900 <= sum(taken.values()) <= 4000


def test_the_seed_sets_the_order(corpus):
    chosen = lambda seed: {r.row.doc_id for r in mixing.mix(corpus, 2000, {}, 1, seed).where("copies > 0").collect()}
    assert chosen(1) == chosen(1) != chosen(2)


def test_empty_table(make_docs):
    assert mixing.mix(make_docs({})).count() == 0
