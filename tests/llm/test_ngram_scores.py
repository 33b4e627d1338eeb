"""Stupid-backoff scores against a dictionary of counts."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from retail_marts.llm.ngram_scores import score_documents


def expected(texts, order=3, backoff=0.4):
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    grams = {i: Counter(tuple(w[a : a + k]) for k in range(1, order + 1) for a in range(len(w) - k + 1)) for i, w in words.items()}
    total, size = sum(grams.values(), Counter()), sum(map(len, words.values()))
    scores = {}
    for i, w in words.items():
        others, score = total.copy(), 0.0
        others.subtract(grams[i])
        for at in range(len(w)):
            longest = min(order, at + 1)
            for k in range(longest, 0, -1):
                gram = tuple(w[at - k + 1 : at + 1])
                if k > 1 and others[gram]:
                    score += math.log(others[gram] / others[gram[:-1]])
                    break
                if k == 1:
                    score += math.log(max(others[gram], 1) / max(1, size - len(w)))
                else:
                    score += math.log(backoff)
        scores[i] = score
    return scores


@pytest.mark.parametrize("order", [1, 2, 3])
def test_same_as_counting_in_a_dictionary(make_docs, prose, order):
    texts = {i: prose(40, i) for i in range(30)} | {30: prose(40, 1), 31: None, 32: "", 33: "Unheard", 34: "KAN  kan\nmo " * 20}
    found = {r.doc_id: r for r in score_documents(make_docs(texts), order).collect()}
    for i, score in expected(texts, order).items():
        assert found[i].log_score == pytest.approx(score, abs=1e-6), i
    assert found[31].n_words == 0 and found[31].log_score == 0 and found[31].perplexity is None


def test_many_chunks_give_the_same_scores(make_docs, prose, monkeypatch):
    docs = make_docs({i: prose(60, i) for i in range(40)}).withColumnRenamed("source", "chunk")
    once = {r.doc_id: round(r.log_score, 6) for r in score_documents(docs).collect()}
    monkeypatch.setattr("retail_marts.llm.ngram_scores.CHUNK_BYTES", 2000)
    assert {r.doc_id: round(r.log_score, 6) for r in score_documents(docs).collect()} == once


def test_lone_document_and_empty_table(make_docs):
    assert score_documents(make_docs({1: "a b"})).first().n_words == 2
    assert score_documents(make_docs({})).count() == 0
