"""The manifest against a hash tree built by hand."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from retail_marts.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.fixture(scope="module")
def docs(make_docs, prose):
    one = make_docs({i: prose(3, i) for i in range(21)}, lang="en")
    odd = make_docs([(5, None), (3, ""), (3, ""), (None, "über"), (-4, "x" * 100_000)], lang=None, source=None)
    return one.union(odd).union(make_docs({7: "seul"}, lang="fr")).withColumn("root", F.lit("clashes"))


@pytest.mark.parametrize("levels", [2, 12])
def test_tree_and_proofs(docs, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = docs.collect()
    subroots = {}
    for lang in (None, "en", "fr"):
        mine = sorted(((r.doc_id is not None, r.doc_id or 0, leaf_of(r)) for r in rows if r.lang == lang))
        subroots[lang] = root_of([leaf for *_, leaf in mine])
    found = merkle.manifest(docs, {"n_chars": F.when(F.col("doc_id") == 4, -1).otherwise(F.col("n_chars"))}).collect()
    assert sorted(r.leaf for r in found) == sorted(map(leaf_of, rows))
    langs = {leaf_of(r): r.lang for r in rows}
    for r in found:
        assert r.root == root_of(list(subroots.values())) == merkle.fold(r.leaf, r.proof, r.sides)
        assert r.subroot == subroots[langs[r.leaf]]
        assert (r.folded_root == r.root) == (r.doc_id != 4)


def test_one_row_and_none(make_docs):
    (row,) = merkle.manifest(make_docs({1: "alone"})).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and not row.proof
    assert merkle.manifest(make_docs({})).count() == 0
