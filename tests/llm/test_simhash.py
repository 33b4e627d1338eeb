"""Fingerprints and components against a plain comparison of all pairs."""

from __future__ import annotations

import re

import xxhash

from retail_marts.llm.components import connected_components
from retail_marts.llm.simhash import link_fingerprints, near_duplicates


def expected(texts, shingle=3, radius=3):
    bits = {}
    for i, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "").encode())
        parts = [b" ".join(words[j : j + shingle]) for j in range(len(words) - shingle + 1)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        bits[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return {i: (f"{bits[i]:016x}", component) for i, component in reach(bits, radius).items()}


def reach(bits, radius):
    label = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            least = min(label[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= radius)
            changed |= least < label[i]
            label[i] = min(label[i], least)
    return label


def test_same_as_comparing_all_pairs(make_docs, prose):
    texts = {i: prose(150, i) for i in range(40)}
    for i in range(40, 70):  # near copies: one word of a long text differs
        texts[i] = texts[i % 5].replace("kan", "new", 1 + i % 3)
    texts |= {70: None, 71: "", 72: " \t\n", 73: "One", 74: "one", 75: "É two", 76: "é two", 77: "word " * 30_000}
    found = near_duplicates(make_docs(texts).withColumnRenamed("lang", "bits")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == expected(texts)


def test_repeated_rows_and_empty_table(make_docs):
    rows = near_duplicates(make_docs([(3, "a b c d"), (3, "a b c d"), (2, "a b c d")])).collect()
    assert [r.component_id for r in rows] == [2, 2, 2]
    assert near_duplicates(make_docs({})).count() == 0


def test_links_join_chains_across_tiles(spark):
    bits = {i: (1 << i) - 1 for i in range(0, 63, 3)}  # neighbours differ by three bits, all others by more
    table = spark.createDataFrame(list(zip(bits.values(), bits)), "bits long, doc long")
    labels = connected_components(link_fingerprints(table, 3)).collect()
    assert {(r.node, r.component) for r in labels} == {(i, 0) for i in range(3, 63, 3)}
    apart = link_fingerprints(table.where("doc % 2 = 0"), 3)
    assert apart.count() == 0
