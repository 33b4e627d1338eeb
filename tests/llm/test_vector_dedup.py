"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np

from retail_marts.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<double>, label int"


def expected(rows):
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    links = {i: {j for j in units if j != i and len(units[j]) == len(units[i]) and units[i] @ units[j] >= 0.9} for i in units}
    label = {i: i for i in units}
    changed = True
    while changed:
        changed = False
        for i in units:
            least = min([label[i], *(label[j] for j in links[i])])
            changed, label[i] = changed or least < label[i], least
    return {i: (len(links[i]), label[i], label[i] == i) for i in units}


def test_same_as_all_cosines(spark, monkeypatch):
    for name, value in {"LIST_ROWS": 40, "SLICE_ROWS": 30, "VISITORS": 300, "CODES": 16}.items():
        monkeypatch.setattr(vector_dedup, name, value)
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=32).tolist()) for i in range(300)]
    for i in range(300, 500):  # neighbours on both sides of the limit
        near = np.array(rows[i % 60][1])
        rows.append((i, (near / np.linalg.norm(near) + draw.normal(size=32) * draw.uniform(0, 0.12)).tolist()))
    rows += [(i, rows[7][1]) for i in range(500, 530)] + [(530, (np.array(rows[8][1]) * 1e-9).tolist()), (531, [1.0, 2.0]), (532, [2.0, 4.0])]
    odd = [(600, None), (601, [0.0] * 32), (602, [float("nan")] * 32), (603, [1.0, None]), (604, [float("inf"), 1.0]), (605, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(table).collect()}
    want = expected(rows)
    assert {found[i] for i, _ in odd} == {(0, i, True) for i, _ in odd}
    total, reached = (sum(v[i][0] for i in want) for v in (want, found))
    assert total >= reached >= 0.999 * total
    assert sum(found[i] == want[i] for i in want) >= 0.995 * len(want)


def test_empty_table_and_repeated_rows(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = vector_dedup.near_vectors(spark.createDataFrame([(1, [1.0, 0.0], 0)] * 2 + [(2, None, 1)] * 2, SCHEMA)).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 1, True)] * 2 + [(2, 0, 2, True)] * 2
