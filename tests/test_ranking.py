"""Distributed positions against a plain sort of the same rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retail_marts.operators.ranking import global_position, position_within, top_k


def _data(spark, n=2000, groups=5, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice([None, *range(groups)]), rnd.randint(0, 50)) for i in range(n)]
    # A third of all rows in one group, as a hot key would be.
    rows += [(n + i, 0, rnd.randint(0, 50)) for i in range(n // 2)]
    return rows, spark.createDataFrame(rows, "id long, g int, v int").repartition(7)


def test_global_position_matches_sorted_order(spark):
    rows, df = _data(spark)
    got = {r.id: r.pos for r in global_position(df, [F.col("v").desc(), F.col("id").asc()], "pos").collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])))}
    assert got == want


def test_position_within_groups_with_null_group(spark):
    rows, df = _data(spark)
    got = {r.id: r.pos for r in position_within(df, ["g"], [F.col("v").asc(), F.col("id").asc()], "pos").collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted([r for r in rows if r[1] == g], key=lambda r: (r[2], r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == want


def test_top_k_keeps_k_rows_with_ranks(spark):
    rows, df = _data(spark)
    got = [(r.id, r.rank) for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 5).orderBy("rank").collect()]
    want = [(r[0], i + 1) for i, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[0]))[:5])]
    assert got == want
