"""Line deduplication against a dictionary of line owners."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_marts.llm.line_dedup import LineRuns, drop_repeated_lines


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(texts):
    owner = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), i), i)
    found = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        found.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found)


def test_same_as_a_dictionary_of_owners(make_docs, prose):
    shared = ["A shared passage here", "  a SHARED passage here\t", "short", "É accented line", "é accented line", ""]
    texts = [(i, "\n".join([prose(5, i), shared[i % 6], prose(4, i % 7), shared[(i + 1) % 6], ""])) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "\n"), (63, "A shared passage here"), (64, "twice in one text\n" * 3)]
    texts += [(65, "own line of many\n" + "x" * 50_000), (5, texts[5][1]), (64, "twice in one text\nanother long line")]
    rows = drop_repeated_lines(make_docs(texts).withColumnRenamed("lang", "lines")).collect()
    assert sorted((r.row.doc_id, r.n_lines, r.n_dropped, r.kept) for r in rows) == expected(texts)


def test_empty_table_and_null_ids(make_docs):
    assert drop_repeated_lines(make_docs({})).count() == 0
    rows = drop_repeated_lines(make_docs([(None, "a line of some length"), (7, "a line of some length")])).collect()
    assert {r.row.doc_id: r.n_dropped for r in rows} == {None: 1, 7: 0}


def test_runs_are_merged_into_levels(spark):
    runs = LineRuns(fan_in=2)
    for batch in range(5):
        lines = spark.range(10 * batch, 10 * batch + 15).select(F.col("id").alias("h1"), F.col("id").alias("h2"), F.lit(batch).alias("doc_id"))
        runs.add(lines)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    rows = [r for run in runs.runs() for r in run.collect()]
    assert sorted((r.h1, r.owner) for r in rows) == [(i, max(0, (i - 5) // 10)) for i in range(55)]
