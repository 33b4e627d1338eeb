"""The pipeline from raw documents to token ids."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect_in_order(spark, make_docs, prose, workdir):
    texts = {i: prose(40, i) + f"\nline {i} of its own" for i in range(500)}
    texts |= {i: " | ".join(prose(30, i).upper().split()) + " !!" for i in range(500, 560)}  # junk
    texts |= {i: texts[i - 600] for i in range(600, 620)}  # copies
    texts |= {i: prose(40, i) + "\na line that many texts have" for i in range(700, 720)}
    texts |= {800: None, 801: ""}
    docs = make_docs(texts)
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, int(i < 500), 0) for i in [*range(0, 500, 2), *range(500, 560, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")

    kept, sizes = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, workdir)
        assert kept.columns == docs.columns
        sizes.append({r.doc_id: r.text for r in kept.collect()})
    good, lines, single, _ = sizes
    assert len(good.keys() & set(range(500, 560))) <= 3 and len(good.keys() & set(range(500))) >= 480
    assert sum("a line that many texts have" in (t or "") for t in lines.values()) == 1
    assert len(single.keys() & {800, 801} | single.keys() & set(range(600, 620))) == 1  # copies have lost all lines, and empty texts are alike

    result = corpus_pipeline.run(spark, workdir)
    assert result.columns == [*docs.columns, "piece_ids"]
    assert result.where("size(piece_ids) > 0").count() > 300


def test_repeated_rows_leave_one(spark, make_docs):
    docs = make_docs([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "x y z"), (None, "p q r")])
    assert sorted(r.text for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == ["a b c d", "p q r", "x y z"]
