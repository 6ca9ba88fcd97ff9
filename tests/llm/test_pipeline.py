"""The corpus pipeline on a small table with odd rows; all texts are made up for the test."""

import random

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_every_different_text(spark, tmp_path):
    draw = random.Random(2)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(60))
    plain, copied = [text() for _ in range(40)], text()
    rows = [(i, t, "en", "ab"[i % 9 == 0], 1, "x") for i, t in enumerate(plain)]
    rows += [(100 + i, copied, None, "a", None, "y") for i in range(3)] + [(200, copied + " end", None, None, 2, "z")]
    rows += [(None, text(), "en", "b", 3, "x"), (None, text(), "en", "a", 3, "x"), (301, None, None, "a", None, None), (302, "", None, "a", None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, own_again string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r["doc_id"] for r in out]
    assert set(range(40)) <= set(ids) and ids.count(None) >= 2
    assert len({100, 101, 102, 200} & set(ids)) == 1 and len({301, 302} & set(ids)) >= 1
    assert all(len(np.frombuffer(r["ids"], "<u4")) for r in out if r["doc_id"] in range(40))
    assert max(ids.count(i) for i in range(40)) <= 2
