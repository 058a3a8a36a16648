"""The corpus pipeline as a whole on a small built table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_what_it_finds(spark, tmp_path):
    # All texts are made up for the test.
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(1, 31)}
    question = " ".join(rng.choices(words, k=20))
    texts |= {100: None, 101: "12 34 %", 40: texts[1], 41: texts[2] + " more", 50: texts[3] + " " + question + " " + texts[4]}
    rows = [(i, t, None if i == 5 else "aa", ("web", "books")[i % 2], len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left, gone = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in left.collect()}
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        gone.append(before - {r.doc_id for r in left.collect()})
    assert gone == [{100, 101}, {1}, {41}, {50}]
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r for r in left.collect()}
    assert {r.doc_id for r in result} <= set(kept) and {r.source for r in result} == {"web", "books"}
    assert all(r.text == kept[r.doc_id].text and r.lang == "aa" and r.repeats > 0 for r in result)
