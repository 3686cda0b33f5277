"""The corpus pipeline on small tables; all texts are made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    draw = np.random.default_rng(1)
    texts = [" ".join(f"w{x}" for x in draw.integers(0, 5000, 150)) for _ in range(60)]
    rows = [(i, t if i % 4 else t.replace(" ", "%%% "), "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[1] + " end", "en", "a", 0), (1, texts[1], "en", "a", 0), (None, texts[2], "en", "a", 0)]
    # Without id or with the id of a good text: a poor, a contaminated and a new text.
    other = " ".join(f"w{x}" for x in draw.integers(0, 5000, 150))
    rows += [(i, t, "en", "a", 0) for i in (None, 2) for t in (texts[4].replace(" ", "%%% "), other[:300] + " " + " ".join(texts[5].split()[20:40]))]
    rows += [(None, other, "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(60)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(7, " ".join(texts[5].split()[20:40]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = sorted((r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()), key=lambda x: (x is None, x or 0))
    assert kept == [i for i in range(60) if i % 4 and i != 5] + [None]


def test_short_benchmark_items_leave_clean_documents(spark, scratch):
    texts = ["he said yes and went on", "Yes!", "the red fox, he", "where the red fox lives now nobody knows", " ".join(f"w{i}" for i in range(30)), None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    items = [(1, "yes"), (2, "The red fox"), (3, " ".join(f"w{i}" for i in range(5, 17))), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.keep_clean(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5]
