"""The stages in a row over a small corpus made up for the test."""

import os
import random
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def test_stages_take_effect(spark, scratch):
    sys.path.insert(0, ROOT)
    import corpus_pipeline

    rng = random.Random(2)

    def prose(n):
        return " ".join("the" if i % 3 == 0 else "".join(rng.choice("abcdefgh") for _ in range(5)) for i in range(n))
    item = prose(40)
    good = [prose(200) for _ in range(12)]
    texts = [*good, good[0], good[1] + "\n", "junk ### " * 90, None, "", prose(100) + "\n" + item + "\n" + prose(60)]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, ids = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        assert docs.columns == columns
        ids.append(sorted({r.doc_id for r in docs.collect()}))
    leak = len(texts) - 1
    assert ids[:3] == [[*range(14), leak], [*range(12), leak], [*range(12)]]
    assert set(ids[3]) <= set(range(12)) and len(ids[3]) >= 8
    result = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in result.collect()) == sorted(r.doc_id for r in docs.collect())
