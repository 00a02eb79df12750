"""Shards hold every row once, in equal counts, and repeat for a seed."""

from collections import Counter

from pyspark.sql import functions as F

from jobpulse.llm import sharding


def test_round_trip(spark, scratch):
    rows = [(i, f"text {i} " * (i % 50), "x") for i in range(1000)] + [(None, "no id", "x"), (3000, None, "x"), (5, "", "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(7)
    got = sharding.write_shards(docs, f"{scratch}/a", bucket_bytes=20_000)
    assert got.columns == ["doc_id", "text", "slot", "slot_", "shard"]
    found = got.collect()
    assert Counter((r.doc_id, r.text, r.slot) for r in found) == Counter(rows)
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot_) for r in found) == [(s, i) for s in range(16) for i in range(sizes[s])]
    again = sharding.write_shards(docs.repartition(2), f"{scratch}/b", bucket_bytes=20_000).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    ids = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot_)) if r.doc_id is not None]
    assert 400 < sum(a < b for a, b in zip(ids, ids[1:])) < 600  # no trace of the former order
    assert sharding.write_shards(docs.limit(0), f"{scratch}/c").count() == 0


def test_frequent_ids_and_rows_scatter(spark, scratch):
    rows = [(None, f"text {i}") for i in range(2000)] + [(7, "same")] * 2000 + [(i, "other") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    size = F.octet_length("text") + 64
    numbered = sharding._numbered(docs, "bucket", 20, size, 41, 20_000)
    assert max(r["count"] for r in numbered.groupBy("bucket").count().collect()) < 400  # 300 on average
    runs = [sharding.write_shards(d, f"{scratch}/hot{n}", bucket_bytes=20_000).collect() for n, d in enumerate([docs, docs.repartition(2)])]
    assert Counter((r.doc_id, r.text) for r in runs[0]) == Counter(rows)
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
