"""Targets, quotas and shards of a mix."""

import random
from collections import Counter

import pytest

from jobpulse.llm import mixing


def targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        left, w = total - sum(full.values()), sum(weight[s] for s in rest)
        over = [s for s in rest if left * weight[s] / w > most * sizes[s]]
        if not over:
            return full | {s: left * weight[s] / w for s in rest}
        full |= {s: most * sizes[s] for s in over}


# The gap is at most the smallest document left out of the block that the target cuts.
@pytest.mark.parametrize("block_documents, gap", [(2048, 40), (10, 200)])
def test_takes_near_the_targets(spark, block_documents, gap):
    rng = random.Random(6)
    rows = [(i, " ".join("w" * rng.choice([1, 3, 10, 40, 200])), rng.choice(["é", "a", "a", "a", "b", "Z", None, "c", "dd"])) for i in range(900)]
    rows += [(1000, None, "empty"), (1001, "", "empty"), (1002, "only", "tiny"), (None, "no id here", "a")]
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, rows[0], rows[0]]], "doc_id long, text string, source string, size string")
    mix = mixing.mixture(docs, block_documents=block_documents).collect()
    assert sum(r.rows for r in mix) == len(rows) + 2
    sizes, taken = Counter(), Counter()
    for r in mix:
        sizes[r.source] += r.size * r.rows
        taken[r.source] += r.size * r.rows * len(r.shards)
        assert len(r.shards) <= 3
    want = targets(sizes)
    for r in mix:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert want[s] - gap <= taken[s] <= want[s] + 1e-6, s
    again = mixing.mixture(docs.repartition(5), block_documents=block_documents)
    assert sorted(map(str, mix)) == sorted(map(str, again.collect()))

    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    words = Counter()
    for r in out.collect():
        words[r.source] += len((r.text or "").split())
    assert all(want[s] - 40 <= words[s] <= want[s] + 1e-6 for s in sizes)
    assert mixing.mixture(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_get_equal_shares_of_every_source(spark, shards):
    tickets = spark.createDataFrame([(p, b, 1) for p, n in enumerate([600, 300, 40]) for b in range(n)], "place int, block long, pass int")
    got = mixing.split_among_shards(tickets, shards).collect()
    assert len({(r.place, r.block) for r in got}) == 940
    totals = Counter(r.shard for r in got)
    assert set(totals) == set(range(shards)) and max(totals.values()) - min(totals.values()) <= 4
    for place, n in enumerate([600, 300, 40]):  # within five standard deviations of the even share
        own = Counter(r.shard for r in got if r.place == place)
        assert all(abs(own[s] - n / shards) <= 5 * (n / shards) ** 0.5 for s in range(shards))
