"""Fingerprints, links and groups against brute force over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from jobpulse.llm import simhash


def groups(rows, max_bits=4):
    """Smallest id of each row's component, by comparing all pairs."""
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if bin((a ^ rows[j][1]) & (2**64 - 1)).count("1") <= max_bits:
                parent[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return {doc: least[find(i)] for i, (doc, _) in enumerate(rows)}


def test_fingerprint_counts_each_bit():
    words = "The quick brown fox JUMPS over the lazy dog É".split()
    shingles = [" ".join(words[i:i + 4]).replace("JUMPS", "jumps").replace("The", "the") for i in range(7)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" \n".join(words)) % 2**64 == want
    assert simhash.fingerprint("One\ttwo") % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("block_rows", [4096, 8])
def test_links_span_all_close_pairs(spark, block_rows):
    rng = random.Random(3)
    values = {0, 2**64 - 1}
    for _ in range(12):  # chains and dense groups around a few centres
        x = rng.getrandbits(64)
        for _ in range(25):
            values.add(x)
            for _ in range(rng.choice([1, 2, 4, 5, 9])):
                x ^= 1 << rng.randrange(64)
    rows = [(i, v) for i, v in enumerate(sorted(values))]
    signed = [(int(np.uint64(v).view(np.int64)),) for _, v in rows]
    links = simhash.close_pairs(spark.createDataFrame(signed, "fp long"), block_rows=block_rows)
    root = {r.node: r.root for r in simhash.components(links).collect()}
    got = {}
    for (i, _), (s,) in zip(rows, signed):
        got.setdefault(root.get(s, s), []).append(i)
    want = {}
    for i, g in groups(rows).items():
        want.setdefault(g, []).append(i)
    assert sorted(got.values()) == sorted(want.values())


@pytest.mark.parametrize("rows", [0, 10**6, 10**9, 10**12])
def test_close_fingerprints_share_a_key_whatever_the_size_of_the_table(rows):
    masks = simhash.key_masks(rows)
    assert all(rows >> bin(m & 2**64 - 1).count("1") <= simhash.BUCKET_ROWS for m in masks)
    rng = random.Random(rows)
    for _ in range(500):
        changed = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(changed & m == 0 for m in masks)


@pytest.mark.parametrize("most_held", [0, 3, 100])
def test_links_stay_when_they_are_thinned_out(most_held):
    prints = np.array([0, 1, 3, 7, 2**40, 2**40 + 1], dtype=np.uint64)
    a, b = simhash._links(np.zeros(6, dtype=int), np.zeros(6, dtype=int), prints, 4, most_held)
    assert sorted(zip(a.tolist(), b.tolist())) == [(0, int(p)) for p in prints[1:]]


def test_groups_of_documents(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choice("abcdefghij") + str(rng.randrange(90)) for _ in range(300)) for _ in range(6)]
    texts = [None, "", " ", "x", "x", *base, *base]
    for t in base:
        words = t.split()
        words[150] = "changed"
        texts.append(" ".join(words))
    texts.append("word " * 200_000)
    rows = [(i + 10, t, "a", "b") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, fingerprint string, kept_id string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: r.component_id for r in got} == groups([(i, simhash.fingerprint(t)) for i, t, *_ in rows])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in got})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_keeps_one_row_of_each_group_whatever_the_ids(spark):
    rng = random.Random(5)
    a, b, c, d, e = (" ".join(str(rng.randrange(900)) for _ in range(200)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (8, d), (7, e), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in simhash.one_of_each_group(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (7, e)], key=str)
