"""Retrieval against scoring every item, and whole leaks in documents."""

import random

import numpy as np

from jobpulse.llm import decontamination as dc


def sentence(rng, n):
    return " ".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") + rng.choice("lmnrst") * rng.randrange(2) for _ in range(n))


def test_search_equals_scoring_every_item():
    rng = random.Random(4)
    items = [(i, sentence(rng, rng.choice([5, 20, 60]))) for i in range(150)]
    index = dc.ItemIndex(items)
    queries = [sorted({index.terms[w] for w in dc.words_of(sentence(rng, 100) + " " + t) if w in index.terms})
               for _, t in items[:40]]
    q = np.repeat(np.arange(len(queries)), [len(x) for x in queries])
    for threshold in (0.3, 0.6, 1.0):
        got = set(zip(*[x.tolist() for x in index.search(q, np.concatenate(queries), threshold)[:2]]))
        want = set()
        for n, terms in enumerate(queries):
            for i in range(len(index.pieces)):
                score = sum(w for t in terms for j, w in zip(index.item[index.start[t]:index.start[t + 1]],
                                                            index.weight[index.start[t]:index.start[t + 1]]) if j == i)
                if score >= threshold - 1e-9:
                    want.add((n, i))
        assert got == want and want


def test_edits_equal_the_whole_table():
    rng = random.Random(5)
    for _ in range(500):
        part, passage = ([rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(lo, 12))] for lo in (1, 0))
        row = [0] * (len(passage) + 1)
        for i, w in enumerate(part):
            new = [i + 1]
            for j, v in enumerate(passage):
                new.append(min(row[j] + (w != v), row[j + 1] + 1, new[j] + 1))
            row = new
        assert dc._edits(part, passage) == min(row)


def test_finds_items_with_one_changed_word(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, n)) for i, n in enumerate([8, 12, 15, 22, 40, 59])]
    rows = []
    for i, text in items:
        for at in range(len(text.split())):
            words = text.split()
            words[at] = "changed"
            rows.append((len(rows), f"{sentence(rng, 70)} {' '.join(words)} {sentence(rng, 30)}", i))
    half = [(1000 + i, text[:len(text) * 6 // 10] + " " + sentence(rng, 40)) for i, text in items]  # questions without answers
    docs = spark.createDataFrame([r[:2] for r in rows] + half, "doc_id long, text string")
    got = dc.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(d, i) for d, _, i in rows]


def test_finds_leaks_and_leaves_clean_documents(spark):
    rng = random.Random(9)
    items = [(i, sentence(rng, n) + ".") for i, n in enumerate([12, 20, 40, 64, 150, 30])] + [(6, None), (7, "")]
    texts = {}
    for i in range(6):
        for gap in (0, 50, 63, 64, 100, 700):
            texts[len(texts)] = (sentence(rng, gap) + " " + items[i][1].capitalize() + "\n" + sentence(rng, 90), i)
    clean = [None, "", "!", sentence(rng, 5000), items[3][1][:60], " ".join(sorted(items[2][1].split()))]
    rows = [(d, t, "x") for d, (t, _) in texts.items()] + [(1000 + i, t, "x") for i, t in enumerate(clean)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, leaked_id string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in dc.contaminated(docs, table).collect())
    assert got == sorted([(d, i) for d, (_, i) in texts.items()] + [(0, 0)])
    assert got == sorted((r.doc_id, r.item_id) for r in dc.contaminated(docs, table, items_per_index=3).collect())
    rest = dc.without_test_items(docs, table)
    assert rest.columns == docs.columns and sorted(r.doc_id for r in rest.collect()) == [1000 + i for i in range(6)]
    assert dc.without_test_items(docs, table.limit(0)).count() == len(rows) + 1
    assert dc.contaminated(docs.limit(0), table).count() == 0


def test_each_row_is_judged_by_its_own_text(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, 30)) for i in range(4)]
    clean = [(None, sentence(rng, 90)), (1, sentence(rng, 90)), (1, None)]
    leaking = [(None, items[0][1]), (1, items[3][1]), (2, items[1][1])]
    docs = spark.createDataFrame(clean + leaking, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for size in (2, 100):
        rest = dc.without_test_items(docs, table, items_per_index=size).collect()
        assert sorted(map(str, map(tuple, rest))) == sorted(map(str, clean))


def test_short_items_are_reported_but_remove_nothing(spark):
    rng = random.Random(12)
    items = [(n, " ".join(["What", "is", "it", "now", "then"][:n]) + "?") for n in range(1, 6)] + [(8, sentence(rng, 8)), (20, sentence(rng, 20))]
    docs = spark.createDataFrame([(i, f"{sentence(rng, 30)}. {text} {sentence(rng, 30)}") for i, text in items], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(r.doc_id for r in dc.without_test_items(docs, table).collect()) == [1, 2, 3, 4, 5]
    assert {(i, i) for i, _ in items} <= {(r.doc_id, r.item_id) for r in dc.contaminated(docs, table).collect()}
