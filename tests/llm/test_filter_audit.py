"""Counts and Shapley values against filters applied one after the other."""

from collections import Counter
from itertools import permutations

from jobpulse.llm import filter_audit


def test_equals_filters_applied_in_every_order(spark):
    words = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", words, words, words + " #", "W " * 300, "a " * 300, words.upper(), "short", "short", words + " é" * 50_000, None]
    rows = [(i, t, None if i % 3 == 0 else "ab"[i % 2]) for i, t in enumerate(texts)] + [(None, "short", "a"), (2, words, "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, failed int")
    labels = spark.createDataFrame([(2, 1, 0), (4, 1, 1), (5, 0, 1), (5, 0, 1), (8, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int")

    found = filter_audit.failed_filters(docs).collect()
    fails = {(r.doc_id, r.failed) for r in found}
    assert len(found) == len(rows)
    assert fails == {(0, "A"), (1, "AE"), (2, ""), (3, "E"), (4, "D"), (5, "BC"), (6, "B"), (7, "C"), (8, "A"), (9, "AE"),
                     (10, "B"), (11, "AE"), (None, "A")}

    good, toxic, want, shares = {2, 4}, {4, 5}, {}, Counter()
    for part in {r.part for r in found}:
        mine = [r for r in found if r.part == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r.failed], [r for r in left if f not in r.failed]
                shares[part, f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r.failed for r in mine) - len(gone), sum(r.failed == f for r in mine),
                    sum(r.doc_id in good for r in gone), sum(r.doc_id in toxic for r in gone)]
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit(filter_audit.failed_filters(docs), labels).collect()}
    assert got == {(p, o, s): [*v, shares[p, o[s - 1]]] for (p, o, s), v in want.items()}
    assert filter_audit.audit(filter_audit.failed_filters(docs.limit(0)), labels).count() == 0
