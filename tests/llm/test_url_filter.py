"""Parsing, rules and held-out accuracy. All addresses are made up for the test."""

import random

from pyspark.sql import functions as F

from jobpulse.llm import url_filter as uf
from jobpulse.llm.url_labels import ALLOWED, BLOCKED, labelled_addresses

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block")]


def labelled(rng, n):
    good = ["garden", "school", "news", "library", "museum", "recipes", "travel", "science", "history", "weather"]
    bad = ["casino", "pills", "porn", "betting", "viagra", "jackpot", "escort", "payday"]
    rows = []
    for i in range(n):
        words = rng.sample(good, 2) + ([rng.choice(bad)] if i % 2 else [rng.choice(good)])
        rng.shuffle(words)
        rows.append((f"https://{words[0]}-{words[1]}.example.org/{words[2]}/{rng.randrange(999)}", i % 2))
    return rows


def test_held_out_accuracy_and_rules(spark):
    rng = random.Random(4)
    model = uf.trained(spark.createDataFrame(labelled(rng, 240), "url string, blocked int"))
    test = spark.createDataFrame(labelled(rng, 200), "url string, blocked int")
    right = [(r.address.verdict == "block") == bool(r.blocked) for r in uf.judged(test, model).collect()]
    assert sum(right) >= 190

    urls = {"https://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "http://example.net/fr/#a": ("example.net", "/fr/", "net/", "block"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
            "x://example.com/de/a://b": ("example.com", "/de/a://b", "example.com/de/", "block"),
            "http://example.net": ("example.net", "", None, None), "http://É.org?q": ("É.org", "", None, None),
            "no address": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None), "http://a/" + "b" * 3000: ("a", "/" + "b" * 3000, None, None)}
    pages = spark.createDataFrame([(u, "x", 1) for u in urls] * 2, "url string, host string, features int")
    got = uf.judged(pages, model, RULES).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        host, path, rule, verdict = urls[r.url]
        assert (r.address.host, r.address.path, r.address.rule) == (host, path, rule), r.url
        assert r.address.verdict == (verdict or ("block" if r.address.score > 0.5 else "allow"))
    assert uf.judged(pages.limit(0), model, RULES).count() == 0


def test_grams_are_all_pieces_of_host_and_path(spark):
    def grams(part, mark):
        whole = mark + part + " "
        return [mark + whole[i:i + n] for n in uf.GRAM_LENGTHS for i in range(max(len(whole) - n + 1, 1))]
    rows = [("a.example", "/b/c.html"), ("", ""), ("é", "/" + "x" * 500), ("host", "")]
    got = spark.createDataFrame(rows, "host string, path string").select("host", "path", uf._grams(F.col("host"), F.col("path")).alias("grams"))
    assert {(r.host, r.path): r.grams for r in got.collect()} == {(h, p): grams(h, ".") + grams(p, "/") for h, p in rows}


def test_labels_tell_new_hosts_with_known_subjects_apart(spark):
    model = uf.trained(labelled_addresses(spark))
    rng = random.Random(2)
    rows = [(f"https://{a}-{b}.example/{rng.randrange(99)}", int(words is BLOCKED)) for words in (BLOCKED, ALLOWED) for a, b in (rng.sample(words, 2) for _ in range(100))]
    got = uf.judged(spark.createDataFrame(rows, "url string, blocked int"), model).collect()
    assert sum((r.address.verdict == "block") == bool(r.blocked) for r in got) >= 180


def test_verdict_for_every_page(spark, scratch):
    rows = [(1, "https://www.Example.net/en/1?a"), (1, "https://www.Example.net/en/1?a"), (2, None), (3, "http://casino.example/")]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    out = uf.page_verdicts(spark, scratch)
    assert out.dtypes[:5] == [("page_id", "bigint"), *[(c, "string") for c in ("host", "path", "rule", "verdict")]]
    assert sorted((tuple(r)[:5] for r in out.collect()), key=str) == [
        (1, "www.example.net", "/en/1", "example.net/en/", "allow")] * 2 + [(2, "", "", None, "allow"), (3, "casino.example", "/", None, "block")]
