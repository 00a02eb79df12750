"""Quality measures against a plain Python count, and the rules on clean and junk texts."""

import random
import re

from pyspark.sql import functions as F

from jobpulse.llm import quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n", "a", "a b c d e f g h", "x\x0by\x0cz w #*", "é ü\tñ\r\nß|ß"]
    texts += ["".join(rng.choice(["a", "b", "cc", "#", "<"]) + rng.choice([" ", "  ", "\n", " ", "\t"])
                      for _ in range(rng.choice([7, 8, 9, 30, 200]))) for _ in range(60)]
    texts += ["same line of text\n" * 9, "one two three four five six seven eight nine " * 3]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, m int")
    got = {r.doc_id: tuple(r.r)[:3] + (r.r.n_dup_lines, r.r.n_repeat_words)
           for r in df.withColumn("r", quality.measures(F.col("text"))).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(1)
    names = [a + b + c for a in ("ter", "mon", "sal", "vin") for b in ("ra", "lo", "ti") for c in ("den", "s", "ly")]
    prose = " ".join(rng.choice(["the", "of", "and", "to", *names[:9], *names[9:]]) for _ in range(150)).replace(" the", " the")
    prose = " ".join(w if i % 4 else "the" for i, w in enumerate(prose.split()))
    rows = [("prose", prose), ("prose", prose), ("symbols", re.sub(" ", " ### ", prose)), ("short", "the end"),
            ("none", None), ("repeated", "the same old line again\n" * 40), ("shouted", prose.upper())]
    df = spark.createDataFrame(rows, "name string, text string").withColumn("measures", F.lit(0))
    kept = quality.passing(df)
    assert kept.columns == df.columns
    assert [r.name for r in kept.collect()] == ["prose", "prose"]
    assert quality.passing(df.limit(0)).count() == 0


def test_runs_without_python_or_shuffle(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = quality.passing(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
