"""What the operators report for whole tables, against plain computations. The texts are made up for the test."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobpulse.llm import decontamination, mixing, pseudonyms, quality, secrets, sharding, simhash, token_counts, token_files
from jobpulse.session import new_scratch_dir
from tests.llm.test_simhash import groups

WORD = r"[^\x20\x09-\x0D]+"
ITEM = "Which of these seven rivers flows north past the old harbour town and its lighthouse?"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(21)
    words = "the of and river Garden #tag time é käse under 42 stone light, paper".split()
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 25, 60, 300]))) for _ in range(25)]
    texts += [None, "", " \n", "line one\nline one\n\nx", texts[0], f"{texts[3]} {ITEM} {texts[4]}", "password = hunter2hunter2 mail ann@example.com",
              "AKIA" + "Q" * 16 + " " + "0a" * 16, "long words " * 40_000]
    rows = [(100 + i, t, rng.choice(["en", None]), rng.choice(["a", "a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2]]
    folder = new_scratch_dir(spark, "tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "What is it?")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, sorted((r[:2] + r[3:4] for r in rows), key=str)


def rows_of(df, columns):
    """The rows, after a look at the names and types of the first columns."""
    assert ", ".join(f"{c} {t}" for c, t in df.dtypes).startswith(columns)
    return sorted(tuple(r)[:columns.count(",") + 1] for r in df.collect())


def test_leaks(spark, tables):
    found = decontamination.benchmark_leaks(spark, tables[0]).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(i, 1) for i, t, _ in tables[1] if ITEM in (t or "")]


def test_secrets(spark, tables):
    def spans(text):
        assign = [("assign", m) for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I) if len(m[2]) > 5]
        others = [("access", m) for m in re.finditer("AKIA[A-Z0-9]{16,}", text)] + [("hex", m) for m in re.finditer("[0-9a-f]{24,}", text)]
        return sorted(assign + others, key=lambda s: s[1].start())
    want = []
    for i, t, _ in tables[1]:
        found = spans(t or "")
        listed = ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in found)
        n = Counter(k for k, _ in found)
        want.append((i, n["assign"], n["access"], n["hex"], hashlib.sha256(listed.encode()).hexdigest(), listed))
    columns = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    assert rows_of(secrets.secret_report(spark, tables[0]), columns) == sorted(want)


def test_pseudonyms(spark, tables):
    got = {r.doc_id: r for r in pseudonyms.pseudonymized_documents(spark, tables[0]).collect()}
    for i, t, _ in tables[1]:
        assert (got[i].text == t) == ("@" not in (t or "")) and got[i].n_email == (t or "").count("@")


def test_token_files_and_counts(spark, tables):
    folder, docs = tables
    library = {n: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], n)) for n in ("word_bpe_49k.json", "byte_bpe_50k.json")}

    def ids(name, text):
        return library[name].encode(text or "", add_special_tokens=False).ids
    start, want = 0, []
    for i, t, _ in sorted(docs, key=lambda r: r[0]):
        found = np.array([*ids("word_bpe_49k.json", t), 2], dtype="<u4")
        want.append((i, start, len(found), zlib.crc32(found.tobytes())))
        start += len(found)
    assert rows_of(token_files.token_id_files(spark, folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint") == want
    want = [(i, len((t or "").encode()), n := len(ids("byte_bpe_50k.json", t)), n > 1024) for i, t, _ in docs]
    assert rows_of(token_counts.token_counts(spark, folder), "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean") == sorted(want)


def test_shards(spark, tables):
    got = rows_of(sharding.sharded_documents(spark, tables[0]), "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint")
    assert [r[:4] for r in got] == sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows") for i, t, _ in tables[1])
    shards = Counter(r[4] for r in got)
    assert set(shards) == set(range(16)) and max(shards.values()) - min(shards.values()) <= 1
    assert {(r[4], r[5]) for r in got} == {(s, k) for s, n in shards.items() for k in range(n)}


def test_near_duplicates(spark, tables):
    prints = {i: simhash.fingerprint(t) for i, t, _ in tables[1]}
    roots = groups(list(prints.items()))
    want = sorted((i, f"{prints[i] % 2**64:016x}", roots[i]) for i, *_ in tables[1])
    assert rows_of(simhash.near_duplicate_documents(spark, tables[0]), "doc_id bigint, fingerprint string, component_id bigint") == want


def test_quality(spark, tables):
    want = []
    for i, t, _ in tables[1]:
        t = t or ""
        words, lines = re.findall(WORD, t), [x for x in t.split("\n") if re.search(WORD, x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)})
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), repeated,
                     len(words) < 20 or 100 * repeated > 30 * len(words)))
    columns = ", ".join(["doc_id bigint", *[f"{c} bigint" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed boolean"])
    report = quality.quality_report(spark, tables[0])
    assert rows_of(report, columns) == sorted(want)
    assert report.where("kept and base_failed").count() == 0 < report.where("kept").count()


def test_mixture(spark, tables):
    size = {i: len(re.findall(WORD, t or "")) for i, t, _ in tables[1]}
    total = Counter()
    for i, _, source in tables[1]:
        total[source] += size[i]
    got = rows_of(mixing.source_mixture(spark, tables[0]), "doc_id bigint, size bigint, source_size bigint, target double, taken bigint")
    assert [r[:3] for r in got] == sorted((i, size[i], total[s]) for i, _, s in tables[1])
    assert sum({r[2]: r[3] for r in got}.values()) == pytest.approx(sum(total.values())) and all(r[4] in (0, r[1], 2 * r[1], 3 * r[1]) for r in got)
