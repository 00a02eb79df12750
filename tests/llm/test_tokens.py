"""Token files and counts against whole texts encoded by the tokenizers library."""

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from jobpulse.llm import token_counts, token_files
from jobpulse.session import new_scratch_dir

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_FILE, BYTE_FILE = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))


def odd_texts():
    rng = random.Random(11)
    pieces = ["the", "Straße", "éte", "́x", "don't", "we'LL", "42", "№7", "日本語", "🙂👍🏽", "ΟΔΟΣ", "İI", "...", "!?", "\x1c", "\x1f", "a\x85b",
              "\xa0", "​", " ", "　", "<|endoftext|>", "x<|endoftext|>y", "<|startoftext|>", "<|end", "\x00", "_", "ab" * 40]
    gaps = [" ", " ", " ", "  ", "\n", "\n\n", " \n", "\n ", "\t", "", "\r\n", "\x0b", "\x0c"]
    texts = ["".join(rng.choice(pieces) + rng.choice(gaps) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    return [None, "", " ", "\n", "  \n", *texts, "one two three\nfour five\nsix", "z" * 5000]


def test_counts_equal_the_library():
    library = Tokenizer.from_file(BYTE_FILE)
    with open(BYTE_FILE, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    for text in odd_texts():
        assert counter.count(text) == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)


def test_count_column(spark):
    rows = [(i, t, 5) for i, t in enumerate([None, "", "a b", "a b", "word " * 50_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes long")
    got = token_counts.with_token_counts(docs, BYTE_FILE)
    library = Tokenizer.from_file(BYTE_FILE)
    assert [(r.doc_id, r.n_tokens) for r in got.orderBy("doc_id").collect()] == [
        (i, len(library.encode(t or "").ids)) for i, t, _ in rows]
    assert token_counts.with_token_counts(docs.limit(0), BYTE_FILE).count() == 0


def test_files_hold_the_ids_of_whole_texts(spark):
    library, texts = Tokenizer.from_file(WORD_FILE), odd_texts()
    rows = [((i * 7919) % 100_003 if i else None, t, "x") for i, t in enumerate(texts)]
    rows += [rows[5], (rows[6][0], "another text of the same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    got = token_files.written_and_read(docs).orderBy("start").collect()
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    assert token_files.written_and_read(docs.limit(0)).count() == 0


def test_one_document_is_read_alone_and_damage_is_found():
    out = io.BytesIO()
    docs = [(None, np.arange(3, dtype="<u4")), (5, np.arange(9, dtype="<u4")), (5, np.full(4000, 7, dtype="<u4"))]
    assert token_files.write_file(out, [(i, a.tobytes()) for i, a in docs]) == (3, 4012)
    file = token_files.TokenFile(pa.BufferReader(out.getvalue()))
    assert file.doc_ids == [None, 5, 5] and all((file[i] == a).all() for i, (_, a) in enumerate(docs))
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read()
    assert whole == b"".join(a.tobytes() for _, a in docs)
    broken = bytearray(out.getvalue())
    broken[int(file.starts[1]) + 12] ^= 1
    file = token_files.TokenFile(pa.BufferReader(bytes(broken)))
    assert (file[0] == docs[0][1]).all()
    with pytest.raises((ValueError, zstandard.ZstdError)):
        file[1]


def test_refuses_a_vocabulary_that_keeps_white_space(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError):
        token_files.write_token_files(docs, new_scratch_dir(spark, "ids"), BYTE_FILE)
