"""Token ids in seekable zstandard files.

A file holds one independent zstandard frame per document (its ids as
little-endian unsigned 32-bit integers), then a skippable frame with the
documents' ids, then the seek table of the public zstandard seekable format:
sizes and an XXH64 checksum of every frame. Any zstandard tool can unpack a
file whole, and a reader decompresses only the documents asked for.

Documents are written in ascending id order, one file per range partition.
A task names its file anew on every attempt and reports it only when it is
complete, so retries and lost executors leave no half file in the list.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobpulse.llm.common import read_documents, small_batches, stored
from jobpulse.llm.token_counts import byte_letters
from jobpulse.session import new_scratch_dir

END_ID = 2
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
#: Words whose ids a worker remembers (about 200 MB); it starts afresh beyond.
REMEMBERED_WORDS = 1_000_000
#: Texts are encoded together up to this size.
BATCH_BYTES = 32 << 20

#: Small letters of Latin-1, and ASCII symbols; an apostrophe may belong to the letters after it.
LATIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SYMBOLS = r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""
PLAIN_WORD = re.compile(f"[{LATIN_LETTERS}]+").fullmatch
LETTER_AND_SYMBOL = f"([{LATIN_LETTERS}])([{re.escape(SYMBOLS)}])"
BYTE_LETTERS = dict(enumerate(byte_letters()))


class WordIds(dict):
    """The ids of each word, packed, by the tokenizers library.

    White space ends every token of this kind of vocabulary, so a text's ids are
    those of its words. The words of a whole batch are numbered first, and each
    is looked up, or encoded, once.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        same = lambda text, *parts: self._by_library([text])[0] == b"".join(self._by_library(list(parts)))
        capitals = "A B C D E F G H I J K L M N O P Q R S T U V W X Y Z"
        self.lower = same(capitals, capitals.lower())
        self.symbols_apart = all(same(f"ab{c}cd", "ab", f"{c}cd") for c in SYMBOLS)
        self.letters = all(self._by_model(w) == self._by_library([w])[0] for w in ("internationally", "zqxjk", "a", LATIN_LETTERS))

    def _by_library(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _by_model(self, word: str) -> bytes:
        """For words of small Latin letters, which need no normalizing: a third of the library's time."""
        return array("I", [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if PLAIN_WORD(w)] if self.letters else []
        rest = list(set(words).difference(plain))
        self.update(zip(plain, map(self._by_model, plain)))
        self.update(zip(rest, self._by_library(rest)))

    def _words(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        known = pc.ascii_lower(texts) if self.lower else texts
        if self.symbols_apart:  # fewer different words: those before a stop or comma are the same as elsewhere
            known = pc.replace_substring_regex(known, LETTER_AND_SYMBOL, r"\1 \2")
        # The strings of special tokens are matched as they stand.
        return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, known))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The packed ids of each text."""
        words = self._words(texts)
        numbered = words.flatten().dictionary_encode()
        every = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in every if w not in self]
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = every
        self._learn(new)
        ids = pa.array(map(self.__getitem__, every), pa.large_binary(), size=len(every)).take(numbered.indices)
        starts = np.frombuffer(ids.buffers()[1], dtype="<i8", count=len(ids) + 1)[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        data = ids.buffers()[2]
        for start, end in zip(starts, starts[1:]):
            yield data[start:end].to_pybytes() if end > start else b""


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """One memory per worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return WordIds(tokenizer_json)


def _ends_words(tokenizer_json: str) -> bool:
    """Whether the vocabulary drops white space, so that words can be encoded apart."""
    t = Tokenizer.from_str(tokenizer_json)
    plain = lambda s: t.encode(s, add_special_tokens=False).ids
    return plain("one two\n three") == plain("one") + plain("two") + plain("three")


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_file(out, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (id, packed token ids) pairs to a stream; returns documents and tokens written."""
    pack = zstandard.ZstdCompressor(level=3).compress
    entries, ids, tokens = [], [], 0
    for doc_id, data in documents:
        frame = pack(data)
        out.write(frame)
        entries.append((len(frame), len(data), checksum(data)))
        ids.append(doc_id)
        tokens += len(data) // 4
    index = np.array([i or 0 for i in ids], dtype="<i8").tobytes() + np.array([i is None for i in ids], dtype="u1").tobytes()
    out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
    entries.append((len(index) + 8, 0, checksum(index)))
    table = np.array(entries, dtype=ENTRY).tobytes() + struct.pack("<IBI", len(entries), HAS_CHECKSUMS, SEEKABLE)
    out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
    return len(ids), tokens


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        count, flags, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        self.entries = np.frombuffer(source.read_at(count * ENTRY.itemsize, size - 9 - count * ENTRY.itemsize), dtype=ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        index = source.read_at(int(self.entries["packed"][-1]) - 8, int(self.starts[-2]) + 8)
        self._verify(index, len(self.entries) - 1)
        n = count - 1
        missing = np.frombuffer(index, dtype="u1", offset=8 * n)
        self.doc_ids = [None if gone else int(i) for i, gone in zip(np.frombuffer(index, dtype="<i8", count=n), missing)]
        self._unpack = zstandard.ZstdDecompressor().decompress

    def _verify(self, data: bytes, frame: int) -> None:
        if checksum(data) != self.entries["checksum"][frame]:
            raise ValueError(f"frame {frame} is damaged: its checksum differs")

    def __getitem__(self, i: int) -> np.ndarray:
        """Token ids of the i-th document; reads and unpacks its frame alone."""
        data = self._unpack(self.source.read_at(int(self.entries["packed"][i]), int(self.starts[i])))
        self._verify(data, i)
        return np.frombuffer(data, dtype="<u4")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about `BATCH_BYTES`."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= BATCH_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _write_partition(tokenizer, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _word_ids(tokenizer.value), struct.pack("<I", END_ID)
        span = [None, None]

        def documents(table):
            while table is not None:
                ids = table.column(0).to_pylist()
                for doc_id, data in zip(ids, words.encode(table.column(1).combine_chunks())):
                    span[1] = doc_id
                    yield doc_id, data + end
                table = next(tables, None)

        tables = _gathered(batches)
        first = next(tables, None)
        if first is None:
            return
        span[0] = first.column(0)[0].as_py()
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.ids.zst"
        with system.open_output_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20) as out:
            docs, tokens = write_file(out, documents(first))
        yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "first_id": span[0], "last_id": span[1],
                                           "n_docs": docs, "n_tokens": tokens}])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, append the end id, and write the ids in ascending id order.

    Returns the list of files: (file, first_id, last_id, n_docs, n_tokens). A
    null text is an empty one, documents without an id come first, and rows that
    repeat an id follow one another; an empty table writes no file.
    """
    spark = docs.sparkSession
    small_batches(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    if not _ends_words(text):
        raise ValueError(f"{tokenizer_path} keeps white space in its tokens")
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(_write_partition(spark.sparkContext.broadcast(text), folder),
                                     "file string, first_id long, last_id long, n_docs long, n_tokens long"), "token-files")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            system, path = fs.FileSystem.from_uri(row["file"])
            with system.open_input_file(path) as source:
                file, start = TokenFile(source), row["start"]
                for first in range(0, len(file.doc_ids), 10_000):
                    rows = []
                    for i in range(first, min(first + 10_000, len(file.doc_ids))):
                        ids = file[i]
                        rows.append((file.doc_ids[i], start, len(ids), zlib.crc32(ids)))
                        start += len(ids)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_back(files: DataFrame) -> DataFrame:
    """Per document of the files: its place in the whole sequence of ids, its length, its checksum."""
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        _read_files, "doc_id long, start long, n_tokens long, ids_crc32 long")


def written_and_read(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' token ids to a fresh folder and index what the files hold."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_back(write_token_files(docs, new_scratch_dir(docs.sparkSession, "token-ids"), path))


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of the whole `documents` table, written and read back."""
    return written_and_read(read_documents(spark, base_dir))
