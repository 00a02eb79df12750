"""Exact token counts of byte-level byte-pair vocabularies, without encoding.

The symbols of a word form a linked list, its adjacent pairs a heap by merge
rank; the lowest pair is merged until none is left. The count is the number of
initial symbols minus the merges, so no identifier is ever looked up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.common import free_name, read_documents, small_batches

TOKEN_LIMIT = 1024
#: Strings whose counts a worker remembers (about 150 MB); it starts afresh beyond.
REMEMBERED = 1_000_000
#: How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space that is not one blank or line feed between two visible characters.
UNEVEN = regex.compile(r"\s\s|^\s|\s$|[^\S \n]")


def byte_letters() -> list[str]:
    """The visible letter that stands for each byte in such vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the letters from 256 on.
    """
    letters, other = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte <= 255:
            letters.append(chr(byte))
        else:
            letters.append(chr(other))
            other += 1
    return letters


class PairMerger:
    """Counts the tokens of single words by their merge ranks."""

    def __init__(self, merges: list):
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges)
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.letters = byte_letters()

    def count(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode()]
        n, rank = len(symbols), self.rank.get
        heap = [(r, i) for i in range(n - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
        if not heap:
            return n
        heapify(heap)
        after, before, merges = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while heap:
            r, i = heappop(heap)
            j = after[i]
            if j >= n or symbols[i] is None or rank((symbols[i], symbols[j])) != r:
                continue  # one of the two has been merged meanwhile
            symbols[i] += symbols[j]
            symbols[j] = None
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
                heappush(heap, (r, h))
        return n - merges


class TokenCounter(dict):
    """Token counts of texts; remembers those of the strings between blanks."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        before = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or before.get("type") != "ByteLevel" \
                or before.get("add_prefix_space") or not before.get("use_regex", True):
            raise ValueError("only plain byte-level byte-pair vocabularies are counted")
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.merger = PairMerger(spec["model"]["merges"])
        self.words: dict[str, int] = {}

    def __missing__(self, piece: str) -> int:
        n = self._by_words(piece if piece[:1] == "\n" else " " + piece)
        self[piece] = n
        return n

    def _by_words(self, text: str) -> int:
        total = 0
        for word in WORDS.findall(text):
            n = self.words.get(word)
            if n is None:
                n = self.merger.count(word)
                if len(word) < 100:
                    self.words[word] = n
            total += n
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a text; a special token's string inside it is one token."""
        if not text:
            return 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(self._plain(p) for p in parts if p)
        return self._plain(text)

    def _plain(self, text: str) -> int:
        if len(self) + len(self.words) > REMEMBERED:
            self.clear()
            self.words.clear()
        if UNEVEN.search(text):
            return self._by_words(text)
        # A blank belongs to the word after it and a line feed is a token of its
        # own, so the text splits before each of them. The one put first is taken off.
        return sum(map(self.__getitem__, ("\n" + text).replace("\n", " \n").split(" ")[1:])) - 1


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> TokenCounter:
    """One memory per worker, kept between tasks."""
    return TokenCounter(tokenizer_json)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each text in `into` (longer if the name is taken); null and empty texts have none."""
    spark = docs.sparkSession
    small_batches(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer.value)
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return docs.withColumn(free_name(docs, into), count(F.col(text_col)))


def token_counts(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = with_token_counts(read_documents(spark, base_dir).select("doc_id", "text"), path)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
