"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

1. Each text gets a 64-bit fingerprint of its word shingles (one map step).
2. Equal fingerprints fall together, so copies cost one row from here on.
3. The bits are cut into six or more blocks. Two fingerprints that differ in at
   most `max_bits` bits agree in all blocks but as many, so every choice of that
   many blocks fewer is one bucket key, and no link is missed. Larger tables take
   more blocks: that makes the keys longer and keeps the buckets small.
4. Inside a bucket, tables of precomputed Hamming distances to reference
   fingerprints (pivots) discard pairs: by the triangle inequality, two
   fingerprints within d bits differ by at most d in every coordinate. The
   survivors are verified. A bucket returns a spanning forest of its links, so
   a dense group of n fingerprints gives n - 1 rows, not all pairs.
5. Buckets over `BLOCK_ROWS` are cut into blocks, and each pair of blocks is a
   bucket of its own: more tasks, the same links.
6. Links are contracted to components by alternating star steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.common import free_name, read_documents, small_batches, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCK_ROWS = 4096
#: Rows that share a bucket, on average, before the fingerprints are cut into more blocks.
BUCKET_ROWS = 64
PIVOTS = np.random.default_rng(2024).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    ASCII letters are lower-cased; words are separated by ASCII white space; a
    text of fewer words than a shingle is one shingle; a text without words,
    or null, gives 0. A bit is set if more than half of the XXH64 hashes
    (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, n, 65536):  # the bits of a very long text are counted in parts
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint_of(F.col(text_col)).alias("fingerprint"))


def _forest(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest position that each of `size` positions is linked to, directly or not."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(bucket: np.ndarray, side: np.ndarray, prints: np.ndarray, max_bits: int,
           most_held: int = 2_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the same components as all close pairs within the buckets.

    Rows of a bucket stand together. A bucket made of two blocks (sides 1 and
    2) compares rows of different sides only. More than `most_held` links are
    replaced by a spanning forest of them before the search goes on.
    """
    table = [np.bitwise_count(prints ^ p).astype(np.int8) for p in PIVOTS]
    left, right, held = [], [], 0
    ahead = np.arange(len(prints))  # rows whose bucket goes on for `step` rows
    for step in range(1, len(prints)):
        ahead = ahead[:np.searchsorted(ahead, len(prints) - step)]
        ahead = ahead[bucket[ahead] == bucket[ahead + step]]
        if not len(ahead):
            break
        i = ahead[(side[ahead] == 0) | (side[ahead] != side[ahead + step])]
        for distances in table:
            i = i[np.abs(distances[i] - distances[i + step]) <= max_bits]
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_bits]
        left.append(i)
        right.append(i + step)
        held += len(i)
        if held > most_held:
            root = _forest(np.concatenate(left), np.concatenate(right), len(prints))
            i = np.flatnonzero(root != np.arange(len(prints)))
            left, right, held = [root[i]], [i], len(i)
    if not held:
        return prints[:0], prints[:0]
    root = _forest(np.concatenate(left), np.concatenate(right), len(prints))
    i = np.flatnonzero(root != np.arange(len(prints)))
    return prints[root[i]], prints[i]


def _linked_in_buckets(max_bits: int):
    """A step over rows sorted by bucket, holding whole buckets of bounded size at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(rows: pa.Table):
            cols = [rows[c].to_numpy() for c in ("bucket", "part", "side", "fp")]
            change = (cols[0][1:] != cols[0][:-1]) | (cols[1][1:] != cols[1][:-1])
            a, b = _links(np.concatenate([[0], np.cumsum(change)]), cols[2], cols[3].view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            kept = rows if kept is None else pa.concat_tables([kept, rows])
            if kept.num_rows < 16 * BLOCK_ROWS:
                continue
            bucket, part = kept["bucket"].to_numpy(), kept["part"].to_numpy()
            whole = np.flatnonzero((bucket != bucket[-1]) | (part != part[-1]))
            cut = int(whole[-1]) + 1 if len(whole) else 0  # the last bucket may go on in the next batch
            if cut:
                yield emit(kept.slice(0, cut))
                kept = kept.slice(cut)
        if kept is not None and kept.num_rows:
            yield emit(kept.combine_chunks())
    return run


def key_masks(rows: int, max_bits: int = MAX_BITS) -> list[int]:
    """The bits of each bucket key for a table of so many fingerprints, as signed integers.

    Any two fingerprints within `max_bits` bits are equal under one mask at least.
    """
    blocks = next(b for b in range(max_bits + 2, 65) if b == 64 or rows >> (64 * (b - max_bits) // b) <= BUCKET_ROWS)
    starts = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << stop) - (1 << start) for start, stop in zip(starts, starts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that span all pairs within `max_bits` bits.

    `prints` has one row per fingerprint in the column `fp`.
    """
    masks = key_masks(prints.count(), max_bits)
    # Should two keys' hashes meet, their rows are compared needlessly, nothing more.
    keys = [F.xxhash64(F.lit(n), F.col("fp").bitwiseAND(F.lit(m))) for n, m in enumerate(masks)]
    keyed = prints.select("fp", F.explode(F.array(*keys)).alias("bucket"))

    large = (keyed.groupBy("bucket").count().where(F.col("count") > block_rows)
             .select("bucket", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp", F.lit(7)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cut = (keyed.join(large, "bucket").select("fp", "bucket", "blocks", own.alias("own"), other.alias("other"))
           .select("fp", "bucket",
                   (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other") + 1).cast("long").alias("part"),
                   F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1)
                   .otherwise(2).cast("byte").alias("side")))
    plain = (keyed.join(large, "bucket", "left_anti")
             .select("fp", "bucket", F.lit(0).cast("long").alias("part"), F.lit(0).cast("byte").alias("side")))
    return (plain.unionByName(cut).repartition("bucket", "part").sortWithinPartitions("bucket", "part")
            .mapInArrow(_linked_in_buckets(max_bits), "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node reaches.

    Alternating large-star and small-star steps (Kiveris et al., 2014) shorten
    all paths at once; the number of rounds grows with the logarithm of the
    longest path. Each round is stored, so a lost executor repeats one round.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                   .where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = (both.where("u > v").join(least, "v")  # each larger neighbour to the smallest one
                 .select(F.col("u").alias("v"), F.col("m").alias("u")).distinct())
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).where("u <> v")
                 .unionByName(least.select("v", F.col("m").alias("u"))).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs`.

    `component_id` is the smallest id reachable over links of at most
    `max_bits` differing bits. Texts without words link like any other; repeated
    rows stay; a null id belongs to its component but never names it; an empty
    table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("least")), "distinct")
    roots = components(close_pairs(distinct.select("fp"), max_bits))
    classes = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(classes.join(named, "root").select(F.col("fp").alias("fingerprint"), "component_id"),
                       "fingerprint").select("doc_id", "fingerprint", "component_id")


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """`docs` with a key for each row, in the column `name`, that stays the same when rows are read again.

    Rows read straight from files have their place there. Others are stored first,
    as a row computed anew might get another key.
    """
    try:
        return docs.withColumn(name, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return stored(docs.withColumn(name, F.monotonically_increasing_id()), "keyed")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without near copies: of each group the row with the smallest id stays, or one without id if none has any.

    Rows are told apart by keys of their own, so different texts that share an
    id, or have none, all stay.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    rank = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(key).alias("key"))
    found = near_duplicates(keyed.select(rank.alias("rank"), F.col(text_col).alias("text")), "rank", "text")
    kept = found.where(F.col("doc_id.key") == F.col("component_id.key")).select(F.col("doc_id.key").alias(key))
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document, over the whole `documents` table."""
    found = near_duplicates(read_documents(spark, base_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
