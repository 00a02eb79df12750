"""Put documents into shards in one random order, in two passes.

The first pass scatters the rows into buckets by a seeded hash of the whole row,
each small enough for a task's memory; rows that are repeated very often are
numbered first, so that they scatter too. The second loads a bucket, shuffles it (Fisher and
Yates) and writes it. The buckets in turn make one random order of all rows,
which is cut into shards of equal row counts, at most one apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute  # used through pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from jobpulse.llm.common import free_name, read_documents
from jobpulse.session import new_scratch_dir

SHARDS = 16
BUCKET_BYTES = 32 << 20
SEED = 41


def _numbered(docs: DataFrame, bucket: str, buckets: int, size: Column, seed: int, bucket_bytes: int) -> DataFrame:
    """`docs` with the column `bucket`, which depends on a row's values, and for frequent rows on a number too."""
    # Maps have no hash; rows that differ in nothing else share a bucket.
    values = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    code = F.xxhash64(F.lit(seed), *values)
    often = docs.groupBy(code.alias("code")).agg(F.sum(size).alias("bytes"), F.count("*").alias("n"))
    often = [r.code for r in often.where((F.col("n") > 1) & (F.col("bytes") > bucket_bytes // 4)).select("code").collect()]
    if buckets == 1 or not often:
        return docs.withColumn(bucket, F.pmod(code, F.lit(buckets)))
    # Equal rows are counted, which leaves few of them to move, and then made again with numbers.
    count, number = free_name(docs, "copies"), free_name(docs, "number")
    again = (docs.where(code.isin(often)).groupBy(*[F.col(f"`{c}`") for c in docs.columns]).agg(F.count("*").alias(count))
             .withColumn(number, F.explode(F.sequence(F.lit(1).cast("long"), F.col(count)))))
    return (docs.where(~code.isin(often)).withColumn(bucket, F.pmod(code, F.lit(buckets)))
            .unionByName(again.withColumn(bucket, F.pmod(F.xxhash64(code, number), F.lit(buckets))).drop(count, number)))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                 seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write `docs` to `folder` as Parquet, one sub-folder per shard, and return what was written.

    The result has the columns of `docs` and two more, `shard` and `slot` (the
    place within the shard, from 0 without gaps); columns of `docs` with these
    names lengthen the new ones. A seed gives the same shards again whatever the
    partitions of `docs`. Null ids and texts are rows like any other, repeated
    rows all stay, and an empty table gives empty shards.
    """
    shard, slot = free_name(docs, "shard"), free_name(docs, "slot")
    bucket, first = free_name(docs, "bucket"), free_name(docs, "first_place")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 64
    total = docs.agg(F.count("*").alias("n"), F.sum(size).alias("bytes")).first()
    rows, buckets = total["n"], max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    numbered = _numbered(docs, bucket, buckets, size, seed, bucket_bytes)
    before = Window.partitionBy(F.lit(0)).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: the place of its first row in the order of all rows.
    places = numbered.groupBy(bucket).count().select(bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first))
    columns = docs.columns

    def shuffled(table: pa.Table) -> pa.Table:
        own = table.select(columns)
        # Rows arrive in any order: sort them first, so that a repeated task gives the same shuffle.
        table = table.take(pa.compute.sort_indices(own, sort_keys=[(id_col, "ascending"), (text_col, "ascending")]))
        start = table[first][0].as_py()
        order = np.random.default_rng([seed, table[bucket][0].as_py()]).permutation(table.num_rows)
        place = start + np.arange(table.num_rows, dtype=np.int64)
        at = place * shards // rows
        return (table.select(columns).take(pa.array(order)).append_column(shard, pa.array(at.astype(np.int32)))
                .append_column(slot, pa.array(place - -(-at * rows // shards))))

    out = numbered.join(places, bucket).groupBy(bucket).applyInArrow(
        shuffled, StructType([*docs.schema, StructField(shard, IntegerType()), StructField(slot, LongType())]))
    out.write.partitionBy(shard).parquet(folder)
    return docs.sparkSession.read.schema(out.schema).parquet(folder)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, as read back from the written shards."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return write_shards(docs, new_scratch_dir(spark, "shards")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
