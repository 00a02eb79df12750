"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.session import new_scratch_dir
from jobpulse.sources.tables import read_table

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WORD_GAP = r"[\x20\x09-\x0D]+"

#: Rows of text handed to a Python worker at once; texts may be long.
TEXTS_PER_BATCH = 500


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The `documents` table of a folder of Parquet tables."""
    return read_table(spark, base_dir, "documents")


def small_batches(spark: SparkSession) -> None:
    """Keep the text batches sent to Python workers small enough for their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, lengthened until no column of `df` has the name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder of the shared scratch space and read it back.

    This cuts the lineage: later jobs do not repeat the work, also after an
    executor is lost.
    """
    path = new_scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def sha256_in_order(rows: DataFrame, key: str, order: list[str], text: str, between: str = "") -> DataFrame:
    """(`key`, sha256) of each key's texts, joined by `between` in the given order.

    A checksum needs its texts one after the other; they pass by and are not held.
    """
    small_batches(rows.sparkSession)
    joint = between.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for k, t in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if digest is not None and k == current:
                    digest.update(joint)
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = k, hashlib.sha256()
                digest.update(t.encode())
            yield as_batch(batch.schema.field(0).type, done)
        if digest is not None:
            yield as_batch(batch.schema.field(0).type, [(current, digest.hexdigest())])

    def as_batch(key_type: pa.DataType, done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], key_type), pa.array([d for _, d in done], pa.string())],
                                          names=[key, "sha256"])

    return (rows.repartition(key).sortWithinPartitions(key, *order).select(key, text)
            .mapInArrow(run, f"`{key}` {dict(rows.dtypes)[key]}, sha256 string"))
