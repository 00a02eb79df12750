"""Reproducible stand-in tracking events drawn from the dimensions.

Each field of each event is drawn independently and uniformly, with
replacement, from a pool built from the dimensions.  Draws come from a 64-bit
hash of (seed, field, event id), never from ``rand()``, so the same n, seed and
start time give the same rows on any cluster and any partitioning.  Pools are
numbered 0..size-1 in value order; equal values (a campaign shared by several
jobs) keep one slot each, so they weigh more, like a list with repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.functions.event_time import GREGORIAN_TO_UNIX_TICKS, uuid_v1_text
from jobpulse.functions.text import TS_FORMAT, int_from_text
from jobpulse.operators.joins import broadcast_if_small
from jobpulse.session import scratch_root

# Action weights of the generated traffic: clicks 70%, the others 10% each.
ACTION_WEIGHTS = [("click", 70), ("conversion", 10), ("qualified", 10), ("unqualified", 10)]
TICKS_PER_SECOND = 10_000_000


def draw(seed: int, field: str, size: int | Column) -> Column:
    """A uniform integer in [0, size) from the hash of (seed, field, event_id)."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("event_id")), size)


def numbered(spark: SparkSession, values: DataFrame) -> tuple[DataFrame, int]:
    """(slot, value) for a one-column pool, slots 0..size-1 in value order.

    The pool is range-sorted and checkpointed, which fixes its partitions and
    their order; each row's slot is its partition's offset (a running total
    over one count per partition) plus its position in the partition.  The
    numbering never gathers the pool in one task and runs in the JVM.
    """
    scratch_root(spark)
    ordered = values.toDF("value").orderBy("value").checkpoint()
    rows = ordered.select("value", F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias("_rid"))
    counts = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the pool, so this window is small.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    first_id = F.shiftleft(F.col("_pid").cast("bigint"), 33)
    pool = rows.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + F.col("_rid") - first_id).alias("slot"), "value")
    size = sum(r["_n"] for r in counts.collect())
    return pool, size


def pools(jobs: DataFrame, publishers: DataFrame) -> dict[str, DataFrame]:
    return {
        "job_id": jobs.select(F.col("id").cast("bigint")),
        "campaign_id": jobs.where(F.col("campaign_id").isNotNull()).select(F.col("campaign_id").cast("bigint")),
        "group_id": jobs.select(int_from_text("group_id").alias("g")).where(F.col("g").isNotNull()),
        "publisher_id": publishers.where(F.col("id").isNotNull()).select(F.col("id").cast("bigint")).distinct(),
    }


def synthetic_events(spark: SparkSession, jobs: DataFrame, publishers: DataFrame, n: int,
                     seed: int, start: str) -> DataFrame:
    """Exactly ``n`` events, ids 0..n-1, with ts = start + id seconds.

    create_time is a version-1 UUID whose time lies inside the event's second
    (sub-second ticks drawn from the hash) and whose node field is the event
    id, so all ids are distinct.
    """
    events = spark.range(n).withColumnRenamed("id", "event_id")
    start_s = F.unix_seconds(F.to_timestamp(F.lit(start), TS_FORMAT))
    second = start_s + F.col("event_id")
    ticks = (second * F.lit(TICKS_PER_SECOND) + F.lit(GREGORIAN_TO_UNIX_TICKS)
             + draw(seed, "tick", TICKS_PER_SECOND))
    u = draw(seed, "custom_track", 100)
    action, bound = None, 0
    for name, weight in ACTION_WEIGHTS:
        bound += weight
        action = (F.when(u < bound, name) if action is None else action.when(u < bound, name))
    events = events.select(
        "event_id",
        uuid_v1_text(ticks, draw(seed, "clock_seq", 1 << 14), F.col("event_id")).alias("create_time"),
        draw(seed, "bid", 2).cast("int").alias("bid"),
        action.alias("custom_track"),
        F.date_format(F.timestamp_seconds(second), TS_FORMAT).alias("ts"),
    )
    for field, values in pools(jobs, publishers).items():
        pool, size = numbered(spark, values)
        if size == 0:
            events = events.withColumn(field, F.lit(None).cast("bigint"))
            continue
        slot = f"_{field}_slot"
        events = events.withColumn(slot, draw(seed, field, size))
        pool = pool.select(F.col("slot").alias(slot), F.col("value").cast("bigint").alias(field))
        events = events.join(broadcast_if_small(pool), slot, "left").drop(slot)
    return events.select("event_id", "create_time", "bid", "campaign_id", "custom_track",
                         "group_id", "job_id", "publisher_id", "ts")
