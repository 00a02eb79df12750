"""User and job activity: distinct users, sessions, quantiles and heavy hitters.

The approximate operators use mergeable sketches so that their state per group
stays bounded however hot the group is:

* distinct users: HyperLogLog sketches (``hll_sketch_agg``).  They are exact
  for small groups (the sketch keeps a list of hashed coupons until it fills),
  and per-day sketches can be unioned into any longer period.
* quantiles: ``percentile_approx`` summaries, merged map-side.
* heavy hitters: a Misra-Gries summary per partition, merged by adding counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.operators.tracking import tracked_events, timed_rows
from jobpulse.session import scratch_root

# The Misra-Gries closures run in Python workers: ship this module's code with
# them, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# log2 of the HLL register count: 2^14 registers, about 0.8% relative error.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
SESSION_BUCKET_MICROS = 5 * 60 * 1_000_000


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("bigint"))


def user_events(log: DataFrame) -> DataFrame:
    """Distinct tracked rows with an event time and a user id (null ids read 0)."""
    ev = tracked_events(log, extra_filter=F.col("uid").isNotNull(), more=("uid",))
    return ev.withColumns({"job_id": _zero("job_id"), "publisher_id": _zero("publisher_id")})


def approx_users_per_job(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact events and approximate distinct users per job."""
    out = user_events(log).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("uid", lg_k).alias("_s"))
    return out.select("job_id", "events", F.hll_sketch_estimate("_s").alias("users"))


def user_sketches_publisher_day(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per publisher and event date: events and a distinct-user sketch (binary).

    Stored sketches merge across days with ``merge_user_sketches``.
    """
    return user_events(log).groupBy("publisher_id", F.col("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("uid", lg_k).alias("users_sketch"))


def merge_user_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Union stored day sketches over ``by`` (e.g. per publisher over a month)."""
    return sketches.groupBy(*by).agg(F.sum("events").alias("events"),
                                     F.hll_union_agg("users_sketch").alias("users_sketch"))


def approx_users_publisher_day(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact events and approximate distinct users per publisher and day."""
    s = user_sketches_publisher_day(log, lg_k)
    return s.select("publisher_id", "event_date", "events",
                    F.hll_sketch_estimate("users_sketch").alias("users"))


def hourly_clicks_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per job: active hours and approximate median and 95th percentile clicks per hour."""
    clicks = tracked_events(log, actions=("click",)).withColumn("job_id", _zero("job_id"))
    hourly = clicks.groupBy("job_id", "event_date", "event_hour").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.95], accuracy)
    out = hourly.groupBy("job_id").agg(F.count(F.lit(1)).alias("hours"), q.alias("_q"))
    return out.select("job_id", "hours", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p95"))


# ---- heavy hitters --------------------------------------------------------------------

def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce a counter to at most k entries, each undercounted by the same amount."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summaries(k: int):
    """mapInPandas body: one Misra-Gries summary per partition plus its row count.

    The row count travels as a row with a null job_id (real ids are never null).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            total += len(b)
            counters = counters.add(b["job_id"].value_counts(), fill_value=0).astype("int64")
            counters = _misra_gries(counters, k)
        ids = pd.array(list(counters.index.astype("int64")) + [None], dtype="Int64")
        yield pd.DataFrame({"job_id": ids,
                            "count": list(counters.values.astype("int64")) + [total]})
    return run


def heavy_hitter_jobs(log: DataFrame, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Jobs drawing at least ``min_share`` of clicks, from one bounded-memory pass.

    Each partition keeps a Misra-Gries summary of at most ``1/error`` counters,
    which undercounts any job by at most ``error`` times the partition's rows;
    summed over partitions the estimate is within ``error`` times all clicks.
    Jobs are reported when the estimate reaches ``min_share - error``, so every
    job at ``min_share`` or more is reported and none below that is.
    """
    k = int(round(1 / error))
    clicks = tracked_events(log, actions=("click",)).select(_zero("job_id").alias("job_id"))
    parts = clicks.mapInPandas(_summaries(k), "job_id long, count long")
    # The merged summaries are small; stored once, they give the estimates and the total.
    scratch_root(log.sparkSession)
    merged = parts.groupBy("job_id").agg(F.sum("count").alias("clicks_est")).checkpoint()
    total = merged.where(F.col("job_id").isNull()).agg(F.max("clicks_est")).scalar()
    est = merged.where(F.col("job_id").isNotNull()).withColumn("total", total)
    share = F.col("clicks_est") / F.col("total")
    return est.where(share >= F.lit(min_share - error)).select(
        "job_id", "clicks_est", share.alias("share_est"))


# ---- sessions -------------------------------------------------------------------------

def in_sessions(events: DataFrame, gap_micros: int, bucket_micros: int) -> DataFrame:
    """Events (uid, event_micros, ...) with the start of their session in ``_session``.

    Ordering all of a user's events in one task would put a hot user on one
    executor, so events are ordered within a user's short time buckets only.  Two small
    per-bucket summaries carry what crosses bucket edges: the previous bucket's
    last event time (does the bucket's first event start a session?) and the
    latest session start so far (which session do a bucket's leading events
    continue?).  The summaries have one row per bucket in which a user is active.
    """
    ev = events.withColumn("_b", F.floor(F.col("event_micros") / F.lit(bucket_micros)).cast("bigint"))
    # The narrow, de-duplicated events feed three branches below; a checkpoint in
    # the shared checkpoint folder computes them once and cuts the lineage.
    scratch_root(events.sparkSession)
    ev = ev.checkpoint()

    buckets = ev.groupBy("uid", "_b").agg(F.max("event_micros").alias("_bmax"))
    by_user = Window.partitionBy("uid").orderBy("_b")
    buckets = buckets.withColumn("_prev_bmax", F.lag("_bmax").over(by_user)).drop("_bmax")

    in_bucket = Window.partitionBy("uid", "_b").orderBy("event_micros")
    ev = ev.join(buckets, ["uid", "_b"]).withColumn("_prev", F.lag("event_micros").over(in_bucket))
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bmax"))
    ev = ev.withColumn("_start", F.when(prev.isNull() | (F.col("event_micros") - prev > gap_micros),
                                        F.col("event_micros")))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_open", F.max("_start").over(upto))

    starts = ev.groupBy("uid", "_b").agg(F.max("_start").alias("_last_start"))
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carried", F.last("_last_start", ignorenulls=True).over(before)) \
        .drop("_last_start")
    return ev.join(starts, ["uid", "_b"]).withColumn("_session", F.coalesce("_open", "_carried"))


def user_sessions(log: DataFrame, gap_micros: int = SESSION_GAP_MICROS,
                  bucket_micros: int = SESSION_BUCKET_MICROS) -> DataFrame:
    """Sessions per user: a new one starts after more than ``gap`` of inactivity."""
    rows = timed_rows(log, extra_filter=F.col("uid").isNotNull(), more=("uid",))
    ev = in_sessions(rows.select("uid", "event_micros", "event_time", "custom_track", _zero("job_id").alias("job_id")),
                     gap_micros, bucket_micros)
    out = ev.groupBy("uid", "_session").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("custom_track") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("custom_track").isin("qualified", "unqualified"), 1)).alias("applications"),
        F.count_distinct("job_id").alias("jobs"))
    return out.drop("_session")


def action_sequences(log: DataFrame, least_share: float = 0.01, longest: int = 5) -> DataFrame:
    """(sequence, visits, share): sequences of actions that at least ``least_share`` of all visits contain.

    A visit is a session of two or more tracked events; others may lie between the
    actions of a sequence. A robot repeats one action without end, so runs are cut
    to ``longest`` actions, which leaves all sequences of that length as they are.
    """
    rows = tracked_events(log, extra_filter=F.col("uid").isNotNull(), more=("uid",))
    ev = in_sessions(rows.select("uid", "event_micros", "custom_track"), SESSION_GAP_MICROS, SESSION_BUCKET_MICROS)
    ordered = F.sort_array(F.collect_list(F.struct("event_micros", "custom_track")))["custom_track"]
    visits = ev.groupBy("uid", "_session").agg(ordered.alias("actions")).where(F.size("actions") > 1)
    before = lambda i: F.slice("actions", F.greatest(i - longest + 1, F.lit(1)), F.lit(longest + 1))
    cut = F.filter("actions", lambda a, i: (i < longest) | (F.size(F.array_distinct(before(i))) > 1))
    visits = visits.select(F.transform(cut, lambda a: F.array(a)).alias("actions")).checkpoint()
    total = visits.count()
    found = PrefixSpan(minSupport=least_share, maxPatternLength=longest, sequenceCol="actions").findFrequentSequentialPatterns(visits)
    return found.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("visits"), (F.col("freq") / F.lit(max(total, 1))).alias("share"))
