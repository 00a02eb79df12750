"""Data-quality and traffic reports over the raw tracking log.

Reports that count events work on distinct log rows (``tracked_events`` or
``timed_rows``), so a row stored twice is counted once; the filters are applied
before the de-duplication so that only the rows a report needs are shuffled.
Grouped counts rely on Spark's partial aggregation, which keeps a hot job or
publisher from concentrating raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.event_time import floor_div, is_uuid_v1
from jobpulse.functions.text import is_blank, is_exact_ts, strip_ws, ts_to_time, url_host
from jobpulse.operators.joins import broadcast_if_small
from jobpulse.operators.tracking import (is_tracked, timed_rows, tracked_events,
                                         with_event_time)
from jobpulse.schemas import LOG_COLUMNS


def validation_reason(log: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check of a row, null when it passes."""
    reason = (F.when(~is_uuid_v1("create_time"), "bad_create_time")
              .when(is_blank("ts"), "missing_ts")
              .when(~is_exact_ts("ts"), "bad_ts")
              .when(~is_tracked(), "unknown_action"))
    return log.withColumn("reason", reason)


def tracking_validation(log: DataFrame) -> DataFrame:
    """Rows failing validation (repeats kept), with the first reason each fails."""
    return validation_reason(log).where(F.col("reason").isNotNull()) \
        .select("create_time", "ts", "custom_track", "reason")


def action_profile(log: DataFrame) -> DataFrame:
    """Each stored action value: rows, distinct event ids, and whether it is tracked."""
    out = log.groupBy("custom_track").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct("create_time").alias("events"))
    return out.withColumn("tracked", is_tracked())


def duplicate_event_report(log: DataFrame) -> DataFrame:
    """Event ids stored more than once, with how many distinct versions they have."""
    versions = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    out = versions.groupBy("create_time").agg(F.sum("_n").alias("copies"),
                                              F.count(F.lit(1)).alias("versions"))
    return out.where(F.col("copies") > 1) \
        .withColumn("conflicting", F.col("versions") > 1)


def null_key_profile(log: DataFrame) -> DataFrame:
    """Daily counts of missing keys and values, every stored row counted."""
    rows = with_event_time(log)

    def n(cond):
        return F.count(F.when(cond, 1))

    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("job_id").isNull()).alias("null_job"),
        n(F.col("publisher_id").isNull()).alias("null_publisher"),
        n(F.col("campaign_id").isNull()).alias("null_campaign"),
        n(F.col("group_id").isNull()).alias("null_group"),
        n(F.col("custom_track").isNull()).alias("null_action"),
        n((F.col("custom_track") == "click") & F.col("bid").isNull()).alias("null_click_bid"),
        n(is_blank("ts")).alias("missing_ts"),
    )


def clock_skew_report(log: DataFrame) -> DataFrame:
    """Per event date, how far the producer's ts text lags the UUID time."""
    rows = timed_rows(log, extra_filter=is_exact_ts("ts"))
    event_s = floor_div(F.col("event_micros"), 1_000_000)
    lag = F.unix_seconds(ts_to_time("ts")) - event_s
    return rows.withColumn("lag", lag).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > 60, 1)).alias("late_rows"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("early_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )


def idle_jobs(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs of the dimension that no tracked event names."""
    active = log.where(is_tracked() & is_uuid_v1("create_time") & F.col("job_id").isNotNull()) \
        .select("job_id").distinct()
    return jobs.select(F.col("id").alias("job_id"), "company_id", "campaign_id") \
        .join(active, "job_id", "left_anti")


def unknown_jobs(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job ids with tracked events but no row in the job dimension.

    Events are aggregated per job first, so the anti join sees one row per job.
    """
    per_job = tracked_events(log).where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))
    known = broadcast_if_small(jobs.select(F.col("id").alias("job_id")))
    return per_job.join(known, "job_id", "left_anti")


def campaign_mismatch(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job, tracked events whose campaign is not the job's own.

    Events are counted per (job, campaign) before the join, so a hot job
    contributes one row per campaign rather than one per event.
    """
    pairs = tracked_events(log).where(F.col("campaign_id").isNotNull() & F.col("job_id").isNotNull()) \
        .groupBy("job_id", "campaign_id").agg(F.count(F.lit(1)).alias("_n"))
    own = jobs.where(F.col("campaign_id").isNotNull()) \
        .select(F.col("id").alias("job_id"), F.col("campaign_id").alias("_own"))
    joined = pairs.join(broadcast_if_small(own), "job_id")
    out = joined.groupBy("job_id").agg(
        F.sum("_n").alias("events"),
        F.coalesce(F.sum(F.when(F.col("campaign_id") != F.col("_own"), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("mismatched"))
    return out.withColumn("share", F.col("mismatched") / F.col("events"))


def referrer_hosts(log: DataFrame) -> DataFrame:
    """Tracked events, clicks and conversions per referring host."""
    ev = tracked_events(log, more=("rl",)).withColumn("host", url_host("rl"))
    return ev.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("custom_track") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("custom_track") == "conversion", 1)).alias("conversions"))


def utm_source_performance(log: DataFrame) -> DataFrame:
    """Clicks, conversions and distinct users per traffic source and event date."""
    ev = tracked_events(log, actions=("click", "conversion"), more=("utm_source", "uid"))
    ev = ev.withColumn("source", F.lower(strip_ws("utm_source")))
    return ev.groupBy("source", "event_date").agg(
        F.count(F.when(F.col("custom_track") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("custom_track") == "conversion", 1)).alias("conversions"),
        F.count_distinct("uid").alias("users"))


def first_last_seen(log: DataFrame) -> DataFrame:
    """First and last event time, events and active days per job."""
    ev = tracked_events(log).withColumn("job_id", F.coalesce("job_id", F.lit(0).cast("bigint")))
    return ev.groupBy("job_id").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("event_date").alias("active_days"))


def bid_distribution(log: DataFrame) -> DataFrame:
    """Clicks per publisher and stored bid, with each bid's share of the publisher."""
    ev = tracked_events(log, actions=("click",)) \
        .withColumn("publisher_id", F.coalesce("publisher_id", F.lit(0).cast("bigint")))
    per_bid = ev.groupBy("publisher_id", "bid").agg(F.count(F.lit(1)).alias("clicks"))
    # A publisher has at most a handful of distinct bids, so this window is small.
    w = Window.partitionBy("publisher_id")
    return per_bid.withColumn("share", F.col("clicks") / F.sum("clicks").over(w))


def new_vs_returning_users(log: DataFrame) -> DataFrame:
    """Per event date: active users, those first seen that date, and returning ones."""
    ev = tracked_events(log, extra_filter=F.col("uid").isNotNull(), more=("uid",))
    user_days = ev.select("uid", "event_date").distinct()
    # One row per user and active day, so each user's window is bounded by the calendar.
    first = user_days.withColumn("_first", F.min("event_date").over(Window.partitionBy("uid")))
    out = first.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("event_date") == F.col("_first"), 1)).alias("new_users"))
    return out.withColumn("returning", F.col("users") - F.col("new_users"))

