"""Arrival delay of topic records: how long after its event time each record arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.event_time import MICROS_PER_DAY, is_uuid_v1
from jobpulse.functions.text import format_ts
from jobpulse.operators.facts import DEFAULT_CUTOFF
from jobpulse.operators.messages import valid_events
from jobpulse.operators.tracking import is_tracked, with_event_time

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def with_delay(messages: DataFrame) -> DataFrame:
    """Valid records with an event time, their arrival date and delay in seconds."""
    ev = with_event_time(valid_events(messages)).where(F.col("event_micros").isNotNull())
    delay = (F.unix_micros("timestamp") - F.col("event_micros")) / F.lit(1e6)
    return ev.withColumns({"delay": delay, "arrival_date": F.to_date("timestamp")})


def late_arrivals(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per arrival date: records, those later than the threshold, and the worst delay."""
    return with_delay(messages).groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late"),
        F.max("delay").cast("bigint").alias("max_delay_seconds"))


def delay_quantiles(messages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per arrival date: records and approximate 50th, 90th and 99th percentile delay.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    busy day is summarised map-side instead of being sorted in one task.
    """
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    out = with_delay(messages).groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return out.select("arrival_date", "records", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def missed_late_events(messages: DataFrame, warehouse: DataFrame, log: DataFrame) -> DataFrame:
    """Tracked events whose ts was already below the next load's cutoff when they first arrived.

    Loads ran at the warehouse's load times, and run every 24 hours after the
    last; there is one load time per load, so they fit in one array.
    """
    fields = ["custom_track", "job_id", "publisher_id", "ts"]
    first = valid_events(messages).groupBy("create_time").agg(
        F.min(F.struct("timestamp", "partition", "offset", *fields)).alias("v"))
    loads = warehouse.agg(F.sort_array(F.collect_set("latest_update_time"))).scalar()
    day = F.lit(MICROS_PER_DAY)
    arrived = first.select("create_time", *[F.col(f"v.{c}").alias(c) for c in fields],
                           F.col("v.timestamp").alias("arrived_at"), loads.alias("loads"))
    before = F.array_max(F.filter("loads", lambda t: t <= F.col("arrived_at")))
    since = F.unix_micros("arrived_at") - F.unix_micros("last")
    newest = F.when(F.col("last") == F.array_max("loads"),
                    F.timestamp_micros(F.unix_micros("last") + since - F.pmod(since, day))).otherwise(F.col("last"))
    late = arrived.withColumn("last", before).withColumn(
        "cutoff", F.coalesce(format_ts(newest), F.lit(DEFAULT_CUTOFF)))
    return late.where(is_tracked() & is_uuid_v1("create_time") & (F.col("ts") < F.col("cutoff"))) \
        .join(log.select("create_time"), "create_time", "left_anti") \
        .select("create_time", "custom_track", "job_id", "publisher_id", "ts", "arrived_at", "cutoff")
