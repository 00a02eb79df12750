"""Core jobs: event time, per-action metrics, the hourly funnel and fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.event_time import (float32_micros, micros_to_date, micros_to_hour,
                                           micros_to_time)
from jobpulse.functions.text import format_ts
from jobpulse.operators import facts as facts_ops
from jobpulse.operators import funnel as funnel_ops
from jobpulse.operators.warehouse import cutoff_text
from jobpulse.operators.tracking import (FLOAT32, fill_ids, has_event_time, tracked_events,
                                         with_event_time)
from jobpulse.schemas import EVENT_FIELDS
from jobpulse.session import new_scratch_dir, scratch_root, use_utc
from jobpulse.sources.tables import Tables

# Load time stamped on fact rows when a caller gives none, so reruns give identical rows.
DEFAULT_LOAD_TIME = "2026-06-01 00:00:00"


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct create_time with its decoded UTC time, date, hour and text form."""
    use_utc(spark)
    ids = Tables(spark, base_dir).log().select("create_time").distinct()
    out = with_event_time(ids)
    return out.select(
        "create_time",
        F.col("event_time"),
        F.col("event_date"),
        F.col("event_hour"),
        format_ts("event_time").alias("event_ts"),
    )


def event_time_float32(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the older loader's 32-bit float time moves each event, and which change hour."""
    use_utc(spark)
    ids = Tables(spark, base_dir).log().select("create_time").where(has_event_time()).distinct()
    exact = with_event_time(ids)
    out = exact.withColumn("f32_micros", float32_micros(F.col("event_micros")))
    return out.select(
        "create_time",
        F.col("event_time").alias("exact_time"),
        micros_to_time(F.col("f32_micros")).alias("f32_time"),
        ((F.col("f32_micros") - F.col("event_micros")) / F.lit(1e6)).alias("shift_seconds"),
        ((micros_to_date(F.col("f32_micros")) != F.col("event_date"))
         | (micros_to_hour(F.col("f32_micros")) != F.col("event_hour"))).alias("hour_changed"),
    )


def _events(spark: SparkSession, base_dir: str, actions=None) -> DataFrame:
    use_utc(spark)
    log = Tables(spark, base_dir).log()
    return tracked_events(log) if actions is None else tracked_events(log, actions=actions)


def hourly_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """All funnel metrics per job, date, hour, publisher, campaign and group."""
    return funnel_ops.hourly_funnel(_events(spark, base_dir))


def click_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, click spend and mean bid per fact key."""
    return funnel_ops.click_metrics(_events(spark, base_dir, ("click",)))


def conversion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion events per fact key."""
    return funnel_ops.action_counts(_events(spark, base_dir, ("conversion",)), "conversion")


def qualified_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualified application events per fact key."""
    return funnel_ops.action_counts(_events(spark, base_dir, ("qualified",)), "qualified")


def unqualified_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unqualified application events per fact key."""
    return funnel_ops.action_counts(_events(spark, base_dir, ("unqualified",)), "unqualified")


def hourly_facts(spark: SparkSession, base_dir: str, cutoff: str = facts_ops.DEFAULT_CUTOFF,
                 load_time: str = DEFAULT_LOAD_TIME, rejects_path: str | None = None) -> DataFrame:
    """Fact rows of one load: log rows with ts >= cutoff, enriched with company.

    Tracked rows of the load whose create_time is not a version-1 UUID are
    appended to ``rejects_path``, by default a fresh folder.
    """
    use_utc(spark)
    t = Tables(spark, base_dir)
    rows, rejects = facts_ops.load_rows(t.log(), cutoff)
    rejects.write.mode("append").parquet(rejects_path or new_scratch_dir(spark, "hourly_facts_rejects"))
    return facts_ops.build_hourly_facts(rows, t.jobs(), load_time, cutoff, log_is_distinct=True).facts


def hourly_facts_float32(spark: SparkSession, base_dir: str,
                         cutoff: str = facts_ops.DEFAULT_CUTOFF,
                         load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Fact rows bucketed by the older loader's 32-bit float event time."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    return facts_ops.build_hourly_facts(t.log(), t.jobs(), load_time, cutoff,
                                        precision=FLOAT32).facts


def merge_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel built the long way: four per-action aggregates merged by full joins.

    Kept to cross-check the one-pass funnel.  The narrow, de-duplicated events
    are checkpointed once, so the four aggregates share one scan of the log.
    """
    scratch_root(spark)
    ev = _events(spark, base_dir).select(
        "job_id", "publisher_id", "campaign_id", "group_id", "event_date", "event_hour",
        "custom_track", "bid").checkpoint()
    return funnel_ops.merge_metrics(funnel_ops.click_metrics(ev),
                                    funnel_ops.action_counts(ev, "conversion"),
                                    funnel_ops.action_counts(ev, "qualified"),
                                    funnel_ops.action_counts(ev, "unqualified"))


def action_views_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel expressed in Spark SQL over a temporary view of tracked events."""
    return funnel_ops.action_views_sql(spark, _events(spark, base_dir))


def company_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel rows with each job's company, plus one row per job without events."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    return facts_ops.enrich(funnel_ops.hourly_funnel(tracked_events(t.log())), t.jobs())


def latest_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest stored ts text of the log, any action (null when none)."""
    use_utc(spark)
    return Tables(spark, base_dir).log().agg(F.max("ts").alias("latest_event_ts"))


def events_since(spark: SparkSession, base_dir: str, cutoff: str | None = None) -> DataFrame:
    """The eight analytic columns of log rows a load would read: ts text at or after
    the cutoff (by default the warehouse's current cutoff)."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    if cutoff is None:
        cutoff = cutoff_text(t.warehouse())
    return t.log().where(facts_ops.load_window(cutoff)).select(*EVENT_FIELDS)


def tracked_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tracked events with their event time buckets and ids defaulted to 0."""
    ev = fill_ids(_events(spark, base_dir)).withColumn("bid", F.coalesce("bid", F.lit(0)))
    return ev.select("create_time", "custom_track", "bid", "job_id", "publisher_id", "campaign_id",
                     "group_id", "event_time", "event_date", "event_hour")


def job_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each job's daily funnel from clicks to qualified applications to conversions."""
    return funnel_ops.job_funnel_daily(_events(spark, base_dir, ("click", "qualified", "conversion")))
