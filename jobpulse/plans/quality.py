"""Jobs reporting on the raw log's quality and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators import quality as ops
from jobpulse.session import stored, use_utc
from jobpulse.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base_dir)


def tracking_validation(spark: SparkSession, base_dir: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Log rows failing validation with their first failing check.

    The failing rows, all columns and the reason, are also appended to the
    quarantine table at ``quarantine_path``, by default a fresh folder.
    """
    bad = ops.validation_reason(_t(spark, base_dir).log()).where("reason is not null")
    found = stored(bad, "tracking_quarantine")
    if quarantine_path:
        found.write.mode("append").parquet(quarantine_path)
    return found.select("create_time", "ts", "custom_track", "reason")


def action_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored action values with row and event counts."""
    return ops.action_profile(_t(spark, base_dir).log())


def duplicate_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids stored more than once and whether the copies disagree."""
    return ops.duplicate_event_report(_t(spark, base_dir).log())


def null_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of missing keys and values."""
    return ops.null_key_profile(_t(spark, base_dir).log())


def clock_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily lag of the producer's ts text behind the UUID event time."""
    return ops.clock_skew_report(_t(spark, base_dir).log())


def idle_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs without tracked events."""
    t = _t(spark, base_dir)
    return ops.idle_jobs(t.log(), t.jobs())


def unknown_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job ids with events but no dimension row."""
    t = _t(spark, base_dir)
    return ops.unknown_jobs(t.log(), t.jobs())


def campaign_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job, events carrying another campaign than the job's own."""
    t = _t(spark, base_dir)
    return ops.campaign_mismatch(t.log(), t.jobs())


def referrer_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked traffic per referring host."""
    return ops.referrer_hosts(_t(spark, base_dir).log())


def utm_source_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, conversions and users per traffic source and day."""
    return ops.utm_source_performance(_t(spark, base_dir).log())


def first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last activity per job."""
    return ops.first_last_seen(_t(spark, base_dir).log())


def bid_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click bids per publisher."""
    return ops.bid_distribution(_t(spark, base_dir).log())


def new_vs_returning_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """New and returning active users per day."""
    return ops.new_vs_returning_users(_t(spark, base_dir).log())
