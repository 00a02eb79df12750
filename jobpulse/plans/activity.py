"""User and job activity jobs: distinct users, sessions, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators import activity as ops
from jobpulse.session import use_utc
from jobpulse.sources.tables import Tables


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, base_dir).log()


def approx_users_per_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and approximate distinct users per job."""
    return ops.approx_users_per_job(_log(spark, base_dir))


def approx_users_publisher_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and approximate distinct users per publisher and day."""
    return ops.approx_users_publisher_day(_log(spark, base_dir))


def hourly_clicks_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of a job's clicks per active hour."""
    return ops.hourly_clicks_quantiles(_log(spark, base_dir))


def heavy_hitter_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs with at least one percent of all clicks, from bounded-memory summaries."""
    return ops.heavy_hitter_jobs(_log(spark, base_dir))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """User sessions split by 30 minutes of inactivity."""
    return ops.user_sessions(_log(spark, base_dir))


def action_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of actions common in users' visits."""
    return ops.action_sequences(_log(spark, base_dir))
