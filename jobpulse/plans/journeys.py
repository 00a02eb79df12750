"""Jobs that follow single users over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators import credit, related
from jobpulse.operators import journeys as ops
from jobpulse.session import use_utc
from jobpulse.sources.tables import Tables


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, base_dir).log()


def conversion_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions per publisher, as carried by the event and as earned by the last click."""
    return ops.conversion_attribution(_log(spark, base_dir))


def repeat_click_spend(spark: SparkSession, base_dir: str, window_minutes: int = 30) -> DataFrame:
    """What each publisher's clicks cost a day, and how much of it repeats a recent click."""
    return ops.repeat_click_spend(_log(spark, base_dir), window_minutes * 60_000_000)


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users of each weekly cohort come back in later weeks."""
    return ops.user_retention(_log(spark, base_dir))


def related_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each job, the ten jobs that most share its users."""
    return related.related_jobs(_log(spark, base_dir), Tables(spark, base_dir).jobs())


def multi_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions shared among all publishers whose clicks led to them."""
    return credit.multi_touch_attribution(_log(spark, base_dir))
