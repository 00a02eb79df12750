"""Warehouse report jobs (read ``hourly_facts``, return one report each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators import reports as ops
from jobpulse.session import use_utc
from jobpulse.sources.tables import Tables


def _wh(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, base_dir).warehouse()


def daily_job_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals per job with cost per click."""
    return ops.daily_job_summary(_wh(spark, base_dir))


def publisher_daily_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily clicks, spend, conversions, cost per click and conversion rate per publisher."""
    return ops.publisher_daily_performance(_wh(spark, base_dir))


def campaign_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily spend per campaign and its share of the day."""
    return ops.campaign_daily_spend(_wh(spark, base_dir))


def company_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily spend and activity per employer."""
    return ops.company_daily_spend(_wh(spark, base_dir))


def group_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily funnel totals per job group."""
    return ops.group_daily_metrics(_wh(spark, base_dir))


def hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic by hour of day with averages per active day."""
    return ops.hour_of_day_profile(_wh(spark, base_dir))


def weekly_publisher_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly (Monday-based) totals per publisher."""
    return ops.weekly_publisher_summary(_wh(spark, base_dir))


def job_conversion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion and qualification rates per job."""
    return ops.job_conversion_rates(_wh(spark, base_dir))


def campaign_cost_per_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per conversion and per qualified application per campaign."""
    return ops.campaign_cost_per_conversion(_wh(spark, base_dir))


def publisher_click_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each publisher's share of a day's clicks and its rank that day."""
    return ops.publisher_click_share(_wh(spark, base_dir))


def publisher_spend_day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily spend per publisher against the previous calendar day."""
    return ops.publisher_spend_day_over_day(_wh(spark, base_dir))


def job_rolling_7day_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per job per day with a trailing seven-day total."""
    return ops.job_rolling_7day_clicks(_wh(spark, base_dir))


def campaign_running_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative spend per campaign hour by hour."""
    return ops.campaign_running_spend(_wh(spark, base_dir))


def spend_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and clicks with subtotals by date, publisher and campaign."""
    return ops.spend_rollup(_wh(spark, base_dir))


def top_jobs_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most-clicked jobs of each day."""
    return ops.top_jobs_daily(_wh(spark, base_dir))


def top_publishers_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty publishers with the highest total spend."""
    return ops.top_publishers_by_spend(_wh(spark, base_dir))
