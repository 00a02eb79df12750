"""Model jobs: click anomalies and forecasts, conversion propensity, publisher clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators import models as ops
from jobpulse.session import use_utc
from jobpulse.sources.tables import Tables


def click_anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publisher hours with clicks far above the same hour's last seven days."""
    use_utc(spark)
    return ops.click_anomaly_flags(Tables(spark, base_dir).log())


def publisher_quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """A score per publisher from its conversions, rejected applications and suspicious hours."""
    use_utc(spark)
    return ops.publisher_quality_score(Tables(spark, base_dir).log())


def click_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next day's hourly clicks per publisher."""
    use_utc(spark)
    return ops.click_forecast(Tables(spark, base_dir).log())


def conversion_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion probability of each job-publisher day of the last three dates."""
    use_utc(spark)
    return ops.conversion_propensity(Tables(spark, base_dir).log())


def publisher_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publisher clusters by traffic mix and funnel rates, with outliers flagged."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    return ops.publisher_clustering(t.warehouse(), t.log())
