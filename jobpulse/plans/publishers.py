"""Jobs that tell what publishers are worth and which to pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators import publishers as ops
from jobpulse.session import use_utc
from jobpulse.sources.tables import Tables


def publisher_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of its audience each publisher shares with every other."""
    return ops.audience_overlap(Tables(spark, base_dir).log())


def paused_publisher_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and spend that publishers brought while they were paused or not yet listed."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    return ops.paused_spend(t.log(), t.publishers())


def time_to_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after the first click users convert, per publisher, with cases still open."""
    use_utc(spark)
    return ops.time_to_conversion(Tables(spark, base_dir).log())
