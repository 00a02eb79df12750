"""Dimension jobs over ``job`` and ``master_publisher``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators import dimensions as ops
from jobpulse.session import use_utc
from jobpulse.sources.tables import Tables


def job_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs with typed ids for joining to events."""
    use_utc(spark)
    return ops.job_dimension(Tables(spark, base_dir).jobs())


def valid_group_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer job groups with their job counts."""
    use_utc(spark)
    return ops.valid_group_ids(Tables(spark, base_dir).jobs())


def distinct_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct publisher ids with their row counts."""
    use_utc(spark)
    return ops.distinct_publishers(Tables(spark, base_dir).publishers())


def publisher_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current row of each publisher."""
    use_utc(spark)
    return ops.publisher_current(Tables(spark, base_dir).publishers())


def job_dimension_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of data-quality issues in the job dimension."""
    use_utc(spark)
    return ops.job_dimension_quality(Tables(spark, base_dir).jobs())
