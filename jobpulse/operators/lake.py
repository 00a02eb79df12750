"""Compaction of the tracking log into a date-partitioned lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.event_time import is_uuid_v1, micros_to_date, uuid_v1_micros
from jobpulse.schemas import LOG_COLUMNS
from jobpulse.sources.files import read_or_empty


def compacted(log: DataFrame) -> DataFrame:
    """Distinct log rows with an event time, plus their UTC event_date."""
    rows = log.where(is_uuid_v1("create_time")).select(*LOG_COLUMNS)
    return rows.withColumn("event_date", micros_to_date(uuid_v1_micros("create_time"))).dropDuplicates()


def rejects(log: DataFrame) -> DataFrame:
    """Distinct log rows without an event time, with the reason they were set aside."""
    return log.where(~is_uuid_v1("create_time")).dropDuplicates().withColumn("reason", F.lit("bad_create_time"))


def write_compacted(log: DataFrame, lake_path: str, rejects_path: str) -> None:
    """Add the rows of ``log`` that the lake does not hold yet, and likewise its rejects.

    The log can be compacted in slices, in any order and again after a failure:
    rows already stored, late events among them, neither go nor repeat.  Rows
    are gathered by date before the write; adaptive execution splits a large
    date over several tasks and packs small ones together.
    """
    spark = log.sparkSession
    rows, bad = compacted(log), rejects(log)
    dates = rows.select("event_date").distinct()
    stored = read_or_empty(spark, lake_path, rows.schema).join(dates, "event_date", "left_semi").select(*rows.columns)
    (rows.exceptAll(stored).hint("rebalance", "event_date")
     .write.mode("append").partitionBy("event_date").parquet(lake_path))
    bad.exceptAll(read_or_empty(spark, rejects_path, bad.schema)).write.mode("append").parquet(rejects_path)
