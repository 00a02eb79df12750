"""Jobs that set rows aside write them to the quarantine folders they are given."""

import os

from pyspark.sql import functions as F

from jobpulse.operators.quality import tracking_validation
from jobpulse.plans import core, quality
from jobpulse.sources.tables import Tables
from tests.conftest import data_dir


def test_validation_and_fact_rejects_are_written(spark, scratch):
    base = data_dir("odd")
    log = Tables(spark, base).log()
    q_path = os.path.join(scratch, "quarantine")
    out = quality.tracking_validation(spark, base, quarantine_path=q_path)
    written = spark.read.parquet(q_path)
    assert written.count() == out.count() == tracking_validation(log).count() > 0
    assert set(written.columns) >= set(log.columns) | {"reason"}

    r_path = os.path.join(scratch, "fact_rejects")
    core.hourly_facts(spark, base, rejects_path=r_path)
    rejects = spark.read.parquet(r_path)
    assert rejects.count() > 0
    assert rejects.where(F.col("custom_track").isin("click", "conversion", "qualified", "unqualified")
                         & F.col("ts").isNotNull()).count() == rejects.count()
    assert rejects.where(F.col("create_time").rlike(
        "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")).count() == 0
