"""Loads applied to a warehouse folder agree with the one-pass jobs."""

import os

from pyspark.sql import functions as F

from jobpulse.operators import warehouse as wh_ops
from jobpulse.plans import warehouse as jobs
from jobpulse.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_dir


def _copy_warehouse(spark, base, path):
    Tables(spark, base).warehouse().write.parquet(path)


def test_appended_loads_equal_one_pass_catchup(spark, scratch):
    base = data_dir("odd")
    t = Tables(spark, base)
    path = os.path.join(scratch, "wh")
    _copy_warehouse(spark, base, path)
    times = ["2026-05-26 01:05:00", "2026-05-27 01:05:00", "2026-05-28 01:05:00"]
    jobs.replay_loads(spark, path, t.log(), t.jobs(), times)
    applied = spark.read.parquet(path)
    one_pass = jobs.catchup_loads(spark, base, load_times=times)
    assert rows_of(applied.select(*one_pass.columns).collect()) == rows_of(one_pass.collect())


def test_single_append_equals_incremental_and_keeps_old_rows(spark, scratch):
    base = data_dir("sf0.001")
    t = Tables(spark, base)
    path = os.path.join(scratch, "wh")
    _copy_warehouse(spark, base, path)
    before = spark.read.parquet(path).count()
    jobs.append_load(spark, path, t.log(), t.jobs(), "2026-05-26 01:05:00")
    after = spark.read.parquet(path)
    expected = wh_ops.incremental(t.warehouse(), t.log(), t.jobs(), "2026-05-26 01:05:00")
    assert rows_of(after.select(*expected.columns).collect()) == rows_of(expected.collect())
    assert after.count() > before


def test_restate_is_idempotent_and_leaves_earlier_days(spark, scratch):
    base = data_dir("odd")
    t = Tables(spark, base)
    once = wh_ops.restate(t.warehouse(), t.log(), t.jobs(), "2026-05-20", "2026-06-01 01:05:00")
    out = os.path.join(scratch, "v1")
    jobs.write_restated(spark, t.warehouse(), t.log(), t.jobs(), "2026-05-20", "2026-06-01 01:05:00", out)
    again = wh_ops.restate(spark.read.parquet(out).select(*once.columns), t.log(), t.jobs(), "2026-05-20",
                           "2026-06-01 01:05:00")
    assert rows_of(once.collect()) == rows_of(again.collect())
    early = F.col("dates") < F.lit("2026-05-20").cast("date")
    assert rows_of(once.where(early).collect()) == rows_of(t.warehouse().select(*once.columns).where(early).collect())


def test_catchup_plan_resumes_from_previous_run():
    runs = wh_ops.catchup_plan("2026-05-25 01:05:17", ["2026-05-26 01:05:00", "2026-05-27 01:05:00"])
    assert runs == [(1, "2026-05-25 01:05:17", "2026-05-26 01:05:00"),
                    (2, "2026-05-26 01:05:00", "2026-05-27 01:05:00")]
