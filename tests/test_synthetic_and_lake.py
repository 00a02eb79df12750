import datetime as dt
import os

from pyspark.sql import functions as F

from jobpulse.functions.event_time import uuid_v1_micros
from jobpulse.operators import lake, synthetic
from jobpulse.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_dir

START = "2026-01-01 00:00:00"


def test_synthetic_events_are_reproducible_and_well_formed(spark):
    t = Tables(spark, data_dir("odd"))
    n = 100_000
    a = synthetic.synthetic_events(spark, t.jobs(), t.publishers(), n, 5, START)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synthetic.synthetic_events(spark, t.jobs().repartition(5), t.publishers().repartition(2), n, 5, START)
        assert rows_of(a.collect()) == rows_of(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = a.withColumn("m", uuid_v1_micros("create_time")).collect()
    assert len(rows) == n and sorted(r.event_id for r in rows) == list(range(n))
    assert len({r.create_time for r in rows}) == n
    t0 = dt.datetime(2026, 1, 1)
    for r in rows[:2000]:
        sec = t0 + dt.timedelta(seconds=r.event_id)
        assert r.ts == sec.strftime("%Y-%m-%d %H:%M:%S")
        assert 0 <= r.m - int(sec.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 < 1_000_000
    share = {k: sum(1 for r in rows if r.custom_track == k) / n for k in ("click", "conversion", "qualified", "unqualified")}
    assert abs(share["click"] - 0.7) < 0.01 and all(abs(share[k] - 0.1) < 0.01 for k in share if k != "click")
    jobs = {r.id for r in t.jobs().collect()}
    pubs = {r.id for r in t.publishers().where(F.col("id").isNotNull()).collect()}
    assert all(r.job_id in jobs and r.publisher_id in pubs and r.bid in (0, 1) for r in rows)


def test_compaction_writes_partitions_and_rejects(spark, scratch):
    log = Tables(spark, data_dir("odd")).log()
    lake_path, rej_path = os.path.join(scratch, "lake"), os.path.join(scratch, "rejects")
    lake.write_compacted(log, lake_path, rej_path)
    written = spark.read.parquet(lake_path)
    assert rows_of(written.collect()) == rows_of(lake.compacted(log).select(*written.columns).collect())
    assert any(d.startswith("event_date=") for d in os.listdir(lake_path))
    assert spark.read.parquet(rej_path).count() == lake.rejects(log).count() > 0


def test_facts_from_compacted_lake_equal_facts_from_raw_log(spark, scratch):
    from jobpulse.plans import core
    from jobpulse.plans import lake as lake_jobs
    base = data_dir("odd")
    lake_path = os.path.join(scratch, "lake")
    lake.write_compacted(Tables(spark, base).log(), lake_path, os.path.join(scratch, "rejects"))
    from_lake = lake_jobs.facts_from_lake(spark, lake_path, base)
    assert rows_of(from_lake.collect()) == rows_of(core.hourly_facts(spark, base).collect())
    # The lake holds each row once: the de-duplication by row hash was skipped.
    assert "_row" not in _plan(from_lake) and "_row" in _plan(core.hourly_facts(spark, base))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_compaction_in_slices_and_again_loses_nothing(spark, scratch):
    log = Tables(spark, data_dir("odd")).log()
    once, bad = os.path.join(scratch, "once"), os.path.join(scratch, "once-bad")
    lake.write_compacted(log, once, bad)
    parts, parts_bad = os.path.join(scratch, "parts"), os.path.join(scratch, "parts-bad")
    half = F.pmod(F.xxhash64("id", "ts"), F.lit(2))
    for part in (0, 1, 1):  # both halves hold rows of most dates; the second is run again
        lake.write_compacted(log.where(half == part), parts, parts_bad)
    for a, b in ((once, parts), (bad, parts_bad)):
        a, b = spark.read.parquet(a), spark.read.parquet(b)
        assert a.count() == b.count() > 0 and a.exceptAll(b.select(*a.columns)).count() == 0
