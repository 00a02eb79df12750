"""The scheduler's commands on a copy of the smallest tables."""

import datetime as dt
import json

from jobpulse.__main__ import NOTHING_NEW, main
from jobpulse.schemas import EVENT_FIELDS, MESSAGE_SCHEMA
from jobpulse.sources.tables import MESSAGES, Tables
from tests.conftest import data_dir


def test_append_and_freshness(spark, scratch):
    source, own = Tables(spark, data_dir("sf0.001")), Tables(spark, scratch)
    for name in ("log_tracking", "job", "hourly_facts"):
        spark.read.parquet(source.path(name)).write.parquet(own.path(name))
    before = own.warehouse().count()
    assert main(["freshness", scratch]) == 0
    assert main(["append", scratch, "--load-time", "9999-12-31 00:00:00"]) == 0
    assert own.warehouse().count() > before
    assert main(["freshness", scratch]) == NOTHING_NEW


def test_scheduled_runs_append_each_load_once(spark, scratch):
    source, own = Tables(spark, data_dir("sf0.001")), Tables(spark, scratch)
    for name in ("log_tracking", "job", "hourly_facts", MESSAGES):
        spark.read.parquet(source.path(name)).write.parquet(own.path(name))
    before = own.warehouse().count()
    run = ["ingest_and_load", scratch, "--load-time"]
    assert main([*run, "2026-06-01 01:05:00"]) == 0
    first = own.warehouse().count()
    assert first > before
    assert main([*run, "2026-06-02 01:05:00"]) == NOTHING_NEW
    # A message made up for the test arrives, and the next run loads it with its own time.
    fields = dict.fromkeys(EVENT_FIELDS, "1") | {"create_time": "00000000-6000-11f1-8000-000000000001", "custom_track": "click", "ts": "2026-06-02 00:30:00"}
    record = (None, json.dumps(fields).encode(), "t", 0, 10**9, dt.datetime(2026, 6, 2), 0)
    spark.createDataFrame([record], MESSAGE_SCHEMA).write.mode("append").parquet(own.path(MESSAGES))
    assert main([*run, "2026-06-02 01:05:00"]) == 0
    loads = own.warehouse().where("latest_update_time > '2026-06-01'").groupBy("latest_update_time").sum("clicks").collect()
    assert {str(r[0]): r[1] for r in loads}["2026-06-02 01:05:00"] == 1 and len(loads) == 2
