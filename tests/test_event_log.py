"""The log's parts: what a batch rewrites, and batches that stop on the way."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from jobpulse.schemas import EVENT_FIELDS, MESSAGE_SCHEMA
from jobpulse.sources.tables import Tables
from jobpulse.streaming.store import EventStore
from tests.compare import rows_of
from tests.conftest import data_dir


def messages(spark, *events):
    """Topic records made up for the test, from (offset, event id, job)."""
    rows = [(None, json.dumps(dict.fromkeys(EVENT_FIELDS, "1") | {"create_time": i, "job_id": job, "custom_track": "click"}).encode(),
             "t", 0, offset, dt.datetime(2026, 5, 30), 0) for offset, i, job in events]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def files_under(path):
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_batch_rewrites_only_the_parts_it_touches(spark, scratch):
    log = Tables(spark, data_dir("sf0.01")).log()
    store = EventStore(spark, scratch)
    store.import_log(log)
    store.import_log(log)
    assert rows_of(store.log().collect()) == rows_of(log.collect())
    known = log.where("create_time like '________-____-1%'").orderBy("create_time").first().create_time
    before = files_under(store.path("events"))
    store.process_batch(messages(spark, (1, known, "77")), 1)
    after = files_under(store.path("events"))
    written = sum(size for f, size in after.items() if f not in before)
    assert 0 < written < sum(before.values()) / 20
    assert [r.job_id for r in store.log().where(F.col("create_time") == known).collect()] == [77]
    kept = log.where(log.create_time != known)
    assert rows_of(store.log().where(F.col("create_time") != known).collect()) == rows_of(kept.collect())
    # A replay, and an older record in a later batch, change nothing.
    store.process_batch(messages(spark, (1, known, "77")), 1)
    store.process_batch(messages(spark, (0, known, "66")), 2)
    assert [r.job_id for r in store.log().where(F.col("create_time") == known).collect()] == [77]
    assert store.log().count() == kept.count() + 1
