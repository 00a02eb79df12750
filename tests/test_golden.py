"""A small hand-built log with known hourly facts, exact and with 32-bit float time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobpulse.functions.event_time import GREGORIAN_TO_UNIX_TICKS, uuid_v1_text
from jobpulse.operators.facts import build_hourly_facts
from jobpulse.schemas import LOG_SCHEMA

# Made-up events and jobs for the test: n, time, action, bid, job, publisher, campaign, group.
EVENTS = [
    (1, "10:15:00", "click", 1, 1, 1, 5, 10),
    (2, "10:20:00", "click", None, 1, 1, 5, 10),
    (3, "10:25:00", "click", 2, 1, 1, 5, 10),
    (4, "10:30:00", "conversion", 1, 1, 1, 5, 10),
    (5, "10:35:00", "qualified", 0, 2, 1, 5, 10),
    (6, "10:40:00", "unqualified", 0, 2, 1, 5, 10),
    (7, "11:00:00", "click", 4, 1, 1, 5, 10),
    (8, "11:15:00", "click", 3, None, None, None, None),
    (9, "11:20:00", "conversion", 0, 9, 2, 6, 11),
    (10, "11:25:00", "view", 1, 1, 1, 5, 10),
    (11, "11:30:00", None, 1, 1, 1, 5, 10),
]
JOBS = [(1, 100, "77", 7, "a"), (2, 200, "", 8, "b"), (3, 300, "30", 9, "c")]
LOAD = "2024-02-01 00:00:00"
DAY = dt.date(2023, 7, 22)


@pytest.fixture()
def golden(spark):
    rows = []
    for n, t, action, bid, job, pub, camp, grp in EVENTS:
        rows.append((n, f"2023-07-22 {t}", action, bid, job, pub, camp, grp))
    raw = spark.createDataFrame(rows, "n long, ts string, custom_track string, bid int, job_id long, "
                                      "publisher_id long, campaign_id long, group_id long")
    ticks = F.unix_micros(F.to_timestamp("ts")) * 10 + F.lit(GREGORIAN_TO_UNIX_TICKS)
    raw = raw.withColumn("create_time", uuid_v1_text(ticks, F.lit(0), F.col("n")))
    log = raw.select(*[(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in LOG_SCHEMA.fields])
    # Every row stored twice: identical copies count once.
    log = log.unionByName(log)
    jobs = spark.createDataFrame(JOBS, "id long, company_id long, group_id string, campaign_id long, title string")
    return log, jobs


def _facts(log, jobs, precision="exact"):
    out = build_hourly_facts(log, jobs, LOAD, precision=precision).facts
    cols = ["job_id", "hours", "publisher_id", "company_id", "campaign_id", "group_id",
            "disqualified_application", "qualified_application", "conversion", "clicks", "bid_set", "spend_hour"]
    rows = out.collect()
    assert all(r.sources == "Cassandra" and r.latest_update_time == dt.datetime(2024, 2, 1) for r in rows)
    assert all(r.dates == (None if r.job_id == 3 else DAY) for r in rows)
    return sorted((tuple(r[c] for c in cols) for r in rows), key=_sort_key)


def test_exact_event_time(spark, golden):
    assert _facts(*golden) == sorted([
        (0, 11, 0, None, 0, 0, None, None, None, 1, 3.0, 3.0),
        (1, 10, 1, 100, 5, 10, None, None, 1, 3, 1.0, 3.0),
        (1, 11, 1, 100, 5, 10, None, None, None, 1, 4.0, 4.0),
        (2, 10, 1, 200, 5, 10, 1, 1, None, None, None, None),
        (3, None, None, 300, None, None, None, None, None, None, None, None),
        (9, 11, 2, None, 6, 11, None, None, 1, None, None, None),
    ], key=_sort_key)


def test_float32_event_time_moves_event_seven(spark, golden):
    rows = _facts(*golden, precision="float32")
    job1 = [r for r in rows if r[0] == 1]
    assert job1 == [(1, 10, 1, 100, 5, 10, None, None, 1, 4, 1.75, 7.0)]


def _sort_key(r):
    return str(r)
