"""Daily job funnels and missed events on rows made up for the test."""

import datetime as dt
import json

from jobpulse.operators import arrivals, funnel
from jobpulse.operators.tracking import tracked_events
from jobpulse.schemas import EVENT_FIELDS, LOG_SCHEMA, MESSAGE_SCHEMA


def uuid(n):
    return f"{n:08x}-5b00-11f1-8000-000000000001"


def test_rows_that_differ_in_a_null_column_both_count(spark):
    def row(**values):
        return tuple(values.get(f.name) for f in LOG_SCHEMA)
    click = {"create_time": uuid(1), "custom_track": "click", "job_id": 5}
    rows = [row(**click, bn="a"), row(**click, de="a"), row(**click, de="a"), row(create_time=uuid(2), custom_track="qualified")]
    out = {r.job_id: r for r in funnel.job_funnel_daily(tracked_events(spark.createDataFrame(rows, LOG_SCHEMA))).collect()}
    assert (out[5].clicks, out[5].qualified, out[5].click_drop_off, out[5].qualified_drop_off) == (2, 0, 1.0, None)
    assert (out[0].clicks, out[0].qualified, out[0].click_drop_off, out[0].qualified_drop_off) == (0, 1, None, 1.0)


def test_missed_late_events(spark):
    def record(n, arrived, ts):
        fields = {f: "1" for f in EVENT_FIELDS} | {"create_time": uuid(n), "custom_track": "click", "ts": ts}
        return (None, json.dumps(fields).encode(), "t", 0, n, arrived, 0)
    load = dt.datetime(2026, 5, 10, 1, 5, 0, 500000)
    records = [record(1, dt.datetime(2026, 5, 10, 2), "2026-05-10 01:04:59"), record(2, dt.datetime(2026, 5, 10, 2), "2026-05-10 01:05:00"),
               record(3, dt.datetime(2026, 5, 12, 2), "2026-05-12 01:00:00"), record(4, dt.datetime(2026, 5, 12, 1), "2026-05-12 00:00:00"),
               record(5, dt.datetime(2026, 5, 1), "2026-04-01 00:00:00"), record(6, dt.datetime(2026, 5, 10, 2), "2026-05-01 00:00:00")]
    out = arrivals.missed_late_events(
        spark.createDataFrame(records, MESSAGE_SCHEMA), spark.createDataFrame([(load,), (load - dt.timedelta(days=1),)], "latest_update_time timestamp"),
        spark.createDataFrame([(uuid(6),)], "create_time string")).collect()
    assert sorted((r.create_time, r.cutoff) for r in out) == [(uuid(1), "2026-05-10 01:05:00"), (uuid(3), "2026-05-12 01:05:00")]
