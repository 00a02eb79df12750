"""Decoding of topic records and the encode/decode round trip."""

import datetime as dt

from pyspark.sql import functions as F

from jobpulse.operators import messages
from jobpulse.schemas import EVENT_FIELDS, MESSAGE_SCHEMA
from jobpulse.sources.tables import Tables
from tests.conftest import data_dir

U = "9d946a00-2878-11ee-8000-000000000001"
FULL = '"bid": "1", "campaign_id": "12.0", "custom_track": "click", "group_id": " 10 ", "job_id": "None", ' \
       '"publisher_id": "nan", "ts": "2023-07-22 10:15:00"'
# Made-up record values for the test, one per decoding case.
CASES = [
    (0, ("{\"create_time\": \"%s\", %s}" % (U, FULL)).encode(), None),
    (1, ("{\"create_time\": \"%s\", \"bid\": 2, \"campaign_id\": 7, \"custom_track\": 5, \"group_id\": null, "
         "\"job_id\": 3.0, \"publisher_id\": \"4\", \"ts\": null, \"extra\": [1]}" % U).encode(), None),
    (2, None, "null_value"),
    (3, b'{"create_time": "abc", "bid": "1"', "bad_json"),
    (4, b"[1, 2]", "bad_json"),
    (5, b"\xff\xfe{}", "bad_json"),
    (6, ("{\"create_time\": \"%s\", \"bid\": \"1\"}" % U).encode(), "missing_field"),
    (7, ("{\"create_time\": 5, %s}" % FULL).encode(), "bad_create_time"),
    (8, ("{\"create_time\": \"\", %s}" % FULL).encode(), "bad_create_time"),
    (9, ("{\"create_time\": null, %s}" % FULL).encode(), "bad_create_time"),
    (10, ("{\"create_time\": \"%s\", %s} tail" % (U, FULL)).encode(), "bad_json"),
    (11, ("{\"create_time\": \"%s\", %s}{}" % (U, FULL)).encode(), "bad_json"),
    (12, ("{'create_time': '%s', %s}" % (U, FULL)).encode(), "bad_json"),
    (13, ("{\"create_time\": \"%s\n\", %s}" % (U, FULL)).encode(), "bad_json"),
    (14, (" {\"create_time\": \"%s\", %s}\n" % (U, FULL)).encode(), None),
]


def _records(spark):
    ts = dt.datetime(2023, 7, 22, 11)
    rows = [(None, v, "t", 0, off, ts, 0) for off, v, _ in CASES]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_reasons_and_types(spark):
    out = {r.offset: r for r in messages.decode(_records(spark)).collect()}
    for off, _, reason in CASES:
        assert out[off].reject_reason == reason, off
        if reason:
            assert all(out[off][c] is None for c in EVENT_FIELDS)
    a, b = out[0], out[1]
    assert (a.create_time, a.bid, a.campaign_id, a.custom_track, a.group_id, a.job_id, a.publisher_id, a.ts) == \
        (U, 1, 12, "click", 10, None, None, "2023-07-22 10:15:00")
    assert (b.bid, b.campaign_id, b.custom_track, b.group_id, b.job_id, b.publisher_id, b.ts) == \
        (2, 7, "5", None, 3, 4, None)


def test_latest_version_wins(spark):
    t0 = dt.datetime(2023, 7, 22, 11)
    body = "{\"create_time\": \"%s\", %s}"
    v1 = (body % (U, FULL)).encode()
    v2 = (body % (U, FULL.replace('"click"', '"conversion"'))).encode()
    rows = [(None, v1, "t", 0, 5, t0, 0), (None, v2, "t", 1, 2, t0 + dt.timedelta(seconds=1), 0),
            (None, v1, "t", 0, 9, t0, 0)]
    out = messages.dedupe_events(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert len(out) == 1 and out[0].custom_track == "conversion" and (out[0].partition, out[0].offset) == (1, 2)


def test_encode_then_decode_round_trip(spark):
    log = Tables(spark, data_dir("odd")).log().select(*EVENT_FIELDS).distinct()
    enc = messages.encode(log).select(F.col("value").cast("binary").alias("value"))
    recs = enc.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                      F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                      F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    dec = messages.decode(recs)
    assert dec.where(F.col("reject_reason").isNotNull()).count() == 0
    back = dec.select(*EVENT_FIELDS)
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
