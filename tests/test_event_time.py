import datetime as dt

from pyspark.sql import functions as F

from jobpulse.functions.event_time import (float32_micros, is_uuid_v1, micros_to_date,
                                           micros_to_hour, uuid_v1_micros, uuid_v1_text)

VECTORS = [
    ("13814000-1dd2-11b2-8000-000000000000", dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1)),
    ("9d946a00-2878-11ee-8000-000000000001", dt.datetime(2023, 7, 22, 10, 15),
     dt.datetime(2023, 7, 22, 10, 14, 24)),
    ("e6e7b7f6-287e-11ee-8000-000000000002", dt.datetime(2023, 7, 22, 10, 59, 59, 999999),
     dt.datetime(2023, 7, 22, 10, 59, 12)),
    ("e6e7b800-287e-11ee-8000-000000000003", dt.datetime(2023, 7, 22, 11), dt.datetime(2023, 7, 22, 10, 59, 12)),
    ("cbff5d00-28eb-11ee-8000-000000000004", dt.datetime(2023, 7, 22, 23, 59, 30), dt.datetime(2023, 7, 23)),
]


def test_uuid_vectors_exact_and_float32(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in VECTORS], "u string")
    m = uuid_v1_micros("u")
    rows = df.select("u", F.timestamp_micros(m).alias("t"),
                     F.timestamp_micros(float32_micros(m)).alias("f")).collect()
    got = {r.u: (r.t, r.f) for r in rows}
    for u, exact, f32 in VECTORS:
        assert got[u] == (exact, f32), u


def test_upper_case_same_time_and_bad_text_is_null(spark):
    u = VECTORS[1][0]
    # Made-up malformed ids: wrong version digit, truncated, not hex, not a UUID.
    bad = ["9d946a00-2878-41ee-8000-000000000001", "9d946a00-2878-11ee-8000", "zz946a00-2878-11ee-8000-000000000001",
           "9d946a002878-11ee-8000-000000000001", "", None]
    df = spark.createDataFrame([(u,), (u.upper(),)] + [(b,) for b in bad], "u string")
    rows = df.select("u", uuid_v1_micros("u").alias("m"), is_uuid_v1("u").alias("ok")).collect()
    assert rows[0].m == rows[1].m and rows[0].m is not None
    assert all(r.m is None and r.ok is False for r in rows[2:])


def test_date_and_hour_are_utc_floor(spark):
    df = spark.createDataFrame([(-1,), (0,), (3_599_999_999,), (3_600_000_000,)], "m long")
    rows = df.select(micros_to_date(F.col("m")).alias("d"), micros_to_hour(F.col("m")).alias("h")).collect()
    assert [(r.d, r.h) for r in rows] == [(dt.date(1969, 12, 31), 23), (dt.date(1970, 1, 1), 0),
                                          (dt.date(1970, 1, 1), 0), (dt.date(1970, 1, 1), 1)]


def test_formatted_uuid_round_trips(spark):
    df = spark.range(1000).withColumn("ticks", F.lit(139093137000000000) + F.col("id") * 7919)
    out = df.select("ticks", uuid_v1_text(F.col("ticks"), F.col("id"), F.col("id")).alias("u"))
    back = out.select("ticks", "u", uuid_v1_micros("u").alias("m")).collect()
    assert all(r.m == r.ticks // 10 - 12219292800000000 for r in back)
    assert len({r.u for r in back}) == 1000
