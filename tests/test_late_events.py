"""A late event (its ts older than the cutoff) is missed by an incremental load and
counted by a restatement; rerunning the restatement changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from jobpulse.functions.event_time import GREGORIAN_TO_UNIX_TICKS, uuid_v1_text
from jobpulse.operators import warehouse as wh_ops
from jobpulse.schemas import LOG_SCHEMA, WAREHOUSE_SCHEMA


def _log(spark, rows):
    """Log rows from (n, event time, ts text, action); other columns null."""
    df = spark.createDataFrame(rows, "n long, t string, ts string, custom_track string")
    ticks = F.unix_micros(F.to_timestamp("t")) * 10 + F.lit(GREGORIAN_TO_UNIX_TICKS)
    df = df.withColumns({"create_time": uuid_v1_text(ticks, F.lit(0), F.col("n")),
                         "job_id": F.lit(1).cast("bigint"), "publisher_id": F.lit(2).cast("bigint"),
                         "campaign_id": F.lit(3).cast("bigint"), "group_id": F.lit(4).cast("bigint"),
                         "bid": F.lit(1)})
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in LOG_SCHEMA.fields])


def test_restate_counts_late_event_that_incremental_misses(spark):
    # Made-up events: one on time, one sent late with a producer clock before the cutoff.
    log = _log(spark, [
        (1, "2026-05-10 08:00:00", "2026-05-10 08:00:00", "click"),
        (2, "2026-05-10 09:00:00", "2026-05-09 23:00:00", "click"),
    ])
    jobs = spark.createDataFrame([(1, 10, "4", 3, "t")], "id long, company_id long, group_id string, campaign_id long, title string")
    last_load = dt.datetime(2026, 5, 10, 1, 5)
    wh = spark.createDataFrame([(1, None, None, None, 10, None, None, None, None, None, None, None, None,
                                 last_load, "Cassandra", None)], WAREHOUSE_SCHEMA)
    inc = wh_ops.incremental(wh, log, jobs, "2026-05-11 01:05:00")
    inc_clicks = inc.where(F.col("dates").isNotNull()).agg(F.sum("clicks")).first()[0]
    assert inc_clicks == 1
    once = wh_ops.restate(wh, log, jobs, "2026-05-10", "2026-05-11 01:05:00")
    assert once.where(F.col("dates").isNotNull()).agg(F.sum("clicks")).first()[0] == 2
    again = wh_ops.restate(once, log, jobs, "2026-05-10", "2026-05-11 01:05:00")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
