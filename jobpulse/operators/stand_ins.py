"""Stand-in events with the log's own hot jobs, publishers and hours.

Every event takes its traits and its hour from one tracked row of the log, so
jobs keep their campaigns, publishers and daily rhythm. The rows are numbered in
the order of their traits, and n events are spread evenly over the numbers: a
value's share among them hardly differs from its share of the log, and not at all
if n is a multiple of the log's rows. Event ids meet the rows in a seeded order.
"""

from __future__ import annotations

from itertools import count
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.event_time import GREGORIAN_TO_UNIX_TICKS, MICROS_PER_HOUR, micros_to_time, uuid_v1_text
from jobpulse.functions.text import format_ts
from jobpulse.operators.synthetic import draw, numbered
from jobpulse.operators.tracking import tracked_events

TRAITS = ("job_id", "publisher_id", "campaign_id", "group_id", "custom_track", "bid")


def _exact(value: Column | int) -> Column:
    """A whole number with room for products of two row counts."""
    return (F.lit(value) if isinstance(value, int) else value).cast("decimal(19,0)")


def lifelike_events(log: DataFrame, n: int | None = None, seed: int = 7) -> DataFrame:
    """Exactly ``n`` events, ids 0 to n-1; by default as many as the log's distinct tracked rows.

    The same log, n and seed give the same events on any partitioning. Their times
    lie between the first and the last of the log, and no ``create_time`` is one
    of the log's. A log without tracked events gives none.
    """
    spark = log.sparkSession
    tracked = tracked_events(log).withColumn("hour_start", F.col("event_micros") - F.pmod("event_micros", F.lit(MICROS_PER_HOUR)))
    rows, size = numbered(spark, tracked.select(F.struct(*TRAITS, "hour_start", "event_micros")))
    rows = rows.select("slot", "value.*")
    n = (size if n is None else n) if size else 0
    first, last = rows.agg(F.min("event_micros"), F.max("event_micros")).first()

    step = next(s for s in count(int(n * 0.618) + seed % 1000 + 1) if gcd(s, max(n, 1)) == 1)  # visits every place once
    place = (_exact(F.col("event_id")) * _exact(step) + _exact(seed)) % _exact(max(n, 1))
    slot = F.call_function("div", _exact(place) * _exact(size), _exact(max(n, 1)))
    events = spark.range(n).select(F.col("id").alias("event_id")).withColumn("slot", slot).join(rows, "slot")
    start = F.greatest("hour_start", F.lit(first))
    room = F.least(F.col("hour_start") + MICROS_PER_HOUR - 1, F.lit(last)) - start + 1
    events = events.withColumn("micros", start + draw(seed, "micros", room))

    known = log.select(F.lower("create_time").alias("create_time"))
    for attempt in count():  # another one only if the log holds one of the new ids, as after an import of such events
        ticks = F.col("micros") * 10 + F.lit(GREGORIAN_TO_UNIX_TICKS)
        made = events.withColumn("create_time", uuid_v1_text(ticks, draw(seed, f"clock{attempt}", 1 << 14), F.col("event_id")))
        if made.join(known, "create_time", "left_semi").isEmpty():
            return made.select("event_id", "create_time", "bid", "campaign_id", "custom_track", "group_id", "job_id", "publisher_id",
                               format_ts(micros_to_time(F.col("micros"))).alias("ts"))
