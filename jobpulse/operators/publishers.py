"""What single publishers bring: their audience, clicks while paused, and how long users take to convert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.event_time import MICROS_PER_DAY
from jobpulse.operators.joins import broadcast_if_small
from jobpulse.operators.tracking import has_event_time, is_tracked, tracked_events, with_event_time

#: A sketch keeps 2 to this power user hashes: exact below that many users, within about 0.8% (one sigma) above.
SKETCH_SIZE = 14


def _or_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0).cast("bigint"))


def audience_overlap(log: DataFrame) -> DataFrame:
    """For every two publishers: how many users clicked through each, through both, and the share of both in all.

    Each publisher's users are summed up in one theta sketch, built in parts where
    the rows are, so neither a hot publisher nor a hot user lands in one task.
    Only the sketches, of bounded size, are compared.
    """
    clicks = log.where(is_tracked(actions=("click",)) & F.col("uid").isNotNull())
    sketches = clicks.groupBy(_or_zero("publisher_id").alias("publisher_id")).agg(
        F.theta_sketch_agg("uid", SKETCH_SIZE).alias("sketch")).withColumn("users", F.theta_sketch_estimate("sketch"))
    one, other = sketches.alias("a"), broadcast_if_small(sketches, 10_000).alias("b")
    pairs = one.join(other, F.col("a.publisher_id") < F.col("b.publisher_id"))
    shared = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch"))
    either = F.theta_sketch_estimate(F.theta_union("a.sketch", "b.sketch", SKETCH_SIZE))
    return pairs.select(F.col("a.publisher_id"), F.col("b.publisher_id").alias("other_publisher_id"), F.col("a.users"),
                        F.col("b.users").alias("other_users"), shared.alias("shared_users"), (shared / either).alias("overlap"))


def paused_spend(log: DataFrame, publishers: DataFrame) -> DataFrame:
    """Clicks and spend per publisher and day, and the part while the publisher was paused or not listed.

    A publisher's rows hold from their `created_at` until that of its next ones.
    These periods do not overlap, so a click meets one at most.
    """
    periods = (publishers.where(F.col("created_at").isNotNull()).groupBy("id", "created_at")
               .agg(F.max(F.coalesce(F.col("status") == "paused", F.lit(False))).alias("paused"))
               .withColumn("until", F.lead("created_at").over(Window.partitionBy("id").orderBy("created_at"))))
    clicks = tracked_events(log, ("click",)).select(_or_zero("publisher_id").alias("publisher_id"), "event_time", "event_date",
                                                    _or_zero("bid").alias("bid"))
    at = F.col("event_time")
    held = clicks.join(broadcast_if_small(periods), (F.col("publisher_id") == F.col("id")) & (at >= F.col("created_at"))
                       & (F.col("until").isNull() | (at < F.col("until"))), "left")
    cases = {"": F.lit(True), "paused_": F.coalesce("paused", F.lit(False)), "unlisted_": F.col("id").isNull()}
    return held.groupBy("publisher_id", "event_date").agg(*[
        total.alias(prefix + name) for prefix, case in cases.items()
        for name, total in (("clicks", F.count_if(case)), ("spend", F.sum(F.when(case, F.col("bid")).otherwise(0))))])


def time_to_conversion(log: DataFrame) -> DataFrame:
    """Per publisher and full days since a user's first click on a job: how many convert (Kaplan and Meier, 1958).

    A user and job with a click are a case of the first click's publisher.
    Cases without a later conversion stay open until the log ends, and count among
    those at risk until then.
    """
    events = with_event_time(log.where(has_event_time() & is_tracked(actions=("click", "conversion")) & F.col("uid").isNotNull()
                                       & F.col("job_id").isNotNull()).select("uid", "job_id", "create_time", "custom_track", "publisher_id"))
    end = events.agg(F.max("event_micros")).scalar()
    case = ["uid", "job_id"]
    first = F.min(F.struct("event_micros", _or_zero("publisher_id").alias("publisher_id")))
    starts = events.where("custom_track = 'click'").groupBy(*case).agg(first.alias("start"))
    conversions = events.where("custom_track = 'conversion'").select(*case, F.col("event_micros").alias("at")).distinct()
    ends = conversions.join(starts, case).where(F.col("at") > F.col("start.event_micros")).groupBy(*case).agg(F.min("at").alias("at"))
    cases = starts.join(ends, case, "left").select(
        "start.publisher_id", F.col("at").isNotNull().alias("converts"),
        F.floor((F.coalesce("at", end) - F.col("start.event_micros")) / MICROS_PER_DAY).cast("int").alias("days"))

    # From here on there is one row per publisher and day.
    later = Window.partitionBy("publisher_id").orderBy(F.col("days").desc())
    until = Window.partitionBy("publisher_id").orderBy("days")
    table = cases.groupBy("publisher_id", "days").agg(F.count_if("converts").alias("converted"), F.count_if(~F.col("converts")).alias("still_open")) \
        .withColumn("at_risk", F.sum(F.col("converted") + F.col("still_open")).over(later))
    staying = F.product(1 - F.col("converted") / F.col("at_risk")).over(until)
    return table.select("publisher_id", "days", "at_risk", "converted", "still_open", (1 - staying).alias("share_converted"))
