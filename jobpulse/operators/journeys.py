"""What single users do over time: the click behind a conversion, repeated clicks, return visits.

A bot may hold a large share of all events under one user id.  No task orders
all events of a user: they are ordered within time buckets, and small summaries
per bucket carry what crosses a bucket's edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.operators.tracking import has_event_time, is_tracked, tracked_events, with_event_time
from jobpulse.session import scratch_root

BUCKET_MICROS = 3_600 * 1_000_000
REPEAT_MICROS = 30 * 60 * 1_000_000


def user_actions(log: DataFrame, actions: tuple[str, ...]) -> DataFrame:
    """Distinct events of the actions, narrow and computed once for several uses."""
    scratch_root(log.sparkSession)
    zero = F.lit(0).cast("bigint")
    return tracked_events(log, actions=actions, more=("uid",)).select(
        "uid", "job_id", F.coalesce("publisher_id", zero).alias("publisher_id"), "event_micros", "event_date",
        "custom_track", F.coalesce("bid", F.lit(0)).cast("bigint").alias("bid")).checkpoint()


def conversion_attribution(log: DataFrame, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Per publisher: conversions it carries, and those its click came last before.

    A conversion is credited to the latest earlier click of the same user on the
    same job (the smallest publisher id among clicks at that time).  Conversions
    without such a click are credited to a null publisher.
    """
    events = user_actions(log, ("click", "conversion"))
    known = F.col("uid").isNotNull() & F.col("job_id").isNotNull()
    click = F.when(F.col("custom_track") == "click",
                   F.struct(F.col("event_micros").alias("at"), (-F.col("publisher_id")).alias("minus_publisher")))
    keyed = events.where(known).withColumns(
        {"_bucket": F.floor(F.col("event_micros") / F.lit(bucket_micros)), "_click": click})

    key = ["uid", "job_id", "_bucket"]
    earlier_buckets = Window.partitionBy("uid", "job_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = keyed.groupBy(*key).agg(F.max("_click").alias("_last")) \
        .select(*key, F.max("_last").over(earlier_buckets).alias("_carried"))
    before = Window.partitionBy(*key).orderBy("event_micros").rangeBetween(Window.unboundedPreceding, -1)
    credited = (keyed.withColumn("_before", F.max("_click").over(before)).where(F.col("custom_track") == "conversion")
                .join(carried, key).withColumn("_from", F.coalesce("_before", "_carried"))
                .select((-F.col("_from.minus_publisher")).alias("publisher_id"),
                        (F.col("event_micros") - F.col("_from.at")).alias("waited")))

    conversions = events.where(F.col("custom_track") == "conversion")
    none = F.lit(None).cast("bigint")
    own = conversions.select("publisher_id", F.lit(1).alias("own"), F.lit(0).alias("credited"), none.alias("waited"))
    credits = credited.unionByName(conversions.where(~known).select(none.alias("publisher_id"), none.alias("waited"))) \
        .select("publisher_id", F.lit(0).alias("own"), F.lit(1).alias("credited"), "waited")
    return own.unionByName(credits).groupBy("publisher_id").agg(
        F.sum("own").alias("own_conversions"), F.sum("credited").alias("credited_conversions"),
        (F.avg("waited") / 3.6e9).alias("mean_hours_to_convert"))


def repeat_click_spend(log: DataFrame, window_micros: int = REPEAT_MICROS) -> DataFrame:
    """Per publisher and day: clicks and spend, and the part that repeats a recent click.

    A click repeats if the same user clicked the same job before it, by at most
    the window.  With buckets as long as the window, the first click of its
    bucket and the last click of the bucket before tell.
    """
    clicks = user_actions(log, ("click",))
    keyed = clicks.where(F.col("uid").isNotNull() & F.col("job_id").isNotNull()) \
        .withColumn("_bucket", F.floor(F.col("event_micros") / F.lit(window_micros)))
    key = ["uid", "job_id", "_bucket"]
    edges = keyed.groupBy(*key).agg(F.min("event_micros").alias("_first"), F.max("event_micros").alias("_last"))
    none = F.lit(None).cast("bigint")
    edges = (edges.select(*key, "_first", none.alias("_before"))
             .unionByName(edges.select("uid", "job_id", (F.col("_bucket") + 1).alias("_bucket"), none.alias("_first"),
                                       F.col("_last").alias("_before")))
             .groupBy(*key).agg(F.max("_first").alias("_first"), F.max("_before").alias("_before")))
    at = F.col("event_micros")
    repeats = keyed.join(edges, key).where((F.col("_first") < at) | (F.col("_before") >= at - F.lit(window_micros)))

    columns = ["publisher_id", "event_date"]
    both = clicks.select(*columns, "bid", F.lit(False).alias("again")).unionByName(
        repeats.select(*columns, "bid", F.lit(True).alias("again")))
    again, zero = F.col("again"), F.lit(0).cast("bigint")
    return both.groupBy(*columns).agg(
        F.count_if(~again).alias("clicks"), F.sum(F.when(again, zero).otherwise(F.col("bid"))).alias("spend"),
        F.count_if(again).alias("repeat_clicks"), F.sum(F.when(again, F.col("bid")).otherwise(zero)).alias("repeat_spend"))


def user_retention(log: DataFrame) -> DataFrame:
    """Per weekly cohort of new users: how many were active so many weeks later.

    Only distinct pairs of user and week are shuffled; a user has one a week.
    """
    rows = with_event_time(log.where(has_event_time() & is_tracked() & F.col("uid").isNotNull()).select("uid", "create_time"))
    weeks = rows.select("uid", F.date_sub(F.next_day("event_date", "Mon"), 7).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("uid")))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    users = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return users.withColumn("retention", F.col("users") / first)
