"""Hourly funnel metrics per job, date, hour, publisher, campaign and group.

``hourly_funnel`` computes all six metrics with one grouped aggregate over one
scan: conditional sums replace one aggregate per action and the full outer
joins that would merge them.  The per-action aggregates and ``merge_metrics``
are kept as operators of their own for reports that need only one action, and
to check the one-pass form against the merged one.

Counts of an action are null (not 0) where a key has none of it, and the spend
and mean bid are null where a key has no clicks.  A null click bid counts as 0.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.operators.tracking import fill_ids
from jobpulse.schemas import FACT_KEYS

ACTION_METRIC = {
    "click": "clicks",
    "conversion": "conversion",
    "qualified": "qualified_application",
    "unqualified": "disqualified_application",
}
FUNNEL_COLUMNS = FACT_KEYS + ["disqualified_application", "qualified_application",
                              "conversion", "clicks", "bid_set", "spend_hour"]


def keyed(events: DataFrame, by=()) -> DataFrame:
    """Project events to the fact grain: null ids read 0, date and hour named."""
    return fill_ids(events).select(
        *by, "job_id", F.col("event_date").alias("dates"), F.col("event_hour").alias("hours"),
        "publisher_id", "campaign_id", "group_id", "custom_track", "bid")


def hourly_funnel(events: DataFrame, by=()) -> DataFrame:
    """All funnel metrics per fact key, from tracked events with event time.

    ``by`` names extra grouping columns placed before the fact key.
    """
    ct = F.col("custom_track")

    def count_of(action: str):
        return F.sum(F.when(ct == action, F.lit(1).cast("bigint")))

    spend = F.sum(F.when(ct == "click", F.coalesce(F.col("bid"), F.lit(0)).cast("bigint")))
    out = keyed(events, by).groupBy(*by, *FACT_KEYS).agg(
        count_of("unqualified").alias("disqualified_application"),
        count_of("qualified").alias("qualified_application"),
        count_of("conversion").alias("conversion"),
        count_of("click").alias("clicks"),
        spend.cast("double").alias("spend_hour"),
    )
    return out.withColumn("bid_set", F.col("spend_hour") / F.col("clicks")) \
        .select(*by, *FUNNEL_COLUMNS)


def click_metrics(events: DataFrame) -> DataFrame:
    """Clicks, total click spend and mean bid per fact key (click rows only)."""
    clicks = keyed(events.where(F.col("custom_track") == "click"))
    out = clicks.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum(F.coalesce(F.col("bid"), F.lit(0)).cast("bigint")).cast("double").alias("spend_hour"),
    )
    return out.select(*FACT_KEYS, "clicks", (F.col("spend_hour") / F.col("clicks")).alias("bid_set"),
                      "spend_hour")


def action_counts(events: DataFrame, action: str) -> DataFrame:
    """Row count per fact key of one action; keys without the action are absent."""
    metric = ACTION_METRIC[action]
    rows = keyed(events.where(F.col("custom_track") == action))
    return rows.groupBy(*FACT_KEYS).agg(F.count(F.lit(1)).alias(metric))


def merge_metrics(clicks: DataFrame, conversions: DataFrame, qualified: DataFrame,
                  unqualified: DataFrame) -> DataFrame:
    """Merge per-action aggregates on the fact key with full outer joins."""
    clicks = clicks.drop("bid_set") if "bid_set" in clicks.columns else clicks
    merged = (clicks.join(conversions, FACT_KEYS, "full")
              .join(qualified, FACT_KEYS, "full")
              .join(unqualified, FACT_KEYS, "full"))
    return merged.withColumn("bid_set", F.col("spend_hour") / F.col("clicks")).select(*FUNNEL_COLUMNS)


def action_views_sql(spark, events: DataFrame) -> DataFrame:
    """The funnel through SQL: one temp view of keyed events, one statement."""
    # A view name of its own per call, so concurrent jobs in one session never collide.
    view = f"tracked_events_{uuid.uuid4().hex[:12]}"
    keyed(events).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
               SUM(CASE WHEN custom_track = 'unqualified' THEN 1L END) AS disqualified_application,
               SUM(CASE WHEN custom_track = 'qualified' THEN 1L END) AS qualified_application,
               SUM(CASE WHEN custom_track = 'conversion' THEN 1L END) AS conversion,
               SUM(CASE WHEN custom_track = 'click' THEN 1L END) AS clicks,
               CAST(SUM(CASE WHEN custom_track = 'click' THEN COALESCE(bid, 0) END) AS DOUBLE)
                 / SUM(CASE WHEN custom_track = 'click' THEN 1L END) AS bid_set,
               CAST(SUM(CASE WHEN custom_track = 'click' THEN COALESCE(bid, 0) END) AS DOUBLE) AS spend_hour
        FROM {view}
        GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id""")


def job_funnel_daily(events: DataFrame) -> DataFrame:
    """Per job and event date: clicks, qualified applications, conversions and the drop-off between them."""
    def count(action: str) -> Column:
        return F.count(F.when(F.col("custom_track") == action, 1))

    out = events.groupBy(F.coalesce("job_id", F.lit(0).cast("bigint")).alias("job_id"), "event_date").agg(
        count("click").alias("clicks"), count("qualified").alias("qualified"), count("conversion").alias("conversions"))
    return out.withColumns({"click_drop_off": 1 - F.try_divide("qualified", "clicks"),
                            "qualified_drop_off": 1 - F.try_divide("conversions", "qualified")})
