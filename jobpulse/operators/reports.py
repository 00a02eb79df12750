"""Reports over the warehouse's hourly facts.

Every report reads dated warehouse rows with exact copies counted once
(``warehouse_rows``); rows of one key written by different loads add up.
Sums skip nulls and give 0 when nothing is summed.  Reports that compare a
row with its group (shares, ranks, running totals) aggregate first, so their
windows and joins work on aggregated rows whose groups are bounded by the
calendar or by a dimension, never on raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.operators.warehouse import warehouse_rows


def total(c: str, type_name: str = "bigint") -> Column:
    """Sum skipping nulls, 0 when nothing is summed."""
    return F.coalesce(F.sum(c).cast(type_name), F.lit(0).cast(type_name))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is 0 or null."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den)


def _metrics(*names: str) -> list[Column]:
    cols = {
        "clicks": total("clicks").alias("clicks"),
        "conversion": total("conversion").alias("conversion"),
        "qualified_application": total("qualified_application").alias("qualified_application"),
        "disqualified_application": total("disqualified_application").alias("disqualified_application"),
        "spend": total("spend_hour", "double").alias("spend"),
    }
    return [cols[n] for n in names]


def daily_job_summary(wh: DataFrame) -> DataFrame:
    out = warehouse_rows(wh).groupBy("job_id", "dates").agg(
        *_metrics("clicks", "conversion", "qualified_application", "disqualified_application", "spend"))
    return out.withColumn("cost_per_click", ratio("spend", "clicks"))


def publisher_daily_performance(wh: DataFrame) -> DataFrame:
    out = warehouse_rows(wh).groupBy("publisher_id", "dates").agg(
        *_metrics("clicks", "spend", "conversion", "qualified_application"))
    return out.withColumns({"cost_per_click": ratio("spend", "clicks"),
                            "conversion_rate": ratio("conversion", "clicks")})


def with_share_of_day(df: DataFrame, value: str, share: str = "share") -> DataFrame:
    """Add value / (that date's total of value), null when the total is 0.

    Day totals are one row per date; adaptive execution picks the join.
    """
    days = df.groupBy("dates").agg(F.sum(value).alias("_day_total"))
    out = df.join(days, "dates", "left")
    return out.withColumn(share, ratio(value, "_day_total")).drop("_day_total")


def campaign_daily_spend(wh: DataFrame) -> DataFrame:
    out = warehouse_rows(wh).groupBy("campaign_id", "dates").agg(*_metrics("spend", "clicks"))
    return with_share_of_day(out, "spend").select("campaign_id", "dates", "spend", "clicks", "share")


def company_daily_spend(wh: DataFrame) -> DataFrame:
    return warehouse_rows(wh).groupBy("company_id", "dates").agg(
        *_metrics("spend", "clicks", "conversion"), F.count_distinct("job_id").alias("jobs"))


def group_daily_metrics(wh: DataFrame) -> DataFrame:
    return warehouse_rows(wh).groupBy("group_id", "dates").agg(
        *_metrics("clicks", "conversion", "qualified_application", "disqualified_application", "spend"),
        F.count_distinct("job_id").alias("jobs"))


def hour_of_day_profile(wh: DataFrame) -> DataFrame:
    out = warehouse_rows(wh).groupBy("hours").agg(
        *_metrics("clicks", "conversion", "spend"), F.count_distinct("dates").alias("days"))
    return out.withColumn("clicks_per_day", ratio("clicks", "days"))


def weekly_publisher_summary(wh: DataFrame) -> DataFrame:
    rows = warehouse_rows(wh).withColumn("week_start", F.date_trunc("week", "dates").cast("date"))
    return rows.groupBy("publisher_id", "week_start").agg(
        *_metrics("clicks", "conversion", "spend"), F.count_distinct("dates").alias("active_days"))


def job_conversion_rates(wh: DataFrame) -> DataFrame:
    out = warehouse_rows(wh).groupBy("job_id").agg(
        *_metrics("clicks", "conversion", "qualified_application", "disqualified_application"))
    apps = F.col("qualified_application") + F.col("disqualified_application")
    return out.withColumns({"conversion_rate": ratio("conversion", "clicks"),
                            "qualification_rate": ratio("qualified_application", apps)})


def campaign_cost_per_conversion(wh: DataFrame) -> DataFrame:
    out = warehouse_rows(wh).groupBy("campaign_id").agg(
        *_metrics("spend", "conversion", "qualified_application"))
    return out.withColumns({"cost_per_conversion": ratio("spend", "conversion"),
                            "cost_per_qualified": ratio("spend", "qualified_application")})


def publisher_click_share(wh: DataFrame) -> DataFrame:
    """Share of the day's clicks and rank among that day's publishers (ties share)."""
    out = warehouse_rows(wh).groupBy("dates", "publisher_id").agg(*_metrics("clicks"))
    out = with_share_of_day(out, "clicks")
    w = Window.partitionBy("dates").orderBy(F.col("clicks").desc())
    return out.withColumn("rank", F.rank().over(w).cast("int")) \
        .select("dates", "publisher_id", "clicks", "share", "rank")


def publisher_spend_day_over_day(wh: DataFrame) -> DataFrame:
    """Spend per publisher and date against the previous calendar day's spend.

    The previous row of a publisher (in date order) is the previous calendar
    day only when the dates are one day apart; a window over the publisher's
    daily rows (bounded by the calendar) replaces a self-join.
    """
    daily = warehouse_rows(wh).groupBy("publisher_id", "dates").agg(*_metrics("spend"))
    w = Window.partitionBy("publisher_id").orderBy("dates")
    prev = F.when(F.lag("dates").over(w) == F.date_sub("dates", 1), F.lag("spend").over(w))
    out = daily.withColumn("prev_spend", prev)
    return out.select("publisher_id", "dates", "spend", "prev_spend",
                      (F.col("spend") - F.col("prev_spend")).alias("change"))


def job_rolling_7day_clicks(wh: DataFrame) -> DataFrame:
    """Clicks per job and date with the total of the seven calendar days ending then."""
    daily = warehouse_rows(wh).groupBy("job_id", "dates").agg(*_metrics("clicks"))
    w = Window.partitionBy("job_id").orderBy(F.unix_date("dates")).rangeBetween(-6, 0)
    return daily.withColumn("clicks_7d", F.sum("clicks").over(w).cast("bigint"))


def campaign_running_spend(wh: DataFrame) -> DataFrame:
    """Spend per campaign hour and the campaign's cumulative spend through it."""
    hourly = warehouse_rows(wh).groupBy("campaign_id", "dates", "hours").agg(
        total("spend_hour", "double").alias("hour_spend"))
    # A row without an hour sorts after the day's hours.
    w = (Window.partitionBy("campaign_id").orderBy("dates", F.col("hours").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hourly.withColumn("running_spend", F.sum("hour_spend").over(w))


def spend_rollup(wh: DataFrame) -> DataFrame:
    """Spend and clicks at (date, publisher, campaign), (date, publisher), (date) and overall."""
    out = warehouse_rows(wh).rollup("dates", "publisher_id", "campaign_id").agg(
        F.grouping_id("dates", "publisher_id", "campaign_id").alias("_gid"),
        *_metrics("spend", "clicks"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0)).cast("int")
    return out.select("dates", "publisher_id", "campaign_id", level.alias("level"), "spend", "clicks")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_of: str, rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (row_number ranks 1..k).

    Ranking a whole group in one task would put a hot group on one executor,
    so candidates are first cut to ``k`` per (group, salt bucket) and only
    those ``k * salt_buckets`` rows per group meet in the final ranking.
    The result is exact: a row in the overall top k is in its bucket's top k.
    ``salt_of`` names a column that spreads a group's rows over the buckets.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return cut.withColumn(rank_col, F.row_number().over(final).cast("int")) \
        .where(F.col(rank_col) <= k).drop("_salt", "_r")


def top_jobs_daily(wh: DataFrame, k: int = 10) -> DataFrame:
    daily = warehouse_rows(wh).groupBy("dates", "job_id").agg(*_metrics("clicks", "spend"))
    daily = daily.where(F.col("clicks") > 0)
    top = top_k_per_group(daily, ["dates"], [F.col("clicks").desc(), F.col("job_id").asc()], k,
                          salt_of="job_id")
    return top.select("dates", "rank", "job_id", "clicks", "spend")


def top_publishers_by_spend(wh: DataFrame, k: int = 20) -> DataFrame:
    totals = warehouse_rows(wh).where(F.col("publisher_id").isNotNull()) \
        .groupBy("publisher_id").agg(*_metrics("spend", "clicks"))
    top = totals.orderBy(F.col("spend").desc(), F.col("publisher_id").asc()).limit(k)
    w = Window.orderBy(F.col("spend").desc(), F.col("publisher_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")) \
        .select("rank", "publisher_id", "spend", "clicks")
