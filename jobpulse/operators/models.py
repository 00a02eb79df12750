"""Traffic models: click anomalies, hourly click forecasts, conversion propensity
and publisher clustering.

Features are built with grouped aggregates and windows over per-day or per-hour
rows, whose groups are bounded by the calendar; the learners are Spark MLlib
estimators, which train with distributed aggregations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.operators.tracking import tracked_events
from jobpulse.operators.warehouse import warehouse_rows
from jobpulse.session import scratch_root


def zero():
    """A bigint 0 (built per use: columns need an active session)."""
    return F.lit(0).cast("bigint")


def _hourly_clicks(log: DataFrame) -> DataFrame:
    clicks = tracked_events(log, actions=("click",))
    return clicks.groupBy(F.coalesce("publisher_id", zero()).alias("publisher_id"),
                          "event_date", "event_hour").agg(F.count(F.lit(1)).alias("clicks"))


def _flagged(hours: DataFrame, days: int, sigmas: float) -> DataFrame:
    """Add the baseline of each publisher hour's ``clicks`` and whether they are far above it."""
    w = (Window.partitionBy("publisher_id", "event_hour").orderBy(F.unix_date("event_date"))
         .rangeBetween(-days, -1))
    s = F.coalesce(F.sum("clicks").over(w), zero()).cast("double")
    s2 = F.coalesce(F.sum(F.col("clicks") * F.col("clicks")).over(w), zero()).cast("double")
    out = hours.withColumns({"_s": s, "_s2": s2})
    mean = F.col("_s") / days
    var = F.col("_s2") / days - mean * mean
    out = out.withColumns({"baseline_mean": mean,
                           "baseline_sd": F.sqrt(F.greatest(var, F.lit(0.0)))})
    return out.withColumn("flagged", F.col("clicks") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))


def click_anomaly_flags(log: DataFrame, days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Publisher hours with clicks above the mean + ``sigmas`` sd of the same hour
    over the previous ``days`` days (days without clicks count as 0)."""
    return _flagged(_hourly_clicks(log), days, sigmas).select(
        "publisher_id", "event_date", "event_hour", "clicks", "baseline_mean", "baseline_sd", "flagged")


def publisher_quality_score(log: DataFrame, days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Conversion rate, unqualified share, share of flagged click hours and a score per publisher.

    The score is the mean of three parts between 0 and 1, each rising as its
    figure gets better, and null where a figure is.  Counts are taken per hour
    first, so the flags need no second pass over the log.
    """
    ev = tracked_events(log)
    hours = ev.groupBy(F.coalesce("publisher_id", zero()).alias("publisher_id"), "event_date", "event_hour").agg(
        *[F.count_if(F.col("custom_track") == a).alias(n) for a, n in
          (("click", "clicks"), ("conversion", "conversions"), ("qualified", "qualified"), ("unqualified", "unqualified"))])
    clicked = F.col("clicks") > 0
    totals = _flagged(hours, days, sigmas).groupBy("publisher_id").agg(
        *[F.sum(c).alias(c) for c in ("clicks", "conversions", "qualified", "unqualified")],
        F.avg(F.when(clicked, F.col("flagged").cast("int"))).alias("flagged_share"))
    rate = F.try_divide("conversions", "clicks")
    unqualified = F.try_divide(F.col("unqualified"), F.col("qualified") + F.col("unqualified"))
    return totals.select("publisher_id", rate.alias("conversion_rate"), unqualified.alias("unqualified_share"), "flagged_share").withColumn(
        "score", (F.col("conversion_rate") / (1 + F.col("conversion_rate")) + (1 - F.col("unqualified_share"))
                  + (1 - F.col("flagged_share"))) / 3)


def click_forecast(log: DataFrame) -> DataFrame:
    """Next day's clicks per publisher and hour: the mean of that hour over all
    days of the log (days without clicks count as 0).

    Every publisher with a click gets all 24 hours.  A publisher's
    hour totals (at most 24) are gathered into one map, so the 24-hour grid is
    generated without a join.
    """
    c = _hourly_clicks(log)
    last = c.agg(F.max("event_date")).scalar()
    days = c.agg(F.date_diff(F.max("event_date"), F.min("event_date")) + 1).scalar()
    per_hour = c.groupBy("publisher_id", "event_hour").agg(F.sum("clicks").alias("_sum"))
    per_pub = per_hour.groupBy("publisher_id").agg(
        F.map_from_entries(F.collect_list(F.struct("event_hour", "_sum"))).alias("_by_hour"))
    grid = per_pub.select("publisher_id", "_by_hour",
                          F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    total = F.coalesce(F.element_at("_by_hour", F.col("hour")), zero())
    return grid.select(
        "publisher_id", F.date_add(last, 1).alias("forecast_date"), "hour",
        (total / days.cast("double")).alias("predicted_clicks"), days.alias("history_days"))


def _prior(daily: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per key and date: converted days and active days strictly before that date."""
    agg = daily.groupBy(*keys, "event_date").agg(F.max(F.col("converted").cast("int")).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    return agg.select(*keys, "event_date",
                      F.coalesce(F.sum("_c").over(w), zero()).alias(f"{prefix}_conv_days"),
                      F.count("_c").over(w).alias(f"{prefix}_days"))


def propensity_features(log: DataFrame) -> DataFrame:
    """One row per job, publisher and event date with its label and features.

    Features use that day's clicks and click spend and earlier days' outcomes
    of the pair, the job and the publisher; never that day's other actions.
    """
    ev = tracked_events(log).withColumns({"job_id": F.coalesce("job_id", zero()),
                                          "publisher_id": F.coalesce("publisher_id", zero())})
    click = F.col("custom_track") == "click"
    daily = ev.groupBy("job_id", "publisher_id", "event_date").agg(
        F.count(F.when(click, 1)).alias("clicks"),
        F.coalesce(F.sum(F.when(click, F.coalesce("bid", F.lit(0)))), zero()).alias("spend"),
        F.max(F.col("custom_track") == "conversion").alias("converted"))
    pair = _prior(daily, ["job_id", "publisher_id"], "pair")
    job = _prior(daily, ["job_id"], "job")
    pub = _prior(daily, ["publisher_id"], "pub")
    feats = (daily.join(pair, ["job_id", "publisher_id", "event_date"])
             .join(job, ["job_id", "event_date"]).join(pub, ["publisher_id", "event_date"]))
    def rate(p: str):
        return (F.col(f"{p}_conv_days") + 0.5) / (F.col(f"{p}_days") + 1.0)

    return feats.withColumns({
        "f_clicks": F.log1p("clicks"), "f_spend": F.log1p("spend"),
        "f_pair": rate("pair"), "f_job": rate("job"), "f_pub": rate("pub"),
        "f_pair_days": F.log1p("pair_days"),
    })


FEATURES = ["f_clicks", "f_spend", "f_pair", "f_job", "f_pub", "f_pair_days"]


def conversion_propensity(log: DataFrame, holdout_days: int = 3) -> DataFrame:
    """Probability that a job-publisher day converts, for the log's last dates.

    A logistic regression is trained on the days before the last
    ``holdout_days`` dates and scores every pair-day of those dates.
    """
    # Training iterates over the features; a checkpoint computes them once and
    # cuts the lineage back to the raw log.
    scratch_root(log.sparkSession)
    feats = propensity_features(log).checkpoint()
    dates = [r[0] for r in feats.select("event_date").distinct()
             .orderBy(F.col("event_date").desc()).limit(holdout_days).collect()]
    if not dates:
        return feats.select("job_id", "publisher_id", "event_date", "converted",
                            F.lit(None).cast("double").alias("probability")).limit(0)
    first_scored = min(dates)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    data = vec.transform(feats.withColumn("label", F.col("converted").cast("double")))
    train = data.where(F.col("event_date") < F.lit(first_scored))
    score = data.where(F.col("event_date") >= F.lit(first_scored))
    model = LogisticRegression(maxIter=100, regParam=0.001).fit(train)
    out = model.transform(score)
    return out.select("job_id", "publisher_id", "event_date", "converted",
                      vector_to_array("probability")[1].alias("probability"))


def log_loss(scored: DataFrame) -> DataFrame:
    """Mean log loss of ``probability`` against ``converted`` (one row)."""
    p = F.least(F.greatest("probability", F.lit(1e-12)), F.lit(1 - 1e-12))
    loss = -F.when(F.col("converted"), F.log(p)).otherwise(F.log(1 - p))
    return scored.agg(F.avg(loss).alias("log_loss"))


def publisher_profiles(warehouse: DataFrame, log: DataFrame) -> DataFrame:
    """Per publisher: funnel rates from the warehouse and traffic mix from the log."""
    wh = warehouse_rows(warehouse).where(F.col("publisher_id").isNotNull())
    funnel = wh.groupBy("publisher_id").agg(
        F.coalesce(F.sum("clicks"), zero()).alias("clicks"),
        F.coalesce(F.sum("conversion"), zero()).alias("conversions"),
        F.coalesce(F.sum("qualified_application"), zero()).alias("qualified"),
        F.coalesce(F.sum("disqualified_application"), zero()).alias("unqualified"),
        F.coalesce(F.sum("spend_hour"), F.lit(0.0)).alias("spend"))
    ev = tracked_events(log, more=("uid",)).withColumn("publisher_id", F.coalesce("publisher_id", zero()))
    mix = ev.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg((F.col("event_hour") < 6).cast("double")).alias("night_share"),
        F.avg((F.col("custom_track") == "click").cast("double")).alias("click_share"),
        F.approx_count_distinct("uid").alias("users"))
    prof = funnel.join(mix, "publisher_id", "full").na.fill(0)
    def safe(a: str, b: str):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)

    return prof.withColumns({
        "conversion_rate": safe("conversions", "clicks"),
        "qualified_rate": F.when(F.col("qualified") + F.col("unqualified") > 0,
                                 F.col("qualified") / (F.col("qualified") + F.col("unqualified")))
        .otherwise(0.0),
        "cost_per_click": safe("spend", "clicks"),
        "events_per_user": safe("events", "users"),
        "log_events": F.log1p("events"),
    })


PROFILE_FEATURES = ["conversion_rate", "qualified_rate", "cost_per_click", "night_share",
                    "click_share", "events_per_user", "log_events"]


def publisher_clustering(warehouse: DataFrame, log: DataFrame, k: int = 4,
                         seed: int = 17) -> DataFrame:
    """K-means clusters of publishers on standardised traffic and funnel features.

    ``distance`` is the distance to the publisher's cluster centre in
    standard-deviation units; ``outlier`` marks distances beyond the mean plus
    two standard deviations of all publishers' distances.
    """
    scratch_root(log.sparkSession)
    prof = publisher_profiles(warehouse, log).checkpoint()
    vec = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw").transform(prof)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    out = model.transform(scaled).withColumn("_f", vector_to_array("features"))
    centre = F.element_at(centers, F.col("cluster") + 1)
    sq = F.zip_with("_f", centre, lambda a, b: (a - b) * (a - b))
    out = out.withColumn("distance", F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x)))
    limit = out.agg(F.avg("distance") + 2 * F.stddev_pop("distance")).scalar()
    return out.select("publisher_id", F.col("cluster").cast("int").alias("cluster"), "distance",
                      (F.col("distance") > limit).alias("outlier"), *PROFILE_FEATURES)
