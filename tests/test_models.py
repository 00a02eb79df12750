"""Model jobs: held-out quality laws and output shape."""

from pyspark.sql import functions as F

from jobpulse.operators import models
from jobpulse.operators.tracking import tracked_events
from jobpulse.sources.tables import Tables
from tests.conftest import data_dir


def test_propensity_beats_base_rate(spark):
    log = Tables(spark, data_dir("sf0.01")).log()
    scored = models.conversion_propensity(log)
    feats = models.propensity_features(log)
    first = scored.agg(F.min("event_date")).first()[0]
    base = feats.where(F.col("event_date") < F.lit(first)).agg(F.avg(F.col("converted").cast("double"))).first()[0]
    model_loss = models.log_loss(scored).first()[0]
    base_loss = models.log_loss(scored.withColumn("probability", F.lit(base))).first()[0]
    assert scored.count() > 0 and model_loss < base_loss
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_forecast_beats_predicting_nothing_on_held_out_day(spark):
    log = Tables(spark, data_dir("sf0.01")).log()
    ev = tracked_events(log, actions=("click",))
    last = ev.agg(F.max("event_date")).first()[0]
    train = log.where(F.col("create_time").isin([r[0] for r in ev.where(F.col("event_date") < F.lit(last))
                                                 .select("create_time").distinct().collect()]))
    fc = models.click_forecast(train)
    actual = ev.where(F.col("event_date") == F.lit(last)).groupBy(
        F.coalesce("publisher_id", F.lit(0).cast("bigint")).alias("publisher_id"),
        F.col("event_hour").alias("hour")).count()
    j = fc.join(actual, ["publisher_id", "hour"], "left").na.fill(0, ["count"])

    def sq(c):
        return F.avg((c - F.col("count")) * (c - F.col("count")))

    err = j.agg(sq(F.col("predicted_clicks")).alias("m"), sq(F.lit(0.0)).alias("zero")).first()
    assert fc.where(F.col("forecast_date") == F.lit(last)).count() == fc.count() > 0
    assert err.m < err.zero


def test_clusters_cover_every_publisher(spark):
    t = Tables(spark, data_dir("sf0.001"))
    out = models.publisher_clustering(t.warehouse(), t.log())
    assert out.count() == out.select("publisher_id").distinct().count() > 0
    assert out.where(F.col("cluster").isNull() | F.col("distance").isNull()).count() == 0
