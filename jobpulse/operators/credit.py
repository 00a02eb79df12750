"""Share conversions among all publishers whose clicks led to them.

A user's clicks on a job up to a conversion are a journey from publisher to
publisher, and so are clicks that no conversion follows. Counted over all users,
the steps make a Markov chain. A publisher's removal effect is the share of
conversions that are lost if every step to it ends the journey; credit is given
in proportion (Anderl et al., 2016).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.operators.journeys import BUCKET_MICROS, user_actions

#: Ends and start of a journey, beside publisher ids.
START, CONVERTED, LOST = "start", "converted", "lost"


def journey_steps(events: DataFrame, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """(from, to, steps): how often journeys step from one state to another.

    Events are ordered within time buckets; the first and last event of each
    bucket tell how journeys go on across its edges.
    """
    known = events.where(F.col("uid").isNotNull() & F.col("job_id").isNotNull())
    event = F.struct("event_micros", (F.col("custom_track") == "click").alias("click"), "publisher_id")
    keyed = known.select("uid", "job_id", F.floor(F.col("event_micros") / bucket_micros).alias("bucket"), event.alias("event"))
    key = ["uid", "job_id", "bucket"]
    along = Window.partitionBy("uid", "job_id").orderBy("bucket")
    edges = keyed.groupBy(*key).agg(F.min("event").alias("first"), F.max("event").alias("last")).select(
        *key, F.lag("last").over(along).alias("earlier"), F.lead("first").over(along).alias("later"))
    within = Window.partitionBy(*key).orderBy("event")
    clicks = (keyed.withColumn("before", F.lag("event").over(within)).withColumn("after", F.lead("event").over(within)).where("event.click")
              .join(edges, key).select(F.col("event.publisher_id").cast("string").alias("publisher"), F.coalesce("before", "earlier").alias("before"),
                                       F.coalesce("after", "later").alias("after")))
    to = F.when(F.col("after").isNull(), LOST).when(F.col("after.click"), F.col("after.publisher_id").cast("string")).otherwise(CONVERTED)
    starts = clicks.where(~F.coalesce(F.col("before.click"), F.lit(False))).select(F.lit(START).alias("from"), F.col("publisher").alias("to"))
    return clicks.select(F.col("publisher").alias("from"), to.alias("to")).unionByName(starts).groupBy("from", "to").agg(F.count("*").alias("steps"))


def _expected_visits(chain: np.ndarray) -> np.ndarray:
    """How often a walk from each state comes by each other one: the inverse of 1 - chain.

    Rows of the chain add up to one at most, so elimination needs no pivots.
    """
    n = len(chain)
    rows = np.hstack([np.eye(n) - chain, np.eye(n)])
    for k in range(n):
        rows[k] /= rows[k, k]
        others = rows[:, k].copy()
        others[k] = 0
        rows -= np.outer(others, rows[k])
    return rows[:, n:]


def removal_effects(steps: dict[tuple[str, str], int]) -> dict[str, float]:
    """Share of conversions lost without each publisher; 0 for all if nobody converts."""
    names = sorted({a for a, _ in steps} - {START})
    place = {n: i for i, n in enumerate(names)}
    chain, start, converts = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    for (a, b), n in steps.items():
        if a == START:
            start[place[b]] = n
        elif b == CONVERTED:
            converts[place[a]] = n
        elif b != LOST:
            chain[place[a], place[b]] = n
    leaving = np.array([sum(n for (a, _), n in steps.items() if a == name) for name in names])
    visits = _expected_visits(chain / leaving[:, None])
    convert_from = (visits * (converts / leaving)).sum(axis=1)
    start = start / start.sum()
    total = (start * convert_from).sum()
    reached = (start[:, None] * visits).sum(axis=0) / np.diag(visits)  # chance to come by at all
    return dict(zip(names, (reached * convert_from / total if total else np.zeros(len(names))).tolist()))


def multi_touch_attribution(log: DataFrame) -> DataFrame:
    """(publisher_id, removal_effect, credit); conversions without a journey go to a null publisher.

    Only the counts of steps between publishers reach the driver, a table as
    large as the square of the number of publishers at most.
    """
    spark = log.sparkSession
    events = user_actions(log, ("click", "conversion"))
    steps = {(r["from"], r["to"]): r["steps"] for r in journey_steps(events).collect()}
    conversions = events.where(F.col("custom_track") == "conversion").count()
    journeys = sum(n for (_, to), n in steps.items() if to == CONVERTED)
    effects = removal_effects(steps) if steps else {}
    whole = sum(effects.values())
    rows = [(int(p), e, journeys * e / whole if whole else 0.0) for p, e in effects.items()]
    if conversions > journeys:
        rows.append((None, None, float(conversions - journeys)))
    return spark.createDataFrame(rows, "publisher_id long, removal_effect double, credit double")
