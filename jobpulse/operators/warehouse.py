"""The warehouse side: cutoff, freshness, incremental loads, restatement, compaction.

A scheduled load reads its cutoff from the warehouse (the newest load time,
cut to whole seconds), builds the facts of the log rows whose stored ``ts``
text is at or after it and appends them.  The cutoff compares a load time with
event text, so an event whose ``ts`` equals the cutoff second loads twice and a
late event older than it never loads; ``restate`` recomputes whole days instead
and is safe to rerun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.functions.text import format_ts, is_exact_ts
from jobpulse.operators import facts as facts_ops
from jobpulse.operators.funnel import hourly_funnel
from jobpulse.operators.joins import broadcast_if_small
from jobpulse.operators.tracking import tracked_events
from jobpulse.schemas import FACT_KEYS, WAREHOUSE_COLUMNS

PY_TS_FORMAT = "%Y-%m-%d %H:%M:%S"
# Daily loads that a catch-up schedules by itself.
MAX_MISSED_LOADS = 400


def load_cutoff(warehouse: DataFrame) -> DataFrame:
    """One row: the newest load time and the cutoff text the next load uses."""
    newest = warehouse.agg(F.max("latest_update_time").alias("max_update_time"))
    return newest.select(
        "max_update_time",
        F.coalesce(format_ts("max_update_time"), F.lit(facts_ops.DEFAULT_CUTOFF)).alias("cutoff"))


def cutoff_text(warehouse: DataFrame) -> str:
    """The cutoff as a Python string (one tiny aggregate, one row to the driver)."""
    return load_cutoff(warehouse).first()["cutoff"]


def freshness(log: DataFrame, warehouse: DataFrame) -> DataFrame:
    """One row: newest log ts (text max), the cutoff, and whether the log is newer."""
    cut = load_cutoff(warehouse).select("cutoff").scalar()
    both = log.agg(F.max("ts").alias("latest_event_ts")).withColumn("cutoff", cut)
    return both.select(
        "latest_event_ts", "cutoff",
        F.coalesce(F.col("latest_event_ts") > F.col("cutoff"), F.lit(False)).alias("has_new_data"))


def warehouse_rows(warehouse: DataFrame) -> DataFrame:
    """Dated warehouse rows with exact copies (retried writes) counted once."""
    return warehouse.where(F.col("dates").isNotNull()).dropDuplicates()


def incremental(warehouse: DataFrame, log: DataFrame, jobs: DataFrame, load_time: str,
                cutoff: str | None = None) -> DataFrame:
    """The warehouse after one scheduled load: every row kept, new facts appended."""
    if cutoff is None:
        cutoff = cutoff_text(warehouse)
    new = facts_ops.build_hourly_facts(log, jobs, load_time, cutoff).facts
    return warehouse.select(*WAREHOUSE_COLUMNS).unionByName(facts_ops.to_warehouse_types(new))


def restated_facts(log: DataFrame, jobs: DataFrame, first_date: str, load_time: str) -> DataFrame:
    """The facts of every date from ``first_date`` on, late events included."""
    events = tracked_events(log, extra_filter=F.col("ts").isNotNull())
    events = events.where(F.col("event_date") >= F.lit(first_date).cast("date"))
    return facts_ops.to_warehouse_types(
        facts_ops.stamp(facts_ops.enrich(hourly_funnel(events), jobs, keep_idle_jobs=False), load_time))


def before_date(warehouse: DataFrame, first_date: str) -> DataFrame:
    """Warehouse rows that a restatement from ``first_date`` leaves as they are."""
    return warehouse.where(F.col("dates").isNull() | (F.col("dates") < F.lit(first_date).cast("date"))) \
        .select(*WAREHOUSE_COLUMNS)


def restate(warehouse: DataFrame, log: DataFrame, jobs: DataFrame, first_date: str,
            load_time: str) -> DataFrame:
    """The warehouse with every date from ``first_date`` on recomputed from the log.

    Rows dated before ``first_date`` or without a date stay as they are; the
    new rows cover all events of those days, late ones included, and no rows
    are added for jobs without events.  The result depends only on the inputs,
    so running it again gives the same table.
    """
    return before_date(warehouse, first_date).unionByName(restated_facts(log, jobs, first_date, load_time))


def _second_text(value: str | dt.datetime) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime(PY_TS_FORMAT)
    return str(value)[:19].replace("T", " ")


def catchup_plan(first_cutoff: str, load_times: list[str]) -> list[tuple[int, str, str]]:
    """(run, cutoff, load time text) of each missed load, in order.

    Run i's cutoff is the newest load time in the warehouse that run i-1 left:
    the larger of the previous cutoff and the previous load time.
    """
    runs, cutoff = [], first_cutoff
    for i, lt in enumerate(load_times, start=1):
        lt_text = _second_text(lt)
        runs.append((i, cutoff, lt_text))
        cutoff = max(cutoff, lt_text)
    return runs


def catchup(warehouse: DataFrame, log: DataFrame, jobs: DataFrame,
            load_times: list[str], first_cutoff: str | None = None) -> DataFrame:
    """The facts that missed loads append, one load per load time, in one pass.

    Run i sees the log rows present at its load time (ts below it) from its
    cutoff on.  Each log row is tagged with every run whose window holds it, so
    all runs share one scan, one de-duplication and one grouped aggregate.
    """
    if first_cutoff is None:
        first_cutoff = cutoff_text(warehouse)
    runs = catchup_plan(first_cutoff, load_times)
    if not runs:
        return warehouse.select(*WAREHOUSE_COLUMNS).limit(0)
    run_schema = T.StructType([T.StructField("run", T.IntegerType()),
                               T.StructField("cutoff", T.StringType()),
                               T.StructField("until", T.StringType())])
    plan = F.array(*[F.struct(F.lit(i).cast("int").alias("run"), F.lit(c).alias("cutoff"),
                              F.lit(u).alias("until")) for i, c, u in runs]).cast(
        T.ArrayType(run_schema))
    lo, hi = min(c for _, c, _ in runs), max(u for _, _, u in runs)
    window = F.col("ts").isNotNull() & (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))
    events = tracked_events(log, extra_filter=window)
    tagged = events.withColumn(
        "run", F.explode(F.filter(plan, lambda r: (F.col("ts") >= r["cutoff"])
                                  & (F.col("ts") < r["until"]))["run"]))
    funnel = hourly_funnel(tagged, by=("run",))
    lookup = facts_ops.companies(jobs)
    facts = funnel.join(broadcast_if_small(lookup), "job_id", "left")
    run_ids = F.array(*[F.lit(i).cast("int") for i, _, _ in runs])
    active = facts_ops.active_jobs(funnel, by=("run",))
    idle = lookup.withColumn("run", F.explode(run_ids)).join(active, ["run", "job_id"], "left_anti")
    facts = facts.unionByName(idle, allowMissingColumns=True)
    load_of = F.element_at(F.array(*[F.lit(u) for _, _, u in runs]), F.col("run"))
    facts = facts_ops.stamp(facts, load_of.cast("timestamp"))
    return facts_ops.to_warehouse_types(facts)


def compact(warehouse: DataFrame) -> DataFrame:
    """One row per fact key: repeated keys from successive loads merged.

    Counts and spend add up (null when every value is null), the mean bid is
    recomputed as spend / clicks, and ``loads`` counts the loads merged.
    """
    out = warehouse_rows(warehouse).groupBy(*FACT_KEYS).agg(
        F.max("company_id").alias("company_id"),
        F.sum("disqualified_application").cast("bigint").alias("disqualified_application"),
        F.sum("qualified_application").cast("bigint").alias("qualified_application"),
        F.sum("conversion").cast("bigint").alias("conversion"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("spend_hour").alias("spend_hour"),
        F.max("latest_update_time").alias("latest_update_time"),
        F.max("sources").alias("sources"),
        F.count_distinct("latest_update_time").alias("loads"),
    )
    bid = F.when(F.col("clicks") != 0, F.col("spend_hour") / F.col("clicks"))
    return out.select("job_id", "dates", "hours", "publisher_id", "company_id", "campaign_id",
                      "group_id", "disqualified_application", "qualified_application",
                      "conversion", "clicks", bid.alias("bid_set"), "spend_hour",
                      "latest_update_time", "sources", "loads")


def newest_ts_text(log: DataFrame) -> str | None:
    """The newest well-formed ts text in the log (one aggregate, one value)."""
    row = log.where(is_exact_ts("ts")).agg(F.max("ts").alias("m")).first()
    return row["m"] if row else None


def daily_schedule(last_load: dt.datetime | None, until_text: str | None, most: int = MAX_MISSED_LOADS) -> list[str]:
    """Daily load times after ``last_load`` (same clock time), through ``until``.

    Raises an error naming ``until`` if that makes more than ``most`` loads: one
    event with a wrong clock would otherwise schedule centuries of them.

    The last one is the first load time after the newest event, so every
    event present in the log is picked up by some run.
    """
    if last_load is None or until_text is None:
        return []
    until = dt.datetime.strptime(until_text, PY_TS_FORMAT)
    base = last_load.replace(tzinfo=None, microsecond=0)
    if (until - base).days >= most:
        raise ValueError(f"the log's newest ts {until_text!r} is over {most} days after the last load; "
                         "if it is wrong, name the load times")
    out, t = [], base + dt.timedelta(days=1)
    while True:
        out.append(t.strftime(PY_TS_FORMAT))
        if t > until:
            break
        t += dt.timedelta(days=1)
    return out


def reconcile(warehouse: DataFrame, log: DataFrame) -> DataFrame:
    """Warehouse hours whose totals differ from a recomputation from the log.

    Both sides are aggregated to one row per (date, hour) before the full
    outer join, so the join sees at most 24 rows per day from each side.
    """
    def total(c, t="bigint"):
        return F.coalesce(F.sum(c).cast(t), F.lit(0).cast(t))

    wh = warehouse_rows(warehouse).groupBy("dates", "hours").agg(
        total("clicks").alias("wh_clicks"), total("conversion").alias("wh_conversion"),
        total("qualified_application").alias("wh_qualified"),
        total("disqualified_application").alias("wh_disqualified"),
        total("spend_hour", "double").alias("wh_spend"))
    ev = tracked_events(log, extra_filter=F.col("ts").isNotNull())
    ct = F.col("custom_track")
    lg = ev.groupBy(F.col("event_date").alias("dates"), F.col("event_hour").alias("hours")).agg(
        F.count(F.when(ct == "click", 1)).alias("log_clicks"),
        F.count(F.when(ct == "conversion", 1)).alias("log_conversion"),
        F.count(F.when(ct == "qualified", 1)).alias("log_qualified"),
        F.count(F.when(ct == "unqualified", 1)).alias("log_disqualified"),
        F.coalesce(F.sum(F.when(ct == "click", F.coalesce("bid", F.lit(0)))), F.lit(0))
        .cast("double").alias("log_spend"))
    both = wh.join(lg, ["dates", "hours"], "full")
    pairs = [("wh_clicks", "log_clicks"), ("wh_conversion", "log_conversion"),
             ("wh_qualified", "log_qualified"), ("wh_disqualified", "log_disqualified"),
             ("wh_spend", "log_spend")]
    filled = both.na.fill(0, [c for p in pairs for c in p])
    differs = None
    for a, b in pairs:
        d = F.col(a) != F.col(b)
        differs = d if differs is None else differs | d
    return filled.where(differs).select("dates", "hours", "wh_clicks", "log_clicks", "wh_conversion",
                                        "log_conversion", "wh_qualified", "log_qualified",
                                        "wh_disqualified", "log_disqualified", "wh_spend",
                                        "log_spend")
