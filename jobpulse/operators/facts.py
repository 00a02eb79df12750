"""Hourly fact rows for the warehouse: funnel + company + load stamp.

One load reads the log rows whose stored ``ts`` text is at or after the cutoff,
keeps tracked actions with a decodable event time, builds the hourly funnel
and adds each job's company.  Like the warehouse it feeds, a load also writes
one row for every job of the dimension that has no events in the load, with
only the job, company, load time and source set (``keep_idle_jobs``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.operators.funnel import hourly_funnel
from jobpulse.operators.joins import broadcast_if_small
from jobpulse.operators.tracking import (EXACT, distinct_rows, has_event_time, is_tracked, tracked_events)
from jobpulse.schemas import EVENT_FIELDS, FACT_COLUMNS, WAREHOUSE_SCHEMA
from jobpulse.session import stored

# Cutoff used when the warehouse holds no load yet.
DEFAULT_CUTOFF = "1998-01-01 23:59:59"
# Source tag written on every fact row.
SOURCE_TAG = "Cassandra"


@dataclass
class FactsBuild:
    """The facts of a load and the tracked rows set aside for a bad event id."""
    facts: DataFrame
    rejects: DataFrame


def companies(jobs: DataFrame) -> DataFrame:
    """job_id -> company_id lookup from the job dimension."""
    return jobs.select(F.col("id").alias("job_id"), "company_id")


def load_window(cutoff: str | None, before: str | None = None) -> Column:
    """Rows whose stored ts text is non-null, >= cutoff and (optionally) < before."""
    cond = F.col("ts").isNotNull()
    if cutoff is not None:
        cond = cond & (F.col("ts") >= F.lit(cutoff))
    if before is not None:
        cond = cond & (F.col("ts") < F.lit(before))
    return cond


def active_jobs(funnel: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (``by``, job_id) of funnel rows, read from the funnel's own shuffle.

    A plain distinct would be rewritten by the optimizer into a second scan and
    aggregation of the log.  Aggregating every funnel column keeps this
    branch's plan below the funnel's shuffle identical to the main branch, so
    Spark reuses that shuffle instead.
    """
    keys = [*by, "job_id"]
    seen = F.max(F.xxhash64(*funnel.columns)).alias("_any")
    return funnel.groupBy(*keys).agg(seen).where(F.col("_any").isNotNull()).select(*keys)


def enrich(funnel: DataFrame, jobs: DataFrame, keep_idle_jobs: bool = True) -> DataFrame:
    """Add company_id; optionally add one empty row per job without events.

    Equivalent to a full outer join on job_id, written as a left join plus an
    anti join so that a hot job never lands in one task of a full outer join
    (adaptive skew handling does not split full outer joins).
    """
    lookup = broadcast_if_small(companies(jobs))
    facts = funnel.join(lookup, "job_id", "left")
    if keep_idle_jobs:
        idle = companies(jobs).join(active_jobs(funnel), "job_id", "left_anti")
        facts = facts.unionByName(idle, allowMissingColumns=True)
    return facts


def stamp(facts: DataFrame, load_time: str | Column, source_tag: str = SOURCE_TAG) -> DataFrame:
    lt = load_time if isinstance(load_time, Column) else F.lit(load_time)
    return facts.withColumns({
        "latest_update_time": lt.cast("timestamp"),
        "sources": F.lit(source_tag),
    }).select(*FACT_COLUMNS)


def load_rows(log: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """A load's distinct tracked rows, with the analytic columns only, and those of them without an event time.

    Both come from one scan of the log, whose result is stored. The second ones
    have all columns of the log and a reason.
    """
    rejected = F.when(~has_event_time(), F.struct(*log.columns)).alias("rejected")
    rows = stored(distinct_rows(log.where(load_window(cutoff) & is_tracked()), (*EVENT_FIELDS, rejected)), "load_rows")
    return rows.drop("rejected"), rows.where("rejected is not null").select("rejected.*", F.lit("bad_create_time").alias("reason"))


def build_hourly_facts(log: DataFrame, jobs: DataFrame, load_time: str | Column,
                       cutoff: str | None = DEFAULT_CUTOFF, precision: str = EXACT,
                       keep_idle_jobs: bool = True, before: str | None = None,
                       source_tag: str = SOURCE_TAG, log_is_distinct: bool = False) -> FactsBuild:
    """Facts of one load over the log rows in the load window.

    ``log_is_distinct`` tells that the log holds no repeated rows (a compacted
    lake), so the de-duplication shuffle is skipped.
    """
    window = load_window(cutoff, before)
    events = tracked_events(log, precision=precision, extra_filter=window, distinct=log_is_distinct)
    facts = stamp(enrich(hourly_funnel(events), jobs, keep_idle_jobs), load_time, source_tag)
    rejects = log.where(window & is_tracked() & ~has_event_time()) \
        .withColumn("reason", F.lit("bad_create_time"))
    return FactsBuild(facts, rejects)


def to_warehouse_types(facts: DataFrame) -> DataFrame:
    """Cast fact rows to the warehouse's stored column types (impressions null)."""
    cols = []
    for f in WAREHOUSE_SCHEMA.fields:
        c = F.col(f.name) if f.name in facts.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return facts.select(*cols)
