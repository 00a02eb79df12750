"""Warehouse jobs: cutoff, freshness, scheduled and catch-up loads, restatement,
compaction, and the writers that apply a load to a warehouse folder."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import facts as facts_ops
from jobpulse.operators import warehouse as wh_ops
from jobpulse.plans.core import DEFAULT_LOAD_TIME
from jobpulse.plans.streams import stream_ingest
from jobpulse.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from jobpulse.session import new_scratch_dir, use_utc
from jobpulse.sources.loads import Loads
from jobpulse.sources.sinks import append_jdbc
from jobpulse.sources.tables import LOG, Tables, read_jdbc, table_format
from jobpulse.streaming.arrivals import load_arrivals, total_facts

# How many days before the last load a restatement starts when no date is given.
RESTATE_LOOKBACK_DAYS = 2


def _last_load(warehouse: DataFrame) -> dt.datetime | None:
    """The newest load time, whole seconds, as a naive UTC datetime (None if none).

    The value is formatted by Spark in the session's UTC zone, so the driver's
    local zone never shifts it.
    """
    row = wh_ops.load_cutoff(warehouse).first()
    if row["max_update_time"] is None:
        return None
    return dt.datetime.strptime(row["cutoff"], wh_ops.PY_TS_FORMAT)


def next_load_time(warehouse: DataFrame) -> str:
    """The next daily slot after the warehouse's newest load (same clock time)."""
    last = _last_load(warehouse)
    if last is None:
        return dt.datetime(1998, 1, 2, 0, 0, 0).strftime(wh_ops.PY_TS_FORMAT)
    return (last + dt.timedelta(days=1)).strftime(
        wh_ops.PY_TS_FORMAT)


def _written(new: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Append the new fact rows to a folder, a fresh one by default, and return what it holds."""
    out = out_dir or new_scratch_dir(new.sparkSession, name)
    new.write.mode("append").parquet(out)
    return new.sparkSession.read.schema(new.schema).parquet(out)


def _appended(kept: DataFrame, new: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """The kept rows and the new ones, which are written."""
    return kept.select(*WAREHOUSE_COLUMNS).unionByName(_written(new, name, out_dir))


def load_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cutoff the next scheduled load will use."""
    use_utc(spark)
    return wh_ops.load_cutoff(Tables(spark, base_dir).warehouse())


def freshness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the log holds ts text newer than the warehouse's cutoff."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    return wh_ops.freshness(t.log(), t.warehouse())


def incremental_load(spark: SparkSession, base_dir: str, load_time: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Run one scheduled load (default: the next daily slot) and return the warehouse after it.

    The new facts are written to ``out_dir``, by default a fresh folder; name
    the warehouse's own folder to append to it in place with ``append_load``.
    """
    return _appended(Tables(spark, base_dir).warehouse(), warehouse_append(spark, base_dir, load_time),
                     "incremental_load", out_dir)


def warehouse_append(spark: SparkSession, base_dir: str, load_time: str | None = None) -> DataFrame:
    """Only the rows one scheduled load appends, typed as the warehouse stores them."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    wh = t.warehouse()
    load_time = load_time or next_load_time(wh)
    new = facts_ops.build_hourly_facts(t.log(), t.jobs(), load_time, wh_ops.cutoff_text(wh)).facts
    return facts_ops.to_warehouse_types(new)


def load_name(load_time: str) -> str:
    """A scheduled load's name in the ledger of loads."""
    return re.sub("[^0-9A-Za-z]+", "-", load_time)


def ingest_and_load(spark: SparkSession, base_dir: str, load_time: str = DEFAULT_LOAD_TIME,
                    work_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """One whole scheduled run: topic into the log, freshness check, load. Returns the appended rows.

    ``work_dir`` keeps the log between runs, as ``stream_ingest`` describes. The
    new facts are appended to the loads in ``out_dir``, each load once; name
    ``Tables.loads_path()`` to add them to the warehouse of these tables. Both
    are fresh folders by default. Without newer data nothing is written and no
    row returned.
    """
    t = Tables(spark, base_dir)
    log = stream_ingest(spark, base_dir, work_dir)
    loads = Loads(spark, out_dir or new_scratch_dir(spark, "ingest_and_load"))
    warehouse = t.warehouse()
    if loads.root != t.loads_path():
        warehouse = warehouse.unionByName(loads.facts(), allowMissingColumns=True)
    check = wh_ops.freshness(log, warehouse).first()
    if not check["has_new_data"]:
        return spark.createDataFrame([], WAREHOUSE_SCHEMA)
    new = facts_ops.to_warehouse_types(facts_ops.build_hourly_facts(log, t.jobs(), load_time, check["cutoff"]).facts)
    loads.append(new, load_name(load_time))
    return loads.facts(load_name(load_time))


def append_once(tables: Tables, load_time: str | None = None) -> bool:
    """Add the next scheduled load to the warehouse of these tables; tells whether it was not there yet.

    By default the load time is a day after the last load's.
    """
    load_time = load_time or next_load_time(tables.warehouse())
    new = warehouse_append(tables.spark, tables.base_dir, load_time)
    return Loads(tables.spark, tables.loads_path()).append(new, load_name(load_time))


def arrival_load(spark: SparkSession, base_dir: str, load_time: str = DEFAULT_LOAD_TIME, work_dir: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Facts loaded by arrival instead of the producer's clock, added up over all loads.

    Each call loads what the log received since the last one with the same
    ``work_dir``, by default a fresh folder.
    """
    use_utc(spark)
    t = Tables(spark, base_dir)
    loads = load_arrivals(spark, t.path(LOG), t.jobs(), work_dir or new_scratch_dir(spark, "arrival_load"), load_time, files_per_trigger)
    return total_facts(loads, t.jobs()).select(*[c for c in WAREHOUSE_COLUMNS if c not in ("latest_update_time", "sources", "impressions")])


def restate_facts(spark: SparkSession, base_dir: str, first_date: str | None = None,
                  load_time: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The warehouse with whole days recomputed from ``first_date`` on.

    By default the restatement starts a few days before the last load, which
    picks up late events of those days without double counting.  The recomputed
    days are written to ``out_dir`` in one job, by default a fresh folder.
    """
    use_utc(spark)
    t = Tables(spark, base_dir)
    wh = t.warehouse()
    if first_date is None or load_time is None:
        last = _last_load(wh)
        base = (last or dt.datetime(1998, 1, 1)).date()
        first_date = first_date or (base - dt.timedelta(days=RESTATE_LOOKBACK_DAYS)).isoformat()
        load_time = load_time or next_load_time(wh)
    return _appended(wh_ops.before_date(wh, first_date), wh_ops.restated_facts(t.log(), t.jobs(), first_date, load_time),
                     "restate_facts", out_dir)


def catchup_loads(spark: SparkSession, base_dir: str,
                  load_times: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """The warehouse after replaying the daily loads missed since the last one.

    Without explicit load times the schedule runs daily from the day after the
    last load until the first slot after the newest event text in the log.  The
    loads' facts are written to ``out_dir``, by default a fresh folder.
    """
    use_utc(spark)
    t = Tables(spark, base_dir)
    wh, log = t.warehouse(), t.log()
    if load_times is None:
        load_times = wh_ops.daily_schedule(_last_load(wh), wh_ops.newest_ts_text(log))
    return _appended(wh, wh_ops.catchup(wh, log, t.jobs(), load_times), "catchup_loads", out_dir)


def facts_compacted(spark: SparkSession, base_dir: str) -> DataFrame:
    """One warehouse row per fact key, repeated keys merged."""
    use_utc(spark)
    return wh_ops.compact(Tables(spark, base_dir).warehouse())


def reconcile_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse hours whose totals disagree with the log."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    return wh_ops.reconcile(t.warehouse(), t.log())


# ---- writers: apply loads to a warehouse folder ------------------------------------------

def append_load(spark: SparkSession, warehouse_path: str, log: DataFrame, jobs: DataFrame,
                load_time: str) -> str:
    """Run one scheduled load against a warehouse folder and append to it.

    Existing files are never touched: the new facts are added as new files in
    one Spark write, so a failed run leaves the folder as it was.
    Returns the cutoff that was used.
    """
    use_utc(spark)
    fmt = table_format(spark)
    cutoff = wh_ops.cutoff_text(spark.read.format(fmt).load(warehouse_path))
    new = facts_ops.build_hourly_facts(log, jobs, load_time, cutoff).facts
    facts_ops.to_warehouse_types(new).write.format(fmt).mode("append").save(warehouse_path)
    return cutoff


def jdbc_cutoff(spark: SparkSession, url: str, table: str, **options) -> str:
    """The cutoff of a JDBC warehouse table, with the maximum computed by the database.

    Spark creates quoted lower-case column names, so the pushed query quotes them.
    """
    query = f'SELECT MAX("latest_update_time") AS "latest_update_time" FROM {table}'
    return wh_ops.cutoff_text(read_jdbc(spark, url, query, **options))


def freshness_jdbc(spark: SparkSession, log: DataFrame, url: str, table: str, **options) -> DataFrame:
    """Freshness of a JDBC warehouse: newest log ts text against the database's cutoff."""
    use_utc(spark)
    cutoff = jdbc_cutoff(spark, url, table, **options)
    newest = log.agg(F.max("ts").alias("latest_event_ts"))
    return newest.select("latest_event_ts", F.lit(cutoff).alias("cutoff"),
                         F.coalesce(F.col("latest_event_ts") > F.lit(cutoff), F.lit(False))
                         .alias("has_new_data"))


def append_load_jdbc(spark: SparkSession, url: str, table: str, log: DataFrame, jobs: DataFrame,
                     load_time: str, **options) -> str:
    """Run one scheduled load against a JDBC warehouse table and append to it.

    ``options`` go to the JDBC reader and writer (driver, user, password,
    batchsize, ...).  Returns the cutoff that was used.
    """
    use_utc(spark)
    cutoff = jdbc_cutoff(spark, url, table, **options)
    new = facts_ops.build_hourly_facts(log, jobs, load_time, cutoff).facts
    append_jdbc(facts_ops.to_warehouse_types(new), url, table, **options)
    return cutoff


def replay_loads(spark: SparkSession, warehouse_path: str, log: DataFrame, jobs: DataFrame,
                 load_times: list[str]) -> None:
    """Append one load per load time, in order, each resuming from the last.

    Run i only sees log rows present at its load time (ts text below it).
    """
    for lt in load_times:
        lt_text = str(lt)[:19]
        present = log.where(F.col("ts") < F.lit(lt_text))
        append_load(spark, warehouse_path, present, jobs, lt_text)


def write_restated(spark: SparkSession, warehouse: DataFrame, log: DataFrame, jobs: DataFrame,
                   first_date: str, load_time: str, out_path: str) -> None:
    """Write the restated warehouse as a new table version in one job.

    The output is a complete table, partitioned by ``dates``; readers switch
    to it as a whole, so the days from ``first_date`` on are replaced as one
    unit and a rerun with the same inputs writes the same rows.
    """
    use_utc(spark)
    restated = wh_ops.restate(warehouse, log, jobs, first_date, load_time)
    restated.hint("rebalance", "dates").write.mode("overwrite").partitionBy("dates").parquet(out_path)
