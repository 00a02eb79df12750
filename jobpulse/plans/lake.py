"""Lake jobs: compaction of the tracking log and stand-in event generation."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import facts as facts_ops
from jobpulse.operators import lake as ops
from jobpulse.operators import deidentified, stand_ins, synthetic, text_export
from jobpulse.plans.core import DEFAULT_LOAD_TIME
from jobpulse.session import new_scratch_dir, use_utc
from jobpulse.sources.tables import LOG, Tables, table_path

DEFAULT_SEED = 7
DEFAULT_START = "2026-01-01 00:00:00"


def lake_compaction(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the log partitioned by event date, set rejects aside, return the lake.

    ``out_dir`` receives ``lake/`` and ``rejects/``; by default a fresh folder
    under the checkpoint folder.
    """
    use_utc(spark)
    out = out_dir or new_scratch_dir(spark, "lake_compaction")
    lake, bad = os.path.join(out, "lake"), os.path.join(out, "rejects")
    ops.write_compacted(Tables(spark, base_dir).log(), lake, bad)
    return spark.read.parquet(lake)


def import_log(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Store the log held by the lines of a text export (``spark.read.text``) and return it.

    ``out_dir`` receives ``log_tracking.parquet`` and, in ``rejects``, the lines
    that do not fit the log's columns; by default a fresh folder.
    """
    spark = lines.sparkSession
    out = out_dir or new_scratch_dir(spark, "import_log")
    parsed = text_export.parsed_lines(lines)
    text_export.unfit_lines(parsed).write.text(os.path.join(out, "rejects"))
    log, path = text_export.log_rows(parsed), table_path(out, LOG)
    log.write.parquet(path)
    return spark.read.schema(log.schema).parquet(path)


def read_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The compacted log: distinct rows with an event time, partitioned by event_date."""
    return spark.read.parquet(lake_dir)


def facts_from_lake(spark: SparkSession, lake_dir: str, base_dir: str,
                    cutoff: str = facts_ops.DEFAULT_CUTOFF, load_time: str = DEFAULT_LOAD_TIME,
                    since_date: str | None = None) -> DataFrame:
    """Fact rows of one load read from the compacted lake instead of the raw log.

    The lake holds each row once, so no de-duplication shuffle runs, and
    ``since_date`` (when the caller knows no older event can pass the cutoff)
    prunes whole date partitions at the scan.  Without it the rows are those
    ``core.hourly_facts`` returns for the same cutoff and load time.
    """
    use_utc(spark)
    lake_log = read_lake(spark, lake_dir)
    if since_date is not None:
        lake_log = lake_log.where(F.col("event_date") >= F.lit(since_date).cast("date"))
    jobs = Tables(spark, base_dir).jobs()
    return facts_ops.build_hourly_facts(lake_log.drop("event_date"), jobs, load_time, cutoff,
                                        log_is_distinct=True).facts


def synthetic_events(spark: SparkSession, base_dir: str, n: int | None = None,
                     seed: int = DEFAULT_SEED, start: str = DEFAULT_START) -> DataFrame:
    """Stand-in events drawn from the job and publisher dimensions.

    Without ``n`` the generator draws as many events as the log holds, for a
    synthetic twin of the log at the same scale.
    """
    use_utc(spark)
    t = Tables(spark, base_dir)
    if n is None:
        n = t.log().count()
    return synthetic.synthetic_events(spark, t.jobs(), t.publishers(), n, seed, start)


def lifelike_events(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stand-in events with the log's own hot jobs, publishers and hours, for load tests.

    By default as many as the log holds tracked events.
    """
    use_utc(spark)
    return stand_ins.lifelike_events(Tables(spark, base_dir).log(), n, seed)


def deidentified_log(spark: SparkSession, base_dir: str, key: str | None = None, out_dir: str | None = None) -> DataFrame:
    """A copy of the log that analysts outside the company may use; written to ``out_dir``, by default a fresh folder.

    Copies made with the same ``key`` can be joined by user. Without one, a key
    is drawn that nobody gets to know, so the copy stands for itself.
    """
    rows = deidentified.deidentified(Tables(spark, base_dir).log(), key or secrets.token_hex(32))
    out = out_dir or new_scratch_dir(spark, "deidentified_log")
    rows.write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)
