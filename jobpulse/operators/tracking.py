"""Cleaning of the raw tracking log: tracked actions, event time, defaults."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.event_time import (float32_micros, is_uuid_v1, micros_to_date,
                                           micros_to_hour, micros_to_time, uuid_v1_micros)
from jobpulse.schemas import EVENT_FIELDS, ID_FIELDS

# The actions with analytical value, matched exactly (case and spaces matter).
TRACKED_ACTIONS = ("click", "conversion", "qualified", "unqualified")

EXACT = "exact"
FLOAT32 = "float32"


def is_tracked(c: str = "custom_track", actions=TRACKED_ACTIONS) -> Column:
    return F.coalesce(F.col(c).isin(*actions), F.lit(False))


def has_event_time(c: str = "create_time") -> Column:
    return is_uuid_v1(c)


def row_content(df: DataFrame) -> Column:
    """A SHA-256 of all of a row's columns.

    The hash is taken over JSON with null fields written out, so rows that differ
    only in which column is null stay apart.
    """
    return F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)


def distinct_rows(df: DataFrame, columns: Iterable[str | Column]) -> DataFrame:
    """Identical rows once (all columns compared, nulls equal), reduced to ``columns``.

    Only ``columns`` and a SHA-256 of the whole row are shuffled.
    """
    return df.select(*columns, row_content(df).alias("_row")).distinct().drop("_row")


def with_event_time(df: DataFrame, precision: str = EXACT, source: str = "create_time") -> DataFrame:
    """Add event_micros, event_time, event_date and event_hour from the UUID.

    ``precision="float32"`` reproduces the older loader, which rounded epoch
    seconds through a 32-bit float before bucketing.
    """
    micros = uuid_v1_micros(source)
    if precision == FLOAT32:
        micros = float32_micros(micros)
    elif precision != EXACT:
        raise ValueError(f"unknown precision {precision!r}")
    out = df.withColumn("event_micros", micros)
    return out.withColumns({
        "event_time": micros_to_time(F.col("event_micros")),
        "event_date": micros_to_date(F.col("event_micros")),
        "event_hour": micros_to_hour(F.col("event_micros")),
    })


def fill_ids(df: DataFrame, cols=tuple(ID_FIELDS)) -> DataFrame:
    """Null ids read 0, the warehouse's code for unknown."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in cols})


def tracked_events(log: DataFrame, actions=TRACKED_ACTIONS, precision: str = EXACT,
                   extra_filter: Column | None = None, distinct: bool = False,
                   more: tuple[str, ...] = ()) -> DataFrame:
    """Distinct log rows with one of ``actions`` and a decodable event time.

    The result has the eight analytic columns and those named in ``more``.  Only
    rows with an event time and a wanted action enter the de-duplication, which
    compares all log columns.  ``distinct=True`` declares the input
    already free of repeated rows (a compacted lake) and skips that shuffle.
    """
    cond = has_event_time() & is_tracked(actions=actions)
    if extra_filter is not None:
        cond = cond & extra_filter
    rows = log.where(cond)
    if not distinct:
        rows = distinct_rows(rows, (*EVENT_FIELDS, *more))
    return with_event_time(rows, precision)


def timed_rows(log: DataFrame, extra_filter: Column | None = None,
               precision: str = EXACT, more: tuple[str, ...] = ()) -> DataFrame:
    """Distinct log rows that have an event time, any action; columns as in ``tracked_events``."""
    cond = has_event_time()
    if extra_filter is not None:
        cond = cond & extra_filter
    return with_event_time(distinct_rows(log.where(cond), (*EVENT_FIELDS, *more)), precision)
