"""Parsing of the loosely typed text fields in the log and the topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobpulse.functions.event_time import col_of

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Integer text, optionally with a zero fraction such as '12.0'.
INT_TEXT_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# The same, with surrounding white space, capturing the signed digits.
INT_TEXT_CAPTURE = r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$"


def strip_ws(c: Column | str) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def int_from_text(c: Column | str, type_name: str = "bigint") -> Column:
    """The trimmed text as an integer: '12.0' gives 12; 'None', 'nan', '' give null.

    Anything that is not an integer (or an integer with a zero fraction), or
    that overflows the target type, gives null.  One anchored regular
    expression both validates the text and extracts the digits.
    """
    digits = F.regexp_extract(col_of(c), INT_TEXT_CAPTURE, 1)
    return digits.try_cast(type_name)


def is_exact_ts(c: Column | str) -> Column:
    """True when the text is exactly 'yyyy-MM-dd HH:mm:ss' and a real calendar time."""
    c = col_of(c)
    return F.coalesce(c.rlike(TS_PATTERN) & F.try_to_timestamp(c, F.lit(TS_FORMAT)).isNotNull(),
                      F.lit(False))


def ts_to_time(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text (read as UTC when the session is UTC)."""
    c = col_of(c)
    return F.when(is_exact_ts(c), F.try_to_timestamp(c, F.lit(TS_FORMAT)))


def is_blank(c: Column | str) -> Column:
    """Null or empty after trimming."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def url_host(c: Column | str) -> Column:
    """Host of a URL: the text after the first '://' up to '/', '?', '#' or the end,
    lower-cased; null when the text is null or has no '://'."""
    c = col_of(c)
    return F.when(F.instr(c, "://") > 0,
                  F.lower(F.regexp_extract(c, r"://([^/?#]*)", 1)))


def format_ts(c: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss', fraction dropped (session zone)."""
    return F.date_format(col_of(c), TS_FORMAT)
