"""Event time from version-1 (time-based) UUIDs, computed entirely in the JVM.

A version-1 UUID written as text ``tttttttt-mmmm-1hhh-vvvv-nnnnnnnnnnnn`` carries
a 60-bit count of 100 ns ticks since 1582-10-15 00:00 UTC: the hex digits
``hhh``, ``mmmm`` and ``tttttttt`` joined in that order (RFC 4122).  The helpers
below validate the text, reassemble the count with ``conv`` and turn it into
Unix microseconds with integer arithmetic, so the result is exact and no Python
runs per row.  Date and hour buckets are computed from the microseconds too, so
they are UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hex digits in either case, with version digit 1.
UUID_V1_PATTERN = (r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-"
                   r"[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z")
# 100 ns ticks from the Gregorian epoch (1582-10-15) to the Unix epoch.
GREGORIAN_TO_UNIX_TICKS = 122192928000000000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: int) -> Column:
    """Integral division (SQL ``div``): exact for bigints, no double round trip."""
    return F.call_function("div", a, F.lit(b))


def floor_div(a: Column, b: int) -> Column:
    """Floor division of a bigint by a positive constant (correct below zero)."""
    return int_div(a - F.pmod(a, F.lit(b)), b)


def is_uuid_v1(c: Column | str) -> Column:
    """True when the text is a version-1 UUID; false for null or anything else."""
    return F.coalesce(col_of(c).rlike(UUID_V1_PATTERN), F.lit(False))


def uuid_v1_ticks(c: Column | str) -> Column:
    """The UUID's 60-bit count of 100 ns ticks since 1582-10-15; null if not a v1 UUID."""
    c = col_of(c)
    hex_ticks = F.concat(F.substring(c, 16, 3), F.substring(c, 10, 4), F.substring(c, 1, 8))
    return F.when(is_uuid_v1(c), F.conv(hex_ticks, 16, 10).cast("bigint"))


def uuid_v1_micros(c: Column | str) -> Column:
    """Unix microseconds of a version-1 UUID's time, truncated; null if not one."""
    return int_div(uuid_v1_ticks(c), 10) - F.lit(GREGORIAN_TO_UNIX_TICKS // 10)


def micros_to_time(micros: Column) -> Column:
    return F.timestamp_micros(micros)


def micros_to_date(micros: Column) -> Column:
    """UTC calendar date of Unix microseconds."""
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def micros_to_hour(micros: Column) -> Column:
    """UTC hour of day (0-23) of Unix microseconds."""
    return int_div(F.pmod(micros, F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def float32_micros(micros: Column) -> Column:
    """The lossy time an earlier loader produced, as Unix microseconds.

    It took the epoch seconds with their fraction, stored them in a 32-bit
    float (128 s steps in this era) and then truncated to whole seconds.
    """
    seconds = (micros.cast("double") / F.lit(float(MICROS_PER_SECOND))).cast("float")
    return seconds.cast("double").cast("bigint") * F.lit(MICROS_PER_SECOND)


def uuid_v1_text(ticks: Column, clock_seq: Column, node: Column) -> Column:
    """Format a version-1 UUID from its tick count, clock sequence and node id."""
    low = F.pmod(ticks, F.lit(1 << 32))
    mid = F.pmod(F.shiftright(ticks, 32), F.lit(1 << 16))
    high = F.pmod(F.shiftright(ticks, 48), F.lit(1 << 12))
    # The variant bits (binary 10) occupy the top of the clock sequence.
    seq = F.pmod(clock_seq, F.lit(1 << 14)) + F.lit(0x8000)
    return F.format_string("%08x-%04x-1%03x-%04x-%012x", low, mid, high, seq,
                           F.pmod(node, F.lit(1 << 48)))
