"""A copy of the tracking log without data that identifies users."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that single out a hit or a device.
IDENTIFYING = ("id", "ed", "ua", "sr", "vp")
#: Addresses whose query strings and fragments carry click ids.
ADDRESSES = ("dl", "rl")


def keyed_code(value: Column, key: str) -> Column:
    """HMAC-SHA256 of a text: equal texts have equal codes, which nobody can compute without the key."""
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def deidentified(log: DataFrame, key: str) -> DataFrame:
    """The log's rows with coded user ids, shortened addresses, and without identifying columns."""
    new = {"uid": keyed_code(F.col("uid"), key)}
    new |= {c: F.regexp_replace(c, "(?s)[?#].*", "") for c in ADDRESSES}
    new |= {c: F.lit(None).cast(log.schema[c].dataType) for c in IDENTIFYING}
    return log.withColumns(new)
