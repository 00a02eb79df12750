"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows above which a lookup side is shuffled instead of broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the (already projected)
    side, so it stops early on large inputs.  Larger sides are returned as they
    are and joined by a shuffle, which adaptive execution may still turn into a
    broadcast once it has seen the real sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
