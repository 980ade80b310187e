"""Broadcasting only what is proven small.

A side is broadcast only after counting that its source holds at most
``max_rows`` rows; otherwise the join is left to the planner (sort-merge join,
with adaptive execution free to switch at run time).  Every task counts its own
rows and sends one number; counting a stored table reads no column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension of at most this many rows is broadcast; a million short keys is
# a few tens of MB per executor.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def side(df: DataFrame, small: bool) -> DataFrame:
    """``df`` with a broadcast hint when it was proven small."""
    return F.broadcast(df) if small else df
