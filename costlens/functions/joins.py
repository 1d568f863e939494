"""Joins against lookup tables.

A lookup side is broadcast only after a bounded check proves it small:
``limit(max_rows + 1).count()`` reads at most ``max_rows + 1`` rows however
big the table is. Past the bound the join is left to the planner, which
shuffles both sides (adaptive execution may still broadcast at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may hold and still be broadcast.
DEFAULT_BROADCAST_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
