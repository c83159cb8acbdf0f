"""Joining large fact-like inputs to dimension-sized tables.

A dimension side is broadcast only after its row count has been measured
and found under a limit; above it the join stays a shuffle join, where
adaptive execution still splits a skewed key (one author with a large share
of the posts) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a dimension-sized side that may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(
    large: DataFrame, small: DataFrame, on: Column | str | list, how: str = "left", limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only when its
    measured row count is at most ``limit``.

    ``small`` should be cheap to count (a reduced dimension or a summary);
    it is counted once here.
    """
    side = F.broadcast(small) if small.count() <= limit else small
    return large.join(side, on, how)
