"""Joins of a large table with a derived table of unknown but usually small size.

The planner estimates an aggregate's output as large as its input, so a
table of one row per symbol derived from the trade log is planned as a
shuffle join, which shuffles the whole log. :func:`join_checked` measures
the small side instead: it is materialised once with ``checkpoint()`` (in the
session's shared checkpoint folder, which also cuts its lineage), counted,
and broadcast only when it has at most ``max_rows`` rows; beyond that the
join stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.session import checkpoint_root

BROADCAST_MAX_ROWS = 1_000_000


def measured(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS
             ) -> tuple[DataFrame, bool]:
    """``small`` materialised once, and whether it may be broadcast."""
    checkpoint_root(small.sparkSession)
    fixed = small.checkpoint()
    return fixed, fixed.count() <= max_rows


def side(fixed: DataFrame, broadcastable: bool) -> DataFrame:
    """The join side to use for a measured table."""
    return F.broadcast(fixed) if broadcastable else fixed


def join_checked(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` only when measured small."""
    if small.isStreaming or big.isStreaming:
        return big.join(small, on, how)
    fixed, ok = measured(small, max_rows)
    return big.join(side(fixed, ok), on, how)
