"""Joins against small side tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side table, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | Column, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with a side table, broadcasting it only when it is proven small.

    The side table is counted first; beyond ``max_rows`` the join is left to
    the planner (a shuffle join), so a side table that grows with the data
    never has to fit in every task's memory.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
