"""Joins with small tables whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(table: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Broadcast a (checkpointed) table of short rows up to this size; leave a larger one to be shuffled."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table
