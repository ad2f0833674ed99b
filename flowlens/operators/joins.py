"""Lookup joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped to every task; above it the join shuffles
# and adaptive execution splits skewed keys.
MAX_BROADCAST_ROWS = 2_000_000


def lookup_join(facts: DataFrame, dim: DataFrame, on, how: str = "left",
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``facts`` to a dimension, broadcasting the dimension when its row count is within the bound.

    Broadcasting keeps a hot fact key (one device sending a tenth of the traffic) out of
    a single shuffle partition.  The count is one cheap job over the dimension only.
    """
    n = dim.count()
    side = F.broadcast(dim) if n <= max_broadcast_rows else dim
    return facts.join(side, on, how)
