"""Join helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a derived dimension that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast only after checking that it holds at most max_rows rows.

    Larger inputs are returned unmarked and join by shuffle; adaptive execution can
    still pick a broadcast at run time from the measured size.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
