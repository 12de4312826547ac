"""Join helpers: broadcast a dimension only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side is copied to every executor; keep it well under executor memory.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def small_dimension(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to AQE.

    Counting a catalog table is a cheap job; beyond the bound the join falls back to a shuffle
    join, and adaptive execution may still broadcast it from runtime statistics.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def relevant_history(history: DataFrame, batch_keys: DataFrame, columns: list[str],
                     max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The rows of a large stored ``history`` whose ``columns`` occur in a batch's keys.

    A batch's keys are bounded by its size, the history is not. When the batch has at most
    ``max_rows`` distinct keys they are broadcast and the history is semi-joined in place,
    scanned but never shuffled; beyond that the semi-join is left to a shuffle. Counting the
    keys evaluates ``batch_keys``, so pass rows that are already materialized.
    """
    if history.isEmpty():
        return history
    keys = batch_keys.select(*columns).distinct()
    return history.join(small_dimension(keys, max_rows), columns, "left_semi")
