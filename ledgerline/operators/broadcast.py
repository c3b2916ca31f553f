"""Broadcast a join side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimized plan, in bytes; no Spark job runs.

    It starts from the file sizes of the pruned scans and is never lowered
    by filters or aggregates, so it bounds the real size from above.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df`` unchanged.

    Beyond the bound the join is planned as a shuffled join, which AQE may
    still turn into a broadcast once it has measured the real size at run
    time (``spark.sql.adaptive.autoBroadcastJoinThreshold``). Use this on
    master and rule tables, never on a fact table.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
