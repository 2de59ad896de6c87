"""Broadcast and repartitioning heuristics that use size statistics to avoid table scans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# With a few numeric columns, this many rows make a hash table of about 100 MB.
BROADCAST_ROWS = 1_000_000

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
# Below this size, shuffling is slower than processing the whole table in one task.
_MIN_SHUFFLE_BYTES = 100_000


def get_source_size_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source tables of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a stored table is worth parallelising but too small for one split per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        _MIN_SHUFFLE_BYTES < get_source_size_bytes(df) < cores * _MIN_SPLIT_BYTES // 2
    )


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table that would leave cores idle during expensive per-row processing.

    Larger tables are returned unchanged, so this never shuffles more than a few MB per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if is_underpartitioned(df) else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the greater of the shuffle partition count and the default parallelism."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a fan-out, with an explicit count to prevent AQE coalescing."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a stored table of a few numeric columns and add a broadcast hint if it is small.

    This avoids shuffling the other side of a join. Larger tables are returned unchanged.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
