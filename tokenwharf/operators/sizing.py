"""DataFrame size estimates from Spark's plan statistics, used to choose execution strategies and task counts."""

import math
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tokenwharf.sources.storage import materialize

_TASK_BYTES = 32 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's upper estimate of the DataFrame's size is within the session's broadcast threshold."""
    return _optimized_plan(df).stats().sizeInBytes() <= broadcast_threshold(df)


def materialize_for_stats(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize a join side that is likely far smaller than its input, unless it can already be broadcast.

    Spark sizes a filtered or aggregated DataFrame by its input, and would otherwise shuffle the other side needlessly.
    """
    return df if fits_broadcast(df) else materialize_fn(df)


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the tables that `df` reads. A table of unknown size is treated as very large."""
    leaves = _optimized_plan(df).collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def estimate_task_count(table_df: DataFrame) -> int:
    """Estimate the task count for a stored table: one per core, or more to stay within `_TASK_BYTES` per task."""
    cores = min(
        table_df.sparkSession.sparkContext.defaultParallelism,
        shuffle_partitions(table_df),
    )
    return max(cores, math.ceil(input_bytes(table_df) / _TASK_BYTES))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()
