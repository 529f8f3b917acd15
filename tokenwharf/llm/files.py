"""Control output partition counts to avoid the small files problem.

Spark writes one file per task, however little data it holds. Each file adds storage requests on both write and
read, and on a local file system it also spawns several processes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tokenwharf.operators.sizing import input_bytes, shuffle_partitions
from tokenwharf.sources.storage import ScratchSpace

_TARGET_FILE_BYTES = 2**27
# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 2**20
# Conservative upper bound on the size of a per-document summary relative to the document.
_SUMMARY_SIZE_RATIO = 1 / 16
# Spark reports an unknown size as Long.MaxValue, so estimates above this threshold are treated as unknown.
_UNKNOWN_BYTES = 2**60


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce to one partition per 128 MB of input, or more if cores would otherwise be idle. Does not shuffle."""
    size_bytes = input_bytes(df)
    return (
        df if size_bytes > _UNKNOWN_BYTES else df.coalesce(_file_count(df, size_bytes))
    )


def repartition_summary(df: DataFrame) -> DataFrame:
    """Repartition a per-document summary by estimated size. Uses a shuffle to keep the upstream text scan parallel."""
    size_bytes = input_bytes(df)
    num_partitions = (
        shuffle_partitions(df)
        if size_bytes > _UNKNOWN_BYTES
        else _file_count(df, size_bytes * _SUMMARY_SIZE_RATIO)
    )
    return df.repartition(num_partitions)


class Workspace(ScratchSpace):
    """A scratch directory that coalesces tables before writing them to avoid small files."""

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        return super().keep(coalesce_by_size(df), partition_by)


def _file_count(df: DataFrame, size_bytes: float) -> int:
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(size_bytes / _MIN_TASK_BYTES),
    )
    return max(1, parallelism, math.ceil(size_bytes / _TARGET_FILE_BYTES))
