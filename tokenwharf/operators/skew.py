"""Joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.operators.sizing import (
    broadcast_threshold,
    fits_broadcast,
    input_bytes,
    shuffle_partitions,
)
from tokenwharf.sources.storage import generate_unique_name

_SALT = generate_unique_name("_slice")
# Salt buckets are hashed to tasks, so each must be much smaller than a task's share for the load to balance.
_SALTS_PER_TASK = 16
# Sampling this much input per task yields on the order of a thousand rows for a hot key.
_SAMPLE_BYTES_PER_TASK = 2**19
_MIN_SAMPLE_FRACTION = 1e-4
# Keys outside the top 1,000 each hold under 0.1% of the rows; adaptive query execution splits those.
_MAX_HOT_KEYS = 1000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join potentially skewed `facts` to a `dimension` that has few rows per key.

    Both sides grow with the data, so no broadcast hint is used. If the dimension is within the session's
    broadcast threshold, Spark's default plan is safe. Otherwise hot keys are salted across tasks. `how` is
    inner, left, left_semi or left_anti. If `facts` is expensive to compute, pass a cheaper DataFrame with
    the same hot keys as `skewed_like`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(dimension, keys, how)
    return HotKeys.find(facts if skewed_like is None else skewed_like, keys).join(
        facts, dimension, how
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys that would overload a single shuffle task. `slices` maps each key's hash to its number of salt buckets.

    Salting only affects how rows are partitioned, never the join result.
    """

    keys: Sequence[str]
    slices: dict[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
    ) -> HotKeys:
        """Detect hot keys from a sample. A key is hot if it has more than half the rows of an average task.

        Salt buckets are allocated in proportion to each key's share of rows, which bounds the total per task.
        """
        num_tasks = num_tasks or shuffle_partitions(df)
        size_bytes = input_bytes(df)
        if size_bytes <= max(broadcast_threshold(df), 0):
            return cls(keys, {})
        fraction = min(
            1.0,
            max(num_tasks * _SAMPLE_BYTES_PER_TASK / size_bytes, _MIN_SAMPLE_FRACTION),
        )
        sample_df = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .select(_key_hash(keys).alias("key"))
        )
        top_key_counts = dict(
            sample_df.rollup("key")
            .count()
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS + 1)
        )
        total_rows = top_key_counts.pop(None, 0)
        task_load_by_key = {
            key: num_tasks * row_count / total_rows
            for key, row_count in top_key_counts.items()
        }
        salt_counts = {
            key: math.ceil(task_load * _SALTS_PER_TASK)
            for key, task_load in task_load_by_key.items()
            if task_load > 0.5
        }
        return cls(keys, salt_counts)

    @property
    def join_keys(self) -> list[str]:
        """The join columns, including the salt column if any key is hot."""
        return [*self.keys, _SALT] if self.slices else list(self.keys)

    def scatter(self, facts: DataFrame, spread_copies: bool = True) -> DataFrame:
        """Assign each row of a hot key to a salt bucket.

        The salt is a hash of the row's content and partition ID, so it is stable across task retries and also
        spreads duplicates. With `spread_copies=False`, only the content is hashed, so duplicates are co-located.
        """
        if not self.slices:
            return facts
        # Maps and variants are not hashable, so cast rows that contain them to strings.
        row = (
            F.struct("*").cast("string")
            if re.search("map<|variant", facts.schema.simpleString())
            else "*"
        )
        partition_id = F.spark_partition_id() if spread_copies else F.lit(0)
        salt = F.pmod(F.xxhash64(partition_id, row), self._slice_count()).cast("int")
        return facts.withColumn(_SALT, F.when(self.is_hot(), salt).otherwise(0))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each row of a hot key across all of that key's salt buckets."""
        if not self.slices:
            return dimension
        max_salt = F.when(self.is_hot(), self._slice_count() - 1).otherwise(0)
        return dimension.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return (
            self.scatter(facts)
            .join(self.replicate(dimension), self.join_keys, how)
            .drop(_SALT)
        )

    def is_hot(self) -> Column:
        return _key_hash(self.keys).isin(list(self.slices))

    def _slice_count(self) -> Column:
        return F.map_from_arrays(
            F.lit(list(self.slices)), F.lit(list(self.slices.values()))
        )[_key_hash(self.keys)]


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, because the two sides of a join may use different integer widths."""
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])
