"""Deterministic range partitioning, balanced by size in bytes.

Spark's built-in range partitioning balances row counts and resamples on every run. These ranges depend only on row
content, so downstream results do not depend on the cluster or on how the input is partitioned.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tokenwharf.llm.files import repartition_summary
from tokenwharf.sources.storage import ScratchSpace

# Past this limit, ranges grow in size rather than number. This caps the sample at about a million positions.
MAX_RANGES = 2**16
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class RangePartitioner:
    """Maps positions to ranges. Range n runs from splitter n - 1 (exclusive) to splitter n (inclusive).

    A position is a sort key: a struct of integers, booleans and strings, ordered with nulls first.
    """

    position_type: StructType
    splitters: tuple[tuple, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, position: Column, size: Column, range_size: int
    ) -> RangePartitioner:
        """Build ranges whose row sizes sum to about `range_size`. Every splitter is the position of an input row."""
        with ScratchSpace(df.sparkSession, "ranges") as scratch:
            row_sizes = scratch.keep(
                repartition_summary(
                    df.select(position.alias("position"), size.alias("size"))
                )
            )
            single_range = cls(row_sizes.schema["position"].dataType)
            total_size = row_sizes.agg(F.sum("size")).first()[0] or 0
            if total_size <= range_size:
                return single_range
            return single_range.cut_at(
                sample_splitters(
                    row_sizes, F.lit(max(range_size, total_size / MAX_RANGES))
                )
            )

    def __len__(self) -> int:
        return len(self.splitters) + 1

    def cut_at(self, splitters: Iterable[tuple]) -> RangePartitioner:
        return RangePartitioner(
            self.position_type,
            tuple(sorted({*self.splitters, *splitters}, key=_nulls_first_key)),
        )

    def number(self, position: Column) -> Column:
        """Return the index of the range containing `position`, using binary search."""
        splitter_dicts = [
            dict(zip(self.position_type.names, splitter)) for splitter in self.splitters
        ]
        splitters = array_literal(splitter_dicts, self.position_type.simpleString())
        steps = array_literal(
            (2**power for power in reversed(range(len(self).bit_length()))), "int"
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda low, step: F.when(
                F.get(splitters, low + step - 1) < position, low + step
            ).otherwise(low),
        )


def sample_splitters(
    row_sizes: DataFrame, range_size: Column, seed: int = 0
) -> list[tuple]:
    """Return quantiles of a size-weighted sample of `position`, about `range_size` apart in cumulative `size`.

    Each row is sampled with probability proportional to its size, then weighted by its size over that probability.
    Rows with a null `range_size` are excluded.
    """
    relative_size = F.col("size") / range_size
    uniform_hash = F.shiftrightunsigned(F.xxhash64("position", F.lit(seed)), 11) / 2**53
    sampled_rows = row_sizes.filter(uniform_hash < relative_size * _SAMPLES_PER_RANGE)
    sample = sampled_rows.groupBy("position").agg(
        F.sum(F.greatest(relative_size, F.lit(1 / _SAMPLES_PER_RANGE)))
    )
    splitters, running_weight = [], 0.0
    for position, weight in sorted(
        sample.collect(), key=lambda row: _nulls_first_key(row.position)
    ):
        running_weight += weight
        if running_weight >= 1:
            splitters.append(tuple(position))
            running_weight %= 1
    return splitters


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def _nulls_first_key(position: tuple) -> list[tuple]:
    return [(value is not None, value) for value in position]
