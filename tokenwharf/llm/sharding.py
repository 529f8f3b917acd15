"""Partition a table into equal-sized shards that cover contiguous key ranges."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenwharf.llm.files import repartition_summary
from tokenwharf.llm.ranges import (
    MAX_RANGES,
    RangePartitioner,
    array_literal,
    sample_splitters,
)
from tokenwharf.sources.storage import ScratchSpace, generate_unique_name

# Bytes stored per document in addition to its text: the id.
RECORD_OVERHEAD = 8

_RANGE_BYTES = 2**26
_RANGES_PER_SHARD = 16
_SUBDIVISIONS = 32
_MAX_TIEBREAKER = 2**63 - 1


@dataclass(frozen=True)
class Tolerance:
    """Allowed deviation of a shard boundary from its exact quantile, as a fraction of the shard size.

    Attributes:
        usual: the deviation allowed at any boundary.
        for_a_group: the deviation allowed to keep rows with the same key together. At least half the size of the
            largest record is always allowed, since that record alone can cause as much deviation.
    """

    usual: float = 0.001
    for_a_group: float = 0.025


class _RangeStats(NamedTuple):
    """Exact statistics for a non-empty range. `before` is the total size of all preceding rows."""

    number: int
    rows: int
    size: int
    largest_record: int
    first: tuple
    last: tuple
    before: int


def document_size(text: Column | str = "text") -> Column:
    """Return a document's size in bytes, including record overhead. Null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + RECORD_OVERHEAD


def shard_documents(documents: DataFrame, num_shards: int) -> DataFrame:
    """Shard by text hash, which mixes sources evenly and co-locates identical texts."""
    return assign_shards(
        documents,
        num_shards,
        key=F.xxhash64("text"),
        tie=F.col("doc_id"),
        size=document_size(),
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    tie: Column,
    size: Column,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it, ordered by `key` and `tie`.

    Quantiles of a size-weighted sample of the keys (integers or strings) split the table into many more ranges
    than shards, and exact statistics are computed for each. A range that is too large for a task, or that overflows
    its shard by more than `tolerance`, is subdivided using a denser sample. Rows with the same key stay together
    unless that key alone is oversized, in which case the integer tiebreaker `tie` splits them. Every shard boundary
    is therefore within the tolerance, or half a record, of its exact quantile, and tasks only sort small ranges.

    Null keys and tiebreakers sort first, and a size that is null or below 1 counts as 1. Rows with the same key and
    tiebreaker share a shard and get consecutive slots. Some shards are empty if there are too few records. Existing
    columns named `shard` or `slot` are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    position = F.struct(key.alias("key"), tie.cast("bigint").alias("tie"))
    with ScratchSpace(df.sparkSession, "sharding") as scratch:
        weight = F.greatest(size.cast("bigint"), F.lit(1))
        row_sizes = scratch.keep(
            repartition_summary(
                df.select(position.alias("position"), weight.alias("size"))
            )
        )
        ranges, range_stats = _refine_ranges(row_sizes, num_shards, tolerance)

    range_col = generate_unique_name("range")
    shard_map = array_literal(
        _assign_ranges_to_shards(range_stats, len(ranges), num_shards),
        "struct<shard: int, first_slot: bigint>",
    )
    target = F.get(shard_map, range_col)
    rank = F.row_number().over(Window.partitionBy(range_col).orderBy(position)) - 1
    with_range = df.withColumn(range_col, ranges.number(position))
    return with_range.withColumns(
        {"shard": target["shard"], "slot": target["first_slot"] + rank}
    ).drop(range_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order yields slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _refine_ranges(
    row_sizes: DataFrame, num_shards: int, tolerance: Tolerance
) -> tuple[RangePartitioner, list[_RangeStats]]:
    """Start with a single range and split every oversized range on each pass until none remain."""
    ranges = RangePartitioner(row_sizes.schema["position"].dataType)
    range_stats = _compute_range_stats(row_sizes, ranges)
    total_size = sum(stats.size for stats in range_stats)
    target_size = max(
        min(total_size / num_shards / _RANGES_PER_SHARD, _RANGE_BYTES),
        total_size / MAX_RANGES,
    )
    for seed in count():
        oversized = list(
            _find_oversized_ranges(
                range_stats, target_size, total_size / num_shards, tolerance
            )
        )
        if not oversized:
            return ranges, range_stats
        num_splits = max(2, min(_SUBDIVISIONS, MAX_RANGES // len(oversized)))
        split_size_by_range = {
            stats.number: min(target_size, stats.size / num_splits)
            for stats in oversized
        }
        split_sizes = array_literal(
            map(split_size_by_range.get, range(len(ranges))), "double"
        )
        splitters = sample_splitters(
            row_sizes, F.get(split_sizes, ranges.number(F.col("position"))), seed
        )
        ranges = ranges.cut_at(_align_splitters_to_keys(splitters, oversized))
        range_stats = _compute_range_stats(row_sizes, ranges)


def _compute_range_stats(
    row_sizes: DataFrame, ranges: RangePartitioner
) -> list[_RangeStats]:
    by_range = row_sizes.groupBy(ranges.number(F.col("position")).alias("number"))
    stats_df = by_range.agg(
        F.count("*"), F.sum("size"), F.max("size"), F.min("position"), F.max("position")
    )
    range_stats, cumulative_size = [], 0
    for row in sorted(stats_df.collect()):
        range_stats.append(_RangeStats(*row, cumulative_size))
        cumulative_size += range_stats[-1].size
    return range_stats


def _find_oversized_ranges(
    range_stats: list[_RangeStats],
    target_size: float,
    shard_size: float,
    tolerance: Tolerance,
) -> Iterator[_RangeStats]:
    """Yield the splittable ranges that are too large or overflow their shard by more than the tolerance.

    A range is assigned to the shard containing its midpoint, so overflow at either end skews shard sizes.
    """
    group_tolerance = max(
        [
            tolerance.for_a_group * shard_size,
            *(stats.largest_record / 2 for stats in range_stats),
        ]
    )
    ranges_per_key = Counter(stats.first[0] for stats in range_stats)
    for stats in range_stats:
        shard_start = (stats.before + stats.size / 2) // shard_size * shard_size
        overflow = max(
            shard_start - stats.before,
            stats.before + stats.size - shard_start - shard_size,
        )
        if stats.first[0] == stats.last[0] and ranges_per_key[stats.first[0]] == 1:
            within_limits = overflow <= group_tolerance and stats.size <= 3 * max(
                target_size, _RANGE_BYTES
            )
        else:
            within_limits = (
                overflow <= tolerance.usual * shard_size
                and stats.size <= 3 * target_size
            )
        if not within_limits and stats.first != stats.last:
            yield stats


def _align_splitters_to_keys(
    splitters: list[tuple], oversized: list[_RangeStats]
) -> Iterator[tuple]:
    """Move each splitter to the end of its key, unless that key makes up a whole oversized range.

    Also split off the first and last keys of each oversized range.
    """
    hot_keys = {
        stats.first[0] for stats in oversized if stats.first[0] == stats.last[0]
    }
    for key, tie in [*splitters, *(stats.first for stats in oversized)]:
        yield key, tie if key in hot_keys else _MAX_TIEBREAKER
    yield from (
        (stats.last[0], None) for stats in oversized if stats.last[0] not in hot_keys
    )


def _assign_ranges_to_shards(
    range_stats: list[_RangeStats], num_ranges: int, num_shards: int
) -> list[dict | None]:
    """Return each range's shard and first slot, indexed by range number. Empty ranges map to None."""
    total_size = sum(stats.size for stats in range_stats)
    shard_map = [None] * num_ranges
    rows_per_shard = [0] * num_shards
    for stats in range_stats:
        shard = (2 * stats.before + stats.size) * num_shards // (2 * total_size)
        shard_map[stats.number] = {"shard": shard, "first_slot": rows_per_shard[shard]}
        rows_per_shard[shard] += stats.rows
    return shard_map
