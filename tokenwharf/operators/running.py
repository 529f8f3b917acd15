"""Running aggregates over arbitrarily long sequences, such as all blocks of the chain."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

FrameBounds = Literal["before", "through", "after"]

# Maps each kind to its aggregate function and the function that merges two partial results.
_AGGREGATE_FUNCTIONS = {
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
    "sum": (
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    ),
}
_CHUNK = "_chunk"


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over the rows before, up to and including, or after the current row."""

    kind: Literal["min", "max", "sum"]
    value: Column
    span: FrameBounds


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    chunk_bits: int = 14,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, ordered by the integer `position` within each non-null key.

    A plain window would sort all rows of a key in one task. Instead, one window covers each chunk of
    2^`chunk_bits` positions, and a second window, over one summary row per chunk, carries results across chunks.
    32-bit block heights produce at most 131,072 summary rows per key. Positions must be unique within a key.

    Over an empty window frame, `sum` is 0 and `min` and `max` are null. Taking the `max` of a struct whose first
    field is the position gives an as-of lookup.
    """
    chunk_keys = [*keys, _CHUNK]
    summary_exprs = []
    cross_chunk_exprs = []
    within_chunk_exprs = {}
    combined_exprs = {}
    for name, (kind, value, bounds) in aggregates.items():
        aggregate, combine = _AGGREGATE_FUNCTIONS[kind]
        cross_chunk_window = _window_spec(
            keys, _CHUNK, "after" if bounds == "after" else "before"
        )
        summary_exprs.append(aggregate(value).alias(name))
        cross_chunk_exprs.append(
            aggregate(name).over(cross_chunk_window).alias(f"_carried_{name}")
        )
        within_chunk_exprs[name] = aggregate(value).over(
            _window_spec(chunk_keys, position, bounds)
        )
        combined_exprs[name] = combine(name, f"_carried_{name}")

    chunked_df = df.withColumn(_CHUNK, F.shiftright(position, chunk_bits))
    cross_chunk_df = (
        chunked_df.groupBy(chunk_keys)
        .agg(*summary_exprs)
        .select(*chunk_keys, *cross_chunk_exprs)
    )
    joined_df = chunked_df.withColumns(within_chunk_exprs).join(
        cross_chunk_df, chunk_keys
    )
    return joined_df.withColumns(combined_exprs).select(*df.columns, *aggregates)


def _window_spec(
    partition_columns: Sequence[str], position: str, bounds: FrameBounds
) -> WindowSpec:
    # Implement "after" as "before" in reverse order: Spark evaluates unbounded-following frames in quadratic time.
    sort_order = F.desc(position) if bounds == "after" else F.asc(position)
    frame_end = Window.currentRow if bounds == "through" else -1
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
