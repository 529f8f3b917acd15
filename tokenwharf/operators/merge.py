"""Set operations for merging a batch into existing rows. Null keys never match, so their rows are retained."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenwharf.operators.skew import lookup

TIMESTAMP_KEY = ["block_timestamp"]


def distinct_keys(
    batch_df: DataFrame, key_columns: Sequence[str] = TIMESTAMP_KEY
) -> DataFrame:
    """Return the distinct non-null keys of a batch."""
    return batch_df.select(*key_columns).dropna().distinct()


def frequent_keys(
    rows: DataFrame, key_columns: Sequence[str], at_least: int = 2
) -> DataFrame:
    """Return the keys that occur in `at_least` rows or more."""
    return (
        rows.groupBy(*key_columns)
        .count()
        .filter(F.col("count") >= at_least)
        .drop("count")
    )


def deduplicate_partitioned(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows, leaving them partitioned and sorted by key so a join or window on it needs no extra shuffle.

    All rows of a key, including duplicates, go to one task, so the key must not be skewed.
    """
    duplicates_window = Window.partitionBy(
        *key_columns, *[name for name in rows.columns if name not in key_columns]
    ).orderBy(*key_columns)
    numbered_df = rows.repartition(*key_columns).withColumn(
        "_copy", F.row_number().over(duplicates_window)
    )
    return numbered_df.filter(F.col("_copy") == 1).drop("_copy")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to the distinct `keys`, returning the rows that a replace would delete."""
    return lookup(rows, keys, keys.columns, "left_semi").select(rows.columns)


def unmatched_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `rows` to the distinct `keys`, returning the rows that a replace would keep."""
    return lookup(rows, keys, keys.columns, "left_anti").select(rows.columns)


def unambiguous_values(
    rows: DataFrame, key_columns: Sequence[str], column: str
) -> DataFrame:
    """Return each key that has exactly one distinct non-null value in `column`, along with that value."""
    min_max_df = rows.groupBy(*key_columns).agg(
        F.min(column).alias("least"), F.max(column).alias("greatest")
    )
    return min_max_df.filter(min_max_df.least == min_max_df.greatest).select(
        *key_columns, min_max_df.least.alias(column)
    )


def count_copies(**sides: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in DataFrames with the same schema, with one count column per input.

    Grouping the union is null-safe, needs only one shuffle and aggregates duplicates map-side.
    """
    union_df = reduce(
        DataFrame.unionByName,
        [df.withColumn("side", F.lit(side)) for side, df in sides.items()],
    )
    return union_df.groupBy(union_df.columns[:-1]).agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in sides]
    )


def find_missing_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct `rows` that are not in `existing_df`, comparing all columns."""
    return (
        count_copies(offered=rows, stored=existing_df)
        .filter(F.col("stored") == 0)
        .drop("offered", "stored")
    )


def keep_latest_file_rows(rows: DataFrame, listing_df: DataFrame) -> DataFrame:
    """For each timestamp, keep only the rows from the latest file that contains it.

    Files are ordered by `written_at` and then `file_name` in `listing_df`. Rows with a null timestamp
    are kept from all files. This takes a single pass regardless of the number of files.
    """
    file_timestamps_df = lookup(
        distinct_keys(rows, ["file_name", "block_timestamp"]), listing_df, "file_name"
    )
    latest_file = F.max(F.struct("written_at", "file_name"))["file_name"]
    latest_files_df = file_timestamps_df.groupBy("block_timestamp").agg(
        latest_file.alias("winner")
    )
    should_keep = F.isnull("block_timestamp") | (F.col("winner") == F.col("file_name"))
    return (
        lookup(rows, latest_files_df, "block_timestamp", "left")
        .filter(should_keep)
        .select(rows.columns)
    )
