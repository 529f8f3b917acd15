"""Load modes for writing a batch to the target. Each commits once and reads only the partitions it needs.

Every mode takes the open transaction, a batch whose rows all passed validation, and the batch's partition dates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import Days
from tokenwharf.operators.merge import (
    TIMESTAMP_KEY,
    distinct_keys,
    filter_by_keys,
    unmatched_rows,
)
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.schemas import LOG_KEY
from tokenwharf.sources.target import Transaction, collect_partition_dates

LoadMode = Callable[[Transaction, DataFrame, Days], None]


def replace_timestamps(change: Transaction, batch: DataFrame, days: Days) -> None:
    """Delete existing rows whose exact timestamp occurs in the batch, and insert the batch's rows."""
    existing_days = days & change.target.days()
    if not existing_days:
        change.append(batch)
        return
    retained_df = unmatched_rows(
        change.target.read(existing_days),
        _materialize_keys(change, batch, TIMESTAMP_KEY),
    )
    change.replace_days(days, batch, retained_df)


def replace_dates(change: Transaction, batch: DataFrame, days: Days) -> None:
    """Overwrite whole date partitions, dropping any of their rows that are not in the batch."""
    change.replace_days(days, batch)


def upsert_log_keys(change: Transaction, batch: DataFrame, days: Days) -> None:
    """Upsert the batch by log key across all partitions, leaving other rows unchanged."""
    affected_days = days | _find_candidate_days(change, batch)
    retained_df = change.keep(
        unmatched_rows(
            change.target.read(affected_days), _materialize_keys(change, batch, LOG_KEY)
        )
    )
    non_empty_days = (
        days if affected_days == days else days | collect_partition_dates(retained_df)
    )
    change.replace_days(
        non_empty_days, batch, retained_df, emptied=affected_days - non_empty_days
    )


def append_new_log_keys(change: Transaction, batch: DataFrame, days: Days) -> None:
    """Insert rows whose log key is not yet in the target, without updating or deleting existing rows."""
    target_df = change.target.read(_find_candidate_days(change, batch))
    change.append(unmatched_rows(batch, distinct_keys(target_df, LOG_KEY)))


LOAD_MODES: dict[str, LoadMode] = {
    "timestamp": replace_timestamps,
    "date": replace_dates,
    "upsert": upsert_log_keys,
    "append": append_new_log_keys,
}


def _find_candidate_days(change: Transaction, batch: DataFrame) -> Days:
    """Return the dates of the target partitions that may contain any of the batch's log keys.

    This is the only step that scans the full history, so it joins on an 8-byte hash instead of the full key.
    """
    key_hash = F.xxhash64(*LOG_KEY).alias("entry")
    target_df = (
        change.target.read().dropna(subset=LOG_KEY).select(key_hash, "block_timestamp")
    )
    return collect_partition_dates(
        filter_by_keys(
            target_df, _materialize_keys(change, batch.select(key_hash), ["entry"])
        )
    )


def _materialize_keys(
    change: Transaction, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return materialize_for_stats(distinct_keys(batch, key_cols), change.keep)
