"""Sync jobs that automatically determine which rows to load into the target.

Their batches are not user-selected, so invalid rows are quarantined instead of failing the whole batch.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import timestamp_literal
from tokenwharf.functions.hex_text import pack_hex_columns
from tokenwharf.operators.admission import split_valid_invalid
from tokenwharf.operators.extract import extract
from tokenwharf.operators.merge import (
    distinct_keys,
    count_copies,
    filter_by_keys,
    unmatched_rows,
)
from tokenwharf.plans.modes import replace_timestamps
from tokenwharf.plans.site import Site
from tokenwharf.sources.storage import materialize
from tokenwharf.sources.target import Transaction, TargetTable, collect_partition_dates


def load_history(site: Site) -> None:
    """Load all dates, replacing existing rows by timestamp."""
    with site.target.change() as txn:
        batch = extract_conforming_rows(site, txn, site.tables.transfers())
        replace_timestamps(txn, batch, collect_partition_dates(batch))


def load_increment(site: Site) -> None:
    """Load rows from the target's high watermark onward, inclusive because the last block may be incomplete."""
    with site.target.change() as txn:
        watermark = get_latest_timestamp(site.target)
        if watermark is None:
            transfers = site.tables.transfers()
        else:
            is_new = F.col("block_timestamp") >= timestamp_literal(watermark)
            transfers = site.tables.transfers(first_day=watermark.date()).filter(is_new)
        batch = extract_conforming_rows(site, txn, transfers)
        replace_timestamps(txn, batch, collect_partition_dates(batch))


def load_missing_blocks(site: Site) -> None:
    """Append blocks that have no rows in the target, regardless of date. Existing data is not rewritten."""
    with site.target.change() as txn:
        loaded_blocks = txn.keep(distinct_keys(site.target.read(), ["block_number"]))
        txn.append(
            extract_conforming_rows(
                site, txn, unmatched_rows(site.tables.transfers(), loaded_blocks)
            )
        )


def reload_changed(site: Site) -> DataFrame:
    """Reload the timestamps where the target differs from a fresh extract, rewriting only their date partitions.

    This picks up late-arriving and corrected source rows. Returns the `reloaded_timestamps` report: each reloaded
    `block_timestamp` with its target row counts before and after.
    """
    with site.target.change() as txn:
        fresh = extract_conforming_rows(site, txn, site.tables.transfers())
        stale_timestamps = site.reports.write(
            "reloaded_timestamps",
            find_stale_timestamps(fresh, site.target.read(), txn.keep),
        )
        if partition_dates := collect_partition_dates(stale_timestamps):
            replace_timestamps(
                txn,
                filter_by_keys(fresh, stale_timestamps.select("block_timestamp")),
                partition_dates,
            )
    return stale_timestamps


def find_stale_timestamps(
    fresh: DataFrame,
    stored: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return the timestamps in `fresh` whose rows do not exactly match those in `stored`.

    A row count mismatch already marks a timestamp as stale, so full rows are compared only where the counts match.
    """
    counts = count_copies(
        rows_before=stored.select("block_timestamp"),
        rows_after=fresh.select("block_timestamp"),
    )
    counts = materialize_fn(counts.filter(F.col("rows_after") > 0))
    counts_match = F.col("rows_before") == F.col("rows_after")
    keys_to_compare = counts.filter(counts_match).select("block_timestamp")
    occurrences = count_copies(
        fresh=filter_by_keys(pack_hex_columns(fresh), keys_to_compare),
        stored=filter_by_keys(pack_hex_columns(stored), keys_to_compare),
    )
    changed_keys = distinct_keys(
        occurrences.filter(occurrences.stored != occurrences.fresh)
    )
    return counts.filter(~counts_match).union(
        counts.join(changed_keys, "block_timestamp", "left_semi")
    )


def get_latest_timestamp(target: TargetTable) -> datetime | None:
    """Return the target's maximum timestamp, scanning only its latest non-empty date partition."""
    for partition_date in sorted(target.days() - {None}, reverse=True):
        (max_timestamp,) = (
            target.read({partition_date}).agg(F.max("block_timestamp")).first()
        )
        if max_timestamp is not None:
            return max_timestamp
    return None


def extract_conforming_rows(
    site: Site, txn: Transaction, transfers: DataFrame
) -> DataFrame:
    """Run the extract once, quarantine rows that exceed the target's limits, and return the rest in its schema."""
    valid_rows, invalid_rows = split_valid_invalid(
        txn.keep(extract(transfers, site.tables.tokens())), site.target.limits
    )
    site.quarantine.add(invalid_rows)
    return valid_rows
