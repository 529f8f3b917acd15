"""Maintenance jobs for the target table. Each is one transaction, so an interruption leaves no partial update."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import Days, block_date
from tokenwharf.functions.limits import ColumnLimits
from tokenwharf.functions.rows import seeded_hash
from tokenwharf.operators.admission import hash_bytes
from tokenwharf.operators.listings import latest_listings
from tokenwharf.operators.merge import (
    distinct_keys,
    frequent_keys,
    filter_by_keys,
    unambiguous_values,
    unmatched_rows,
)
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.operators.skew import lookup
from tokenwharf.plans.site import Site
from tokenwharf.schemas import CHAIN_ENTRY_KEY, METADATA_COLUMNS
from tokenwharf.sources.target import Transaction, collect_partition_dates

# The literal that an extract writes for every amount if it quotes the column name as a string.
PLACEHOLDER = "value"

_BLOCK_KEY = ["block_number", "block_hash"]
# Compact a partition when its files average fewer rows than this.
_ROWS_PER_FILE = 50_000


def compact(site: Site, days: Days | None = None) -> None:
    """Deduplicate rows and compact small files, skipping partitions that need neither."""
    with site.target.change() as change:
        target_df = site.target.read(days)
        if days_to_compact := _days_with_duplicates(target_df) | _days_with_small_files(
            target_df
        ):
            change.replace_days(
                days_to_compact, site.target.read(days_to_compact).distinct()
            )


def refresh_metadata(site: Site, days: Days | None = None) -> DataFrame:
    """Update rows with their token's latest metadata, then deduplicate them.

    Only affected partitions are rewritten. Tokens whose latest metadata exceeds the target's length limits keep
    their current metadata and are returned as the report `oversize_metadata`.
    """
    with site.target.change() as change:
        listings_df = change.keep(latest_listings(site.tables.tokens()))
        is_too_long = site.target.limits.too_long(METADATA_COLUMNS)
        skipped_df = site.reports.write(
            "oversize_metadata", listings_df.filter(is_too_long)
        )
        latest_df = listings_df.filter(~is_too_long).select(
            F.col("address").alias("token_address"),
            F.struct(*METADATA_COLUMNS).alias("latest"),
        )
        stale_days = _days_with_stale_metadata(site.target.read(days), latest_df)
        other_days = (site.target.days() if days is None else days) - stale_days
        if affected_days := stale_days | _days_with_duplicates(
            site.target.read(other_days)
        ):
            metadata = F.coalesce("latest", F.struct(*METADATA_COLUMNS))
            joined_df = lookup(
                site.target.read(affected_days), latest_df, "token_address", "left"
            )
            refreshed_df = joined_df.withColumns(
                {name: metadata[name] for name in METADATA_COLUMNS}
            )
            change.replace_days(affected_days, refreshed_df.drop("latest").distinct())
    return skipped_df


def repair_placeholders(site: Site) -> DataFrame:
    """Replace the placeholder `value` with the source amount, where that amount is unambiguous and within limits.

    Only partitions with repaired rows are rewritten. Rows that cannot be repaired are returned as the report
    `unrepaired_rows`.
    """
    is_placeholder = F.col("value") == PLACEHOLDER
    with site.target.change() as change:
        placeholder_df = change.keep(site.target.read().filter(is_placeholder))
        entry_keys_df = distinct_keys(placeholder_df, CHAIN_ENTRY_KEY)
        repairs_df = change.keep(
            _unambiguous_amounts(
                site.tables.transfers(), entry_keys_df, site.target.limits
            )
        )
        unrepaired_df = site.reports.write(
            "unrepaired_rows",
            unmatched_rows(placeholder_df, repairs_df.select(CHAIN_ENTRY_KEY)),
        )
        if days := collect_partition_dates(
            filter_by_keys(placeholder_df, repairs_df.select(CHAIN_ENTRY_KEY))
        ):
            value = F.coalesce(F.when(is_placeholder, F.col("amount")), "value")
            repaired_df = lookup(
                site.target.read(days), repairs_df, CHAIN_ENTRY_KEY, "left"
            ).withColumn("value", value)
            change.replace_days(days, repaired_df)
    return unrepaired_df


def roll_back_orphans(site: Site) -> DataFrame:
    """Delete blocks orphaned by a chain reorg: the source has their block number, but not with their hash.

    Returns the report `orphaned_blocks`: the row and transaction counts of each block, and how many of its
    transactions were re-mined.
    """
    source_df = site.tables.transfers()
    with site.target.change() as change:
        target_df = site.target.read().select(
            *_BLOCK_KEY, "transaction_hash", "block_timestamp"
        )
        orphans_df = change.keep(
            _find_orphaned_blocks(
                distinct_keys(target_df, _BLOCK_KEY),
                distinct_keys(source_df, _BLOCK_KEY),
            )
        )
        removed_df = change.keep(filter_by_keys(target_df, orphans_df))
        report_df = site.reports.write(
            "orphaned_blocks", _summarize_removed_rows(change, removed_df, source_df)
        )
        if days := collect_partition_dates(removed_df):
            retained_df = change.keep(
                unmatched_rows(site.target.read(days), orphans_df)
            )
            non_empty_days = collect_partition_dates(retained_df)
            change.replace_days(
                non_empty_days, retained_df, emptied=days - non_empty_days
            )
    return report_df


def _days_with_duplicates(target_df: DataFrame) -> Days:
    """Find dates with duplicate rows, by hash to keep the shuffle small. A collision only causes an extra rewrite."""
    hashed_df = target_df.select(
        "block_timestamp", seeded_hash(target_df.schema, seed=0).alias("row")
    )
    return collect_partition_dates(frequent_keys(hashed_df, hashed_df.columns))


def _days_with_small_files(target_df: DataFrame) -> Days:
    rows_per_file_df = (
        target_df.select(block_date(), F.input_file_name().alias("file"))
        .groupBy("block_date", "file")
        .count()
    )
    has_small_files = (F.count("*") > 1) & (F.avg("count") < _ROWS_PER_FILE)
    return {
        day
        for day, needs_compaction in rows_per_file_df.groupBy("block_date")
        .agg(has_small_files)
        .collect()
        if needs_compaction
    }


def _days_with_stale_metadata(target_df: DataFrame, latest_df: DataFrame) -> Days:
    stored_metadata = F.struct(*METADATA_COLUMNS).alias("copied")
    versions_df = target_df.select(
        block_date(), "token_address", stored_metadata
    ).distinct()
    stale_df = lookup(
        versions_df, latest_df, "token_address", skewed_like=target_df
    ).filter(F.col("copied") != F.col("latest"))
    return {
        row.block_date for row in stale_df.select("block_date").distinct().collect()
    }


def _unambiguous_amounts(
    transfers_df: DataFrame, entry_keys_df: DataFrame, limits: ColumnLimits
) -> DataFrame:
    """Return the `amount` of each log entry that has exactly one source value, provided that value is valid."""
    source_df = transfers_df.select(hash_bytes(), "log_index", "block_hash", "value")
    values_df = unambiguous_values(
        filter_by_keys(source_df, entry_keys_df), CHAIN_ENTRY_KEY, "value"
    )
    is_valid = (F.col("value") != PLACEHOLDER) & ~limits.too_long(["value"])
    return values_df.filter(is_valid).withColumnRenamed("value", "amount")


def _find_orphaned_blocks(
    target_blocks_df: DataFrame, source_blocks_df: DataFrame
) -> DataFrame:
    """Return the orphaned blocks. Both inputs have one row per block, so the joins need no skew handling."""
    return target_blocks_df.join(source_blocks_df, _BLOCK_KEY, "left_anti").join(
        source_blocks_df, "block_number", "left_semi"
    )


def _summarize_removed_rows(
    change: Transaction, removed_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    mined_df = source_df.select(hash_bytes(), F.lit(True).alias("remined"))
    remined_df = filter_by_keys(
        mined_df,
        materialize_for_stats(
            distinct_keys(removed_df, ["transaction_hash"]), change.keep
        ),
    ).distinct()
    rows_per_transaction_df = removed_df.groupBy(
        *_BLOCK_KEY, "transaction_hash"
    ).count()
    return (
        rows_per_transaction_df.join(remined_df, "transaction_hash", "left")
        .groupBy(_BLOCK_KEY)
        .agg(
            F.sum("count").alias("removed_rows"),
            F.count("transaction_hash").alias("transactions"),
            F.count("remined").alias("remined_transactions"),
        )
    )
