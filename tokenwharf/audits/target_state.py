"""Audits that compare the target table with a staged batch, the source tables or a replica."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import block_date
from tokenwharf.functions.hex_text import deduplicate_rows
from tokenwharf.functions.limits import ColumnLimits
from tokenwharf.functions.rows import digest
from tokenwharf.functions.totals import sum_where
from tokenwharf.operators.admission import validate_staged, hash_bytes, to_staged
from tokenwharf.operators.extract import (
    enrich,
    listed_addresses,
    token_versions,
    filter_valid_transfers,
)
from tokenwharf.operators.merge import (
    distinct_keys,
    count_copies,
    filter_by_keys,
    unmatched_rows,
)
from tokenwharf.operators.running import RunningAggregate, with_running_aggregates
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.operators.skew import lookup
from tokenwharf.schemas import LOG_KEY, TARGET_SCHEMA
from tokenwharf.sources.storage import materialize

# Hex digits taken from each row's digest: the most that always fit in a positive signed 64-bit integer.
_CHECKSUM_DIGITS = 15


def dry_run(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows per day that a replace-by-timestamp load would delete, keep and delete without replacing.

    Retained rows are only counted by timestamp, so the cost scales with the batch size.
    """
    deleted = filter_by_keys(
        stored.select(*LOG_KEY, "block_timestamp"),
        materialize_for_stats(distinct_keys(staged)),
    )
    lost = unmatched_rows(
        deleted, distinct_keys(staged.select(hash_bytes(), "log_index"), LOG_KEY)
    )
    inputs = {"offered": staged, "held": stored, "lost": lost}
    per_timestamp = count_copies(
        **{name: df.select("block_timestamp") for name, df in inputs.items()}
    )
    in_batch = F.col("offered") > 0
    return per_timestamp.groupBy(block_date()).agg(
        F.sum("offered").alias("batch_rows"),
        F.count_if(in_batch).alias("batch_timestamps"),
        sum_where(in_batch, "held").alias("deleted_rows"),
        sum_where(~in_batch, "held").alias("kept_rows"),
        F.sum("lost").alias("lost_rows"),
    )


def change_feed(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the net row changes of a replace-by-timestamp load, or no rows if the batch would be rejected."""
    validated = validate_staged(staged, ColumnLimits.of(stored.schema))
    batch = validated.drop("fault")
    counts = count_copies(
        inserted=batch,
        deleted=filter_by_keys(stored, materialize_for_stats(distinct_keys(batch))),
    )
    net_change = counts.inserted - counts.deleted
    changes = counts.filter(net_change != 0).select(
        *batch.columns, net_change.alias("copies_change")
    )
    is_batch_valid = validated.filter(validated.fault.isNotNull()).isEmpty()
    return changes.filter(F.lit(is_batch_valid))


def reconcile(transfers: DataFrame, tokens: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the target's matched, missing, unexpected and duplicate rows per day against a fresh extract."""
    # The comparison groups by all columns, which deduplicates the source without an extra shuffle.
    counts = count_copies(
        fresh=enrich(filter_valid_transfers(transfers), token_versions(tokens)),
        stored=to_staged(stored),
    )
    is_expected = counts.fresh > 0
    is_stored = counts.stored > 0
    return counts.groupBy(block_date()).agg(
        F.count_if(is_expected).alias("expected_rows"),
        F.sum("stored").alias("target_rows"),
        F.count_if(is_expected & is_stored).alias("matched_rows"),
        F.count_if(~is_stored).alias("missing_rows"),
        F.count_if(~is_expected).alias("unexpected_rows"),
        (F.sum("stored") - F.count_if(is_stored)).alias("repeated_rows"),
    )


def day_checksums(stored: DataFrame) -> DataFrame:
    """Compute daily row counts and checksums for comparing replicas of the target.

    The checksum sums a prefix of each row's digest, so it reflects duplicates but not row order or storage layout.
    """
    return stored.groupBy(block_date()).agg(
        F.count("*").alias("stored_rows"),
        F.sum(row_checksum()).cast("string").alias("checksum"),
    )


def row_checksum() -> Column:
    """Return a target row's contribution to its daily checksum."""
    return F.conv(F.substring(digest(TARGET_SCHEMA), 1, _CHECKSUM_DIGITS), 16, 10).cast(
        "decimal(28, 0)"
    )


def coverage_gaps(
    transfers: DataFrame, tokens: DataFrame, stored: DataFrame
) -> DataFrame:
    """Find block ranges to backfill: those with loadable transfers but no rows in the target.

    Missing blocks are grouped into ranges by the nearest preceding loaded block.
    """
    valid = filter_valid_transfers(transfers)
    # Avoid a semi join: Spark would push it below the deduplication and might run both for a whole token in one task.
    eligible = lookup(
        deduplicate_rows(valid),
        listed_addresses(tokens),
        "token_address",
        skewed_like=valid,
    )
    per_block = eligible.groupBy("block_number").agg(
        F.count("*").alias("transfers"),
        F.min(block_date()).alias("start_date"),
        F.max(block_date()).alias("end_date"),
    )
    loaded_blocks = distinct_keys(stored, ["block_number"]).withColumn(
        "covered", F.col("block_number")
    )
    blocks = materialize(per_block.join(loaded_blocks, "block_number", "left"))
    return (
        with_running_aggregates(
            blocks,
            [],
            "block_number",
            covered_below=RunningAggregate("max", F.col("covered"), "before"),
        )
        .filter(F.isnull("covered"))
        .groupBy("covered_below")
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.count("*").alias("blocks"),
            F.sum("transfers").alias("transfers"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
        )
        .drop("covered_below")
    )
