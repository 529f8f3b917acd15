"""The extract step shared by all loads: valid transfers, deduplicated and joined to token metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import Day, in_date_range, timestamp_literal
from tokenwharf.functions.hex_text import (
    deduplicate_rows,
    pack_hex_columns,
    unpack_hex_columns,
)
from tokenwharf.functions.rules import is_valid
from tokenwharf.operators.merge import deduplicate_partitioned
from tokenwharf.operators.sizing import fits_broadcast
from tokenwharf.operators.skew import HotKeys, lookup
from tokenwharf.schemas import LOG_KEY, METADATA_COLUMNS, STAGING_SCHEMA

_CHAIN_ORDER = ["block_timestamp", *LOG_KEY]
_LIMIT_ORDER = _CHAIN_ORDER + [
    name for name in STAGING_SCHEMA.names if name not in _CHAIN_ORDER
]


def extract(
    transfers: DataFrame,
    tokens: DataFrame,
    first_day: Day | None = None,
    last_day: Day | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Extract a batch in the staging schema for a day, a date range or, without bounds, the full history.

    Each side is deduplicated before the join. This gives the same result as deduplicating afterwards,
    but shuffles nine columns instead of thirteen and keeps duplicates from fanning out in the join.
    """
    valid_df = filter_valid_transfers(transfers, first_day, last_day)
    if limit is not None:
        valid_df = _prefilter_for_limit(valid_df, tokens, limit)
    batch_df = _enrich_distinct(valid_df, token_versions(tokens))
    return batch_df if limit is None else take_earliest_rows(batch_df, limit)


def filter_valid_transfers(
    transfers: DataFrame, first_day: Day | None = None, last_day: Day | None = None
) -> DataFrame:
    """Return the transfers in the inclusive date range that pass the extract's validation rules."""
    return transfers.filter(in_date_range(first_day, last_day) & is_valid())


def token_metadata(tokens: DataFrame) -> DataFrame:
    """Select each listing's `token_address` and metadata, omitting the block columns that transfers also have."""
    return tokens.filter(F.isnotnull("address")).select(
        F.col("address").alias("token_address"), *METADATA_COLUMNS
    )


def token_versions(tokens: DataFrame) -> DataFrame:
    """Return every distinct metadata version of each `token_address`."""
    return token_metadata(tokens).distinct()


def listed_addresses(tokens: DataFrame) -> DataFrame:
    """Return the distinct `token_address` values that have a listing."""
    return token_metadata(tokens).select("token_address").distinct()


def enrich(
    transfers: DataFrame, versions_df: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Return one staging row per transfer and token metadata version, dropping transfers of unlisted tokens."""
    if fits_broadcast(versions_df):
        return to_staging_layout(transfers.join(versions_df, "token_address"))
    hot_keys = HotKeys.find(
        pack_hex_columns(transfers if skewed_like is None else skewed_like),
        ["token_address"],
    )
    return to_staging_layout(
        unpack_hex_columns(
            hot_keys.join(pack_hex_columns(transfers), pack_hex_columns(versions_df)),
            transfers.schema,
        )
    )


def to_staging_layout(enriched_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Rename `value` to `eth_value` and select the staging columns in order, followed by `extra_columns`."""
    return enriched_df.withColumnRenamed("value", "eth_value").select(
        *STAGING_SCHEMA.names, *extra_columns
    )


def take_earliest_rows(batch_df: DataFrame, limit: int) -> DataFrame:
    """Return the earliest `limit` rows. Sorting on all columns keeps trial runs deterministic."""
    return batch_df.orderBy(_LIMIT_ORDER).limit(limit)


def _enrich_distinct(valid_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Deduplicate and enrich transfers, sharing one shuffle between both steps if the join needs one.

    If a (`block_number`, `log_index`) key is hot, deduplication gets its own shuffle with map-side aggregation.
    """
    if (
        fits_broadcast(versions_df)
        or HotKeys.find(valid_df, ["block_number", "log_index"]).slices
    ):
        return enrich(deduplicate_rows(valid_df), versions_df, skewed_like=valid_df)
    packed_df = pack_hex_columns(valid_df)
    hot_keys = HotKeys.find(packed_df, ["token_address"])
    deduplicated_df = deduplicate_partitioned(
        hot_keys.scatter(packed_df, spread_copies=False), hot_keys.join_keys
    )
    return to_staging_layout(
        unpack_hex_columns(
            deduplicated_df.join(
                hot_keys.replicate(pack_hex_columns(versions_df)), hot_keys.join_keys
            ),
            valid_df.schema,
        )
    )


def _prefilter_for_limit(
    valid_df: DataFrame, tokens: DataFrame, limit: int
) -> DataFrame:
    """Drop transfers that are too late for `take_earliest_rows` to select, so a trial run does not shuffle them.

    Every timestamp with a transfer of a listed token yields at least one row, so `limit` timestamps are enough.
    """
    token_timestamps_df = valid_df.select("token_address", "block_timestamp").distinct()
    listed_df = lookup(
        token_timestamps_df,
        listed_addresses(tokens),
        "token_address",
        "left_semi",
        skewed_like=valid_df,
    )
    earliest_df = (
        listed_df.select("block_timestamp")
        .distinct()
        .orderBy("block_timestamp")
        .limit(limit)
    )
    (cutoff,) = earliest_df.agg(F.max("block_timestamp")).first()
    return (
        valid_df
        if cutoff is None
        else valid_df.filter(F.col("block_timestamp") <= timestamp_literal(cutoff))
    )
