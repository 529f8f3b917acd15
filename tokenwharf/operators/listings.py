"""Token metadata history and as-of joins. A token can be listed many times, with the same or different metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.operators.extract import to_staging_layout, filter_valid_transfers
from tokenwharf.operators.merge import frequent_keys, filter_by_keys, unmatched_rows
from tokenwharf.operators.running import RunningAggregate, with_running_aggregates
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.operators.skew import lookup
from tokenwharf.schemas import METADATA_COLUMNS
from tokenwharf.sources.storage import materialize

_TOKEN_BLOCK_KEY = ["token_address", "block_number"]


def latest_listings(tokens: DataFrame) -> DataFrame:
    """Return the metadata and block number of the latest listing for each address.

    Can be applied incrementally: running it on a union of its results equals running it on all their listings.
    """
    latest_df = (
        tokens.dropna(subset=["address"])
        .groupBy("address")
        .agg(F.max(_listing_struct()).alias("listing"))
    )
    return latest_df.select("address", "listing.*").select(
        "address", *METADATA_COLUMNS, "block_number"
    )


def metadata_history(tokens: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per metadata version, valid from its first block until the next version."""
    per_block_df = materialize(
        tokens.dropna(subset=["address", "block_number"])
        .groupBy("address", "block_number")
        .agg(F.max(F.struct(*METADATA_COLUMNS)).alias("metadata"))
    )
    previous = RunningAggregate("max", F.struct("block_number", "metadata"), "before")
    with_previous_df = with_running_aggregates(
        per_block_df, ["address"], "block_number", previous=previous
    )
    changes_df = with_previous_df.filter(
        ~F.col("metadata").eqNullSafe(F.col("previous.metadata"))
    ).drop("previous")
    versions_df = with_running_aggregates(
        materialize(changes_df),
        ["address"],
        "block_number",
        version_no=RunningAggregate("sum", F.lit(1), "through"),
        valid_to_block=RunningAggregate("min", F.col("block_number"), "after"),
    )
    return versions_df.select(
        "address",
        F.col("version_no").cast("int"),
        "metadata.*",
        F.col("block_number").alias("valid_from_block"),
        "valid_to_block",
    )


def enrich_as_of(
    transfers: DataFrame, tokens: DataFrame, few_listings: int = 32
) -> DataFrame:
    """Enrich each distinct valid transfer with the token metadata as of its block, and add `listed_at_block`.

    Nearly all tokens have at most `few_listings` listings, which are collected into an array and searched per
    transfer. The other tokens use a timeline join to avoid comparing every transfer with every listing.
    """
    valid_df = filter_valid_transfers(transfers)
    listings_df = (
        tokens.dropna(subset=["address", "block_number"])
        .select(
            F.col("address").alias("token_address"),
            "block_number",
            _listing_struct().alias("listing"),
        )
        .distinct()
    )
    frequent_tokens_df = materialize_for_stats(
        frequent_keys(listings_df, ["token_address"], at_least=few_listings + 1)
    )
    if frequent_tokens_df.isEmpty():
        enriched_df = _as_of_join_by_array(valid_df, listings_df)
    else:
        array_joined_df = _as_of_join_by_array(
            unmatched_rows(valid_df, frequent_tokens_df),
            unmatched_rows(listings_df, frequent_tokens_df),
        )
        enriched_df = array_joined_df.unionByName(
            _as_of_join_by_timeline(
                filter_by_keys(valid_df, frequent_tokens_df),
                filter_by_keys(listings_df, frequent_tokens_df),
            )
        )
    effective_listing = F.col("in_force")
    metadata = {name: effective_listing[name] for name in METADATA_COLUMNS}
    return to_staging_layout(
        enriched_df.withColumns(metadata),
        effective_listing["block_number"].alias("listed_at_block"),
    )


def _listing_struct() -> Column:
    """Build a struct that orders listings by block number, then by metadata, with nulls first."""
    return F.struct("block_number", *METADATA_COLUMNS)


def _as_of_join_by_array(transfers: DataFrame, listings_df: DataFrame) -> DataFrame:
    listing_arrays_df = listings_df.groupBy("token_address").agg(
        F.collect_list("listing").alias("listings")
    )
    joined_df = lookup(
        transfers.distinct(),
        listing_arrays_df,
        "token_address",
        "left",
        skewed_like=transfers,
    )
    eligible_listings = F.filter(
        "listings", lambda listing: listing["block_number"] <= F.col("block_number")
    )
    return joined_df.withColumn("in_force", F.array_max(eligible_listings)).drop(
        "listings"
    )


def _as_of_join_by_timeline(transfers: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Forward-fill listings over each token's listing and transfer blocks, then join them to the transfers."""
    timeline_df = (
        listings_df.unionByName(
            transfers.select(*_TOKEN_BLOCK_KEY, F.lit(True).alias("moved")),
            allowMissingColumns=True,
        )
        .groupBy(_TOKEN_BLOCK_KEY)
        .agg(F.max("listing").alias("listing"), F.bool_or("moved").alias("moved"))
    )
    latest_listing = RunningAggregate("max", F.col("listing"), "through")
    filled_df = with_running_aggregates(
        timeline_df, ["token_address"], "block_number", in_force=latest_listing
    )
    effective_listings_df = filled_df.filter("moved").select(
        *_TOKEN_BLOCK_KEY, "in_force"
    )
    return lookup(
        transfers.distinct(),
        effective_listings_df,
        _TOKEN_BLOCK_KEY,
        "left",
        skewed_like=transfers,
    )
