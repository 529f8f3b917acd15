"""Audits of rows that the extract silently drops or duplicates through join fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.addresses import normalize_address
from tokenwharf.functions.days import block_date
from tokenwharf.functions.rules import (
    first_failed_rule,
    is_complete,
    has_hex_prefix,
    is_valid,
)
from tokenwharf.functions.totals import sum_where
from tokenwharf.operators.extract import (
    listed_addresses,
    token_metadata,
    filter_valid_transfers,
)
from tokenwharf.operators.merge import filter_by_keys, unmatched_rows
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.operators.skew import lookup
from tokenwharf.schemas import METADATA_COLUMNS

ACCEPTED = "accepted"


def with_outcome(df: DataFrame, tokens: DataFrame) -> DataFrame:
    """Replace `broken_rule` with `outcome`: the failed rule, else `unknown_token` if unlisted, else `accepted`."""
    listed = listed_addresses(tokens).withColumn("if_listed", F.lit(ACCEPTED))
    outcome = F.coalesce("broken_rule", "if_listed", F.lit("unknown_token")).alias(
        "outcome"
    )
    return lookup(df, listed, "token_address", "left").select(
        *df.drop("broken_rule").columns, outcome
    )


def rejected_transfers(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the source rows that the extract drops, including duplicates, with a rejection `reason`."""
    classified = with_outcome(
        transfers.withColumn("broken_rule", first_failed_rule()), tokens
    )
    return classified.filter(classified.outcome != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )


def extract_funnel(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count the rows remaining after each stage of the extract, per day.

    Join cardinality is computed without running the row-level join: transfers are counted per day and token,
    then multiplied by the token's listing and version counts.
    """
    distinct = transfers.groupBy(transfers.columns).agg(F.count("*").alias("copies"))
    stage_counts = distinct.groupBy("token_address", block_date()).agg(
        F.sum("copies").alias("source"),
        sum_where(is_complete(), "copies").alias("complete"),
        sum_where(is_complete() & has_hex_prefix(), "copies").alias("prefixed"),
        sum_where(is_valid(), "copies").alias("valid"),
        F.count_if(is_valid()).alias("distinct_valid"),
    )
    return (
        stage_counts.join(_summarize_listings(tokens), "token_address", "left")
        .fillna(0, ["listings", "versions"])
        .groupBy("block_date")
        .agg(
            F.sum("source").alias("source_rows"),
            F.sum("complete").alias("complete_rows"),
            F.sum("prefixed").alias("prefixed_rows"),
            F.sum("valid").alias("positive_rows"),
            sum_where(F.col("listings") > 0, "valid").alias("listed_rows"),
            F.sum(F.col("valid") * F.col("listings")).alias("paired_rows"),
            F.sum(F.col("distinct_valid") * F.col("versions")).alias("extract_rows"),
        )
    )


def unknown_tokens(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Find transferred tokens missing from `tokens`, suggesting a listed address that matches after normalization."""
    listed = listed_addresses(tokens)
    unlisted = unmatched_rows(
        transfers.dropna(subset=["token_address"]), listed
    ).distinct()
    unknown = unlisted.groupBy("token_address").agg(
        F.count("*").alias("transfers"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
    )
    normalized_key = normalize_address("token_address").alias("spelling")
    candidates = listed.groupBy(normalized_key).agg(
        F.min("token_address").alias("likely_address")
    )
    return (
        unknown.select("*", normalized_key)
        .join(candidates, "spelling", "left")
        .drop("spelling")
    )


def metadata_conflicts(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Find tokens with multiple metadata versions and count the extra rows each adds to the extract."""
    conflicts = materialize_for_stats(
        _summarize_listings(tokens).filter(F.col("versions") > 1)
    )
    affected = filter_by_keys(
        filter_valid_transfers(transfers), conflicts.select("token_address")
    ).distinct()
    transfer_counts = affected.groupBy("token_address").agg(
        F.count("*").alias("transfers")
    )
    return (
        conflicts.join(transfer_counts, "token_address", "left")
        .fillna(0, ["transfers"])
        .withColumn("surplus_rows", F.col("transfers") * (F.col("versions") - 1))
        .withColumnRenamed("token_address", "address")
    )


def _summarize_listings(tokens: DataFrame) -> DataFrame:
    """Return each token's listing count, metadata version count and the columns that differ between versions."""
    per_version = (
        token_metadata(tokens).groupBy("token_address", *METADATA_COLUMNS).count()
    )
    return per_version.groupBy("token_address").agg(
        F.sum("count").alias("listings"),
        F.count("*").alias("versions"),
        F.concat_ws(
            ",",
            *[F.when(_has_multiple_values(name), name) for name in METADATA_COLUMNS]
        ).alias("differing_columns"),
    )


def _has_multiple_values(name: str) -> Column:
    """Build an aggregate that checks whether a column has multiple distinct values, counting null as a value."""
    return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
