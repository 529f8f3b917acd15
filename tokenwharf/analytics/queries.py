"""Entry points for the analytics reports. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tokenwharf.analytics import activity, balances, estimates, patterns, similarity
from tokenwharf.sources.tables import InputTables


def scaled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target row's exact amount in token units."""
    return balances.scaled_amounts(InputTables(spark, data_dir).loaded())


def token_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfer, transaction, sender and receiver counts and exact volume per token and day."""
    return activity.token_days(InputTables(spark, data_dir).transfers())


def top_tokens_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most transferred tokens per day in the target table."""
    return activity.top_tokens(InputTables(spark, data_dir).loaded())


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfer, counterparty and token counts and the active period for each address."""
    return activity.address_profiles(InputTables(spark, data_dir).transfers())


def address_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new addresses."""
    return activity.weekly_cohorts(InputTables(spark, data_dir).transfers())


def daily_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact daily running balance for each address and token."""
    return balances.balance_history(InputTables(spark, data_dir).transfers())


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's top ten holders by net balance."""
    return balances.top_holders(InputTables(spark, data_dir).transfers())


def token_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gained, lost and total holders per token and day."""
    return balances.holder_counts(InputTables(spark, data_dir).transfers())


def mint_burn_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's supply changes from mints and burns."""
    return balances.supply_history(InputTables(spark, data_dir).transfers())


def transaction_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions where an address swapped one token for another."""
    return patterns.swaps(InputTables(spark, data_dir).transfers())


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers returned directly to the sender within 24 hours."""
    return patterns.round_trips(InputTables(spark, data_dir).transfers())


def airdrop_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of transfers from one sender to many receivers, which inflate a token's activity metrics."""
    return patterns.airdrops(InputTables(spark, data_dir).transfers())


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's active addresses per day and trailing week."""
    return estimates.active_addresses(InputTables(spark, data_dir).transfers())


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's p50, p90 and p99 transfer amounts."""
    return estimates.value_quantiles(InputTables(spark, data_dir).transfers())


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tokens, senders and receivers in the raw feed."""
    return estimates.heavy_addresses(InputTables(spark, data_dir).transfers())


def approx_similar_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find token pairs with similar receiver sets."""
    return similarity.similar_tokens(InputTables(spark, data_dir).transfers())
