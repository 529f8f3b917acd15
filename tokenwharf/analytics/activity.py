"""Activity metrics for tokens and addresses.

Distinct counts are exact. Spark adds the counted value to the grouping key, so a hot token or address is
distributed across tasks instead of causing skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenwharf.functions.addresses import is_account
from tokenwharf.functions.amounts import (
    format_amount,
    is_amount,
    sum_amounts,
    to_amount,
)
from tokenwharf.functions.days import block_date
from tokenwharf.operators.ranking import top_per_group
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.schemas import LOG_KEY


def token_days(transfers: DataFrame) -> DataFrame:
    """Compute distinct transfer, transaction, sender and receiver counts and exact volume per token and day."""
    value = F.col("value")
    return (
        transfers.dropna(subset=["token_address", "block_timestamp"])
        .distinct()
        .withColumn("digits", F.when(is_amount(value), value))
        .withColumn("amount", to_amount(F.col("digits")))
        .groupBy("token_address", block_date())
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("transaction_hash").alias("transactions"),
            F.count_distinct("from_address").alias("senders"),
            F.count_distinct("to_address").alias("receivers"),
            sum_amounts(F.col("amount")).alias("volume"),
            F.count_if(F.isnull("digits")).alias("unreadable_values"),
        )
        .withColumn("volume", format_amount(F.col("volume")))
    )


def top_tokens(stored: DataFrame, count: int = 10) -> DataFrame:
    """Return the target's top `count` tokens per day by distinct log entries, with their share of the daily total."""
    log_entries = (
        stored.dropna(subset=["token_address", "block_timestamp", *LOG_KEY])
        .groupBy(block_date(), "token_address", *LOG_KEY)
        .agg(F.min("symbol").alias("symbol"))
    )
    token_counts = materialize_for_stats(
        log_entries.groupBy("block_date", "token_address").agg(
            F.min("symbol").alias("symbol"), F.count("*").alias("transfers")
        )
    )
    daily_totals = token_counts.groupBy("block_date").agg(
        F.sum("transfers").alias("day_transfers")
    )
    ranked = top_per_group(
        token_counts, "block_date", [F.desc("transfers"), "token_address"], count
    )
    share = (F.col("transfers") / F.col("day_transfers")).alias("day_share")
    return ranked.join(daily_totals, "block_date").select(
        "block_date", "place", "token_address", "symbol", "transfers", share
    )


def address_profiles(transfers: DataFrame) -> DataFrame:
    """Summarize distinct transfers in and out, tokens, counterparties, active days and time range per address."""
    sides = [
        F.struct(
            F.col(address_col).alias("address"),
            F.col(other_col).alias("other"),
            F.lit(is_sender).alias("is_sender"),
        )
        for address_col, other_col, is_sender in (
            ("from_address", "to_address", True),
            ("to_address", "from_address", False),
        )
    ]
    counterparty = F.when(F.col("other") != F.col("address"), F.col("other"))
    return (
        transfers.distinct()
        .select(F.inline(F.array(sides)), "token_address", "block_timestamp")
        .dropna(subset=["address"])
        .groupBy("address")
        .agg(
            F.count_if("is_sender").alias("sent"),
            F.count_if(~F.col("is_sender")).alias("received"),
            F.count_distinct("token_address").alias("token_count"),
            F.count_distinct(counterparty).alias("counterparties"),
            F.count_distinct(block_date()).alias("active_days"),
            F.min("block_timestamp").alias("first_seen"),
            F.max("block_timestamp").alias("last_seen"),
        )
    )


def weekly_cohorts(transfers: DataFrame) -> DataFrame:
    """Compute weekly cohort retention: the number and share of accounts active `weeks_later` after their first week.

    Weeks start on Monday. Accounts are first deduplicated to one row per active week, so the size of each window
    partition is bounded by the number of weeks.
    """
    active_weeks = (
        transfers.dropna(subset=["block_timestamp"])
        .withColumn("address", F.explode(F.array("from_address", "to_address")))
        .filter(is_account("address"))
        .select("address", F.trunc(block_date(), "week").alias("week"))
        .distinct()
    )
    cohort_size = F.max("addresses").over(Window.partitionBy("first_week"))
    return (
        active_weeks.withColumn(
            "first_week", F.min("week").over(Window.partitionBy("address"))
        )
        .groupBy(
            "first_week",
            (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("addresses"))
        .withColumn("retained_share", F.col("addresses") / cohort_size)
    )
