"""Exact balances and token supply. Both reflect only the input transfers and can be negative without full history."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tokenwharf.functions.addresses import is_account, is_zero_address
from tokenwharf.functions.amounts import (
    format_amount,
    subtract_amounts,
    is_above_zero,
    is_amount,
    negate_amount,
    scale_amount,
    sum_amounts,
    to_amount,
)
from tokenwharf.functions.days import block_date
from tokenwharf.operators.ranking import top_per_group
from tokenwharf.schemas import LOG_KEY
from tokenwharf.sources.storage import materialize

HOLDING_KEY = ["token_address", "address"]


def scaled_amounts(stored: DataFrame) -> DataFrame:
    """Scale each target row's `value` by its `decimals` to an `amount` in token units, without precision loss."""
    amount = scale_amount(stored.value, stored.decimals).alias("amount")
    return stored.select("token_address", *LOG_KEY, "value", "decimals", amount)


def with_amounts(transfers: DataFrame) -> DataFrame:
    """Filter to transfers with a non-null token address and a parseable amount."""
    return transfers.filter(
        transfers.token_address.isNotNull() & is_amount(transfers.value)
    )


def to_postings(transfers: DataFrame) -> DataFrame:
    """Explode each transfer from `with_amounts` into signed postings: a receiver credit and a sender debit."""
    amount = F.col("moved")
    credit = F.struct(F.col("to_address").alias("address"), amount.alias("amount"))
    debit = F.struct(
        F.col("from_address").alias("address"), negate_amount(amount).alias("amount")
    )
    return (
        transfers.withColumn("moved", to_amount(transfers.value))
        .select("token_address", "block_timestamp", F.inline(F.array(credit, debit)))
        .filter(is_account("address"))
    )


def balance_history(transfers: DataFrame) -> DataFrame:
    """Return the net change and closing balance per token, address and day with transfers."""
    return _format_amount_columns(_daily_balances(transfers), "net_change", "balance")


def top_holders(transfers: DataFrame, count: int = 10) -> DataFrame:
    """Return each token's top `count` positive balances, with its holder count and their shares of the total held."""
    balance = F.col("balance")
    holders = materialize(
        to_postings(with_amounts(transfers).distinct())
        .groupBy(HOLDING_KEY)
        .agg(sum_amounts(F.col("amount")).alias("total"))
        .filter(is_above_zero(F.col("total")))
        .withColumn("balance", format_amount(F.col("total")))
    )
    # Balance strings have no leading zeros, so sorting by length first gives numeric order.
    sort_order = [F.length(balance).desc(), balance.desc(), "address"]
    ranked = top_per_group(holders.drop("total"), "token_address", sort_order, count)
    token_totals = (
        holders.groupBy("token_address")
        .agg(F.count("*").alias("holders"), sum_amounts(F.col("total")).alias("held"))
        .transform(_format_amount_columns, "held")
    )
    share = (balance.cast("double") / F.col("held").cast("double")).alias("held_share")
    joined = ranked.join(token_totals, "token_address")
    return joined.select(
        "token_address", "place", "address", "balance", "holders", share
    )


def holder_counts(transfers: DataFrame) -> DataFrame:
    """Count holders `gained` and `lost`, and end-of-day `holders`, per token and day with transfers."""
    is_holder = F.col("holds")
    was_holder = F.col("held")
    return (
        _daily_balances(transfers)
        .select(
            *HOLDING_KEY, "block_date", is_above_zero(F.col("balance")).alias("holds")
        )
        .withColumn(
            "held",
            F.lag(is_holder, default=False).over(
                Window.partitionBy(HOLDING_KEY).orderBy("block_date")
            ),
        )
        .groupBy("token_address", "block_date")
        .agg(
            F.count_if(is_holder & ~was_holder).alias("gained"),
            F.count_if(was_holder & ~is_holder).alias("lost"),
        )
        .withColumn(
            "holders",
            F.sum(F.col("gained") - F.col("lost")).over(
                _cumulative_daily_window("token_address")
            ),
        )
    )


def supply_history(transfers: DataFrame) -> DataFrame:
    """Return minted and burned totals and the cumulative supply change per token and day with a mint or burn."""
    is_mint = is_zero_address("from_address")
    is_burn = is_zero_address("to_address")
    return (
        with_amounts(transfers)
        .filter(F.isnotnull("block_timestamp") & (is_mint | is_burn))
        .distinct()
        .withColumn("amount", to_amount(F.col("value")))
        .groupBy("token_address", block_date())
        .agg(
            sum_amounts(F.when(is_mint, F.col("amount"))).alias("minted"),
            sum_amounts(F.when(is_burn, F.col("amount"))).alias("burned"),
        )
        .withColumn("net", subtract_amounts(F.col("minted"), F.col("burned")))
        .withColumn(
            "supply_change",
            sum_amounts(F.col("net"), _cumulative_daily_window("token_address")),
        )
        .drop("net")
        .transform(_format_amount_columns, "minted", "burned", "supply_change")
    )


def _daily_balances(transfers: DataFrame) -> DataFrame:
    return (
        to_postings(
            with_amounts(transfers).dropna(subset=["block_timestamp"]).distinct()
        )
        .groupBy(*HOLDING_KEY, block_date())
        .agg(sum_amounts(F.col("amount")).alias("net_change"))
        .withColumn(
            "balance",
            sum_amounts(F.col("net_change"), _cumulative_daily_window(*HOLDING_KEY)),
        )
    )


def _cumulative_daily_window(*keys: str) -> WindowSpec:
    """Build a running-total window. Inputs are daily aggregates, so each partition has at most one row per day."""
    return (
        Window.partitionBy(*keys)
        .orderBy("block_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _format_amount_columns(rows: DataFrame, *amounts: str) -> DataFrame:
    return rows.withColumns({name: format_amount(F.col(name)) for name in amounts})
