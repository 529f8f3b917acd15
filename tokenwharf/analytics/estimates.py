"""Approximate aggregations using mergeable sketches, whose size is independent of a group's row count."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenwharf.analytics.balances import with_amounts
from tokenwharf.functions.addresses import is_account
from tokenwharf.functions.days import block_date

ADDRESS_COLUMNS = ("token_address", "from_address", "to_address")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error below 1%; small sets are counted almost exactly.
_REGISTER_BITS = 14
_WEEK_DAYS = 7
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def active_addresses(transfers: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active addresses per token and day."""
    # Hash addresses first because the sketch ignores empty strings.
    account_hash = F.when(is_account("address"), F.xxhash64("address"))
    daily_sketches = (
        transfers.dropna(subset=["token_address", "block_timestamp"])
        .withColumn("address", F.explode(F.array("from_address", "to_address")))
        .groupBy("token_address", block_date())
        .agg(F.hll_sketch_agg(account_hash, _REGISTER_BITS).alias("sketch"))
    )
    week_window = (
        Window.partitionBy("token_address")
        .orderBy(F.unix_date("block_date"))
        .rangeBetween(1 - _WEEK_DAYS, 0)
    )
    return daily_sketches.select(
        "token_address",
        "block_date",
        F.hll_sketch_estimate("sketch").alias("daily_addresses"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "weekly_addresses"
        ),
    )


def value_quantiles(transfers: DataFrame) -> DataFrame:
    """Return each token's exact distinct transfer count and approximate p50, p90 and p99 amounts."""
    quantiles = F.percentile_approx(
        F.col("value").cast("double"), list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    columns = [quantiles[index].alias(name) for index, name in enumerate(QUANTILES)]
    return (
        with_amounts(transfers)
        .distinct()
        .groupBy("token_address")
        .agg(F.count("*").alias("transfers"), *columns)
    )


def heavy_addresses(
    transfers: DataFrame, share: float = 0.002, columns: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Return row counts for heavy hitters: addresses that make up at least `share` of a column's non-null values.

    The first pass finds candidates for each column with a frequent-items sketch. The second counts each candidate
    and aggregates all other addresses into one group, so long-tail addresses are never shuffled.
    """
    entries = transfers.unpivot([], list(columns), "column_name", "entry").dropna()
    frequent_items = transfers.freqItems(list(columns), support=share / 2).toDF(
        *columns
    )
    unpivoted = frequent_items.unpivot([], list(columns), "column_name", "entries")
    candidates = unpivoted.select(
        "column_name",
        F.explode("entries").alias("entry"),
        F.lit(True).alias("is_candidate"),
    )
    # Each sketch has at most 2 / share candidates, which bounds both the broadcast and the window partition size.
    flagged = entries.join(F.broadcast(candidates), ["column_name", "entry"], "left")
    counts = flagged.groupBy(
        "column_name", F.when(F.col("is_candidate"), F.col("entry")).alias("address")
    ).count()
    return (
        counts.withColumn(
            "total", F.sum("count").over(Window.partitionBy("column_name"))
        )
        .filter(
            F.isnotnull("address")
            & (F.col("count") >= F.col("total") * Decimal(str(share)))
        )
        .select("column_name", "address", F.col("count").alias("estimated_rows"))
    )
