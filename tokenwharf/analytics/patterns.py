"""Detect trading patterns that span multiple transfers."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenwharf.functions.days import block_micros
from tokenwharf.operators.merge import frequent_keys, filter_by_keys
from tokenwharf.operators.running import RunningAggregate, with_running_aggregates
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.operators.skew import lookup
from tokenwharf.sources.storage import materialize

_TRANSACTION_KEY = ["block_hash", "transaction_hash"]
_LEG_COLUMNS = ["log_index", "token_address", "from_address", "to_address"]

_SENDER_KEY = ["token_address", "from_address"]
# A route is a token, an amount and a pair of addresses, regardless of direction.
_ROUTE_KEY = ["token_address", "value", "lower_address", "upper_address"]
# 2^30 microseconds are about 18 minutes.
_TIME_CHUNK_BITS = 30


def swaps(transfers: DataFrame) -> DataFrame:
    """Find transactions where the sender of the first leg receives a different token in the last leg.

    Only the first and last legs matter, so there is no need to collect or deduplicate a transaction's transfers.
    """
    leg = F.struct(*_LEG_COLUMNS, "value")
    first_leg = F.col("first_leg")
    last_leg = F.col("last_leg")
    return (
        transfers.dropna(subset=_TRANSACTION_KEY + _LEG_COLUMNS)
        .groupBy(_TRANSACTION_KEY)
        .agg(F.min(leg).alias("first_leg"), F.max(leg).alias("last_leg"))
        .filter(
            (first_leg.from_address == last_leg.to_address)
            & (first_leg.token_address != last_leg.token_address)
        )
        .select(
            *_TRANSACTION_KEY,
            first_leg.from_address.alias("trader"),
            first_leg.token_address.alias("sold_token"),
            first_leg.value.alias("sold_value"),
            last_leg.token_address.alias("bought_token"),
            last_leg.value.alias("bought_value"),
        )
    )


def round_trips(
    transfers: DataFrame, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find distinct transfers whose amount was sent directly back no more than `within` later.

    `returned_at` is the time of the earliest return. Two bots can exchange the same amount indefinitely, which
    would blow up a self-join. Instead, one timeline per route gives the next transfer timestamp in each direction.
    """
    is_upward = F.col("upward")
    timestamp = F.col("block_timestamp")
    candidates = materialize(_filter_bidirectional_routes(transfers).distinct())
    route_events = candidates.groupBy(*_ROUTE_KEY, "moment").agg(
        F.max(F.when(is_upward, timestamp)).alias("up"),
        F.max(F.when(~is_upward, timestamp)).alias("down"),
    )
    timeline = with_running_aggregates(
        route_events,
        _ROUTE_KEY,
        "moment",
        _TIME_CHUNK_BITS,
        next_up=RunningAggregate("min", F.col("up"), "after"),
        next_down=RunningAggregate("min", F.col("down"), "after"),
    )
    returned_at = F.when(is_upward, F.col("next_down")).otherwise(F.col("next_up"))
    return (
        lookup(candidates, timeline, [*_ROUTE_KEY, "moment"])
        .filter(returned_at - timestamp <= within)
        .select(*transfers.columns, returned_at.alias("returned_at"))
    )


def airdrops(
    transfers: DataFrame, pause: timedelta = timedelta(hours=1), min_receivers: int = 20
) -> DataFrame:
    """Find bursts where one address sent a token to at least `min_receivers` receivers with no gap over `pause`.

    A time bucket of length `pause` cannot contain a gap between bursts, so sessionization runs on each sender's
    buckets. Their number is bounded by the time range, regardless of the sender's transfer count.
    """
    pause_micros = pause // timedelta.resolution
    valid_transfers = transfers.dropna(
        subset=[*_SENDER_KEY, "to_address", "block_timestamp"]
    )
    frequent_senders = materialize_for_stats(
        frequent_keys(valid_transfers, _SENDER_KEY, at_least=min_receivers)
    )
    bucketed_transfers = materialize(
        filter_by_keys(
            valid_transfers.select(*_SENDER_KEY, "to_address", "block_timestamp"),
            frequent_senders,
        )
        .groupBy(
            *_SENDER_KEY,
            "to_address",
            (block_micros() - F.pmod(block_micros(), pause_micros)).alias("slot"),
        )
        .agg(
            F.min("block_timestamp").alias("earliest"),
            F.max("block_timestamp").alias("latest"),
        )
    )
    return (
        lookup(
            bucketed_transfers,
            _find_burst_starts(bucketed_transfers, pause_micros),
            [*_SENDER_KEY, "slot"],
        )
        .groupBy(*_SENDER_KEY, "started_at")
        .agg(
            F.max("latest").alias("ended_at"),
            F.count_distinct("to_address").alias("receivers"),
        )
        .filter(F.col("receivers") >= min_receivers)
    )


def _find_burst_starts(bucketed_transfers: DataFrame, pause_micros: int) -> DataFrame:
    """Return the burst start time, `started_at`, for each token, sender and time bucket."""
    sender_window = Window.partitionBy(_SENDER_KEY).orderBy("slot")
    gap = F.col("earliest") - F.lag("latest").over(sender_window)
    return (
        bucketed_transfers.groupBy(*_SENDER_KEY, "slot")
        .agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
        .withColumn(
            "opening",
            F.when(gap <= timedelta(microseconds=pause_micros), None).otherwise(
                F.col("earliest")
            ),
        )
        .select(
            *_SENDER_KEY,
            "slot",
            F.max("opening").over(sender_window).alias("started_at"),
        )
    )


def _filter_bidirectional_routes(transfers: DataFrame) -> DataFrame:
    """Drop transfers on one-way routes (the vast majority), grouping by a route hash to keep the shuffle small."""
    sender = F.col("from_address")
    receiver = F.col("to_address")
    route_columns = {
        "lower_address": F.least(sender, receiver),
        "upper_address": F.greatest(sender, receiver),
        "upward": sender < receiver,
        "moment": block_micros(),
    }
    keyed_transfers = (
        transfers.dropna(subset=["token_address", "value", "block_timestamp"])
        .filter(sender != receiver)
        .withColumns(route_columns)
        .withColumn("route", F.xxhash64(*_ROUTE_KEY))
    )
    routes = keyed_transfers.groupBy("route").agg(
        (F.min("upward") != F.max("upward")).alias("two_way")
    )
    return filter_by_keys(
        keyed_transfers, materialize_for_stats(routes.filter("two_way").select("route"))
    ).drop("route")
