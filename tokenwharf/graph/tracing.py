"""Trace minted tokens forward in time.

Transfers are range-partitioned into equal slices by token and time, and each task traverses all transfer chains in
its slice. Most tokens fit in one slice and finish in one pass. A hot token spans many slices, so arrivals found in
one are propagated to later ones until no new arrivals appear. To avoid one pass per slice on long chains, the relay
paths along which a hot token is only forwarded are first compressed into single links by pointer jumping.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.addresses import is_account, is_zero_address
from tokenwharf.functions.hex_text import pack_hex_columns, unpack_hex_columns
from tokenwharf.graph.chains import ARRIVAL_SCHEMA, follow_chains
from tokenwharf.operators.sizing import estimate_task_count
from tokenwharf.operators.skew import lookup
from tokenwharf.schemas import TEXT, build_schema
from tokenwharf.sources.storage import ScratchSpace, materialize

_MOVE_COLUMNS = [
    "token_address",
    "from_address",
    "to_address",
    "block_number",
    "log_index",
]
_HOLDING_KEY = ["token_address", "address"]
_SLICE_ORDER = ["token_address", "sent", "address", "sender"]
_SLICE_TOKEN_KEY = ["slice", "token_address"]


def trace_mints(transfers: DataFrame, slices: int | None = None) -> DataFrame:
    """Return the minimum `hops` and the `first_block` for each token and address reachable from a mint.

    A chain starts with a mint, and each subsequent transfer is sent by the previous recipient, strictly later.
    The number of `slices` defaults to an estimate from the input size, and does not affect the result.
    """
    with ScratchSpace(transfers.sparkSession, "tracing") as scratch:
        links = scratch.keep(_build_links(transfers))
        slices = slices or estimate_task_count(links)
        partitioned = _compress_relay_paths(links, slices, scratch).repartitionByRange(
            slices, *_SLICE_ORDER
        )
        sliced_links = scratch.supersede(
            links, partitioned.withColumn("slice", F.spark_partition_id())
        )
        cross_slice_tokens = scratch.keep(_find_cross_slice_tokens(sliced_links))
        senders = scratch.keep(
            _get_slice_senders(_filter_by_keys(sliced_links, cross_slice_tokens))
        )

        local_arrivals = scratch.keep(_swept(sliced_links, slices))
        frontiers = [
            scratch.keep(
                _get_earliest_arrivals(
                    _filter_by_keys(local_arrivals, cross_slice_tokens)
                )
            )
        ]
        while not (
            propagated := scratch.keep(
                _propagate_arrivals(frontiers[-1], senders, slices)
            )
        ).isEmpty():
            active_links = _filter_by_keys(
                sliced_links.filter(F.isnotnull("sender")),
                propagated.select(_SLICE_TOKEN_KEY).distinct(),
            )
            candidates = _get_earliest_arrivals(
                _swept(
                    active_links.unionByName(propagated, allowMissingColumns=True),
                    slices,
                )
            )
            frontiers.append(
                scratch.supersede(
                    propagated,
                    _drop_dominated_arrivals(candidates, _union_all(frontiers)),
                )
            )
        aggregates = F.min("hops").alias("hops"), F.min("received.block_number").alias(
            "first_block"
        )
        reachable = (
            _union_all([local_arrivals, *frontiers[1:]])
            .groupBy(_HOLDING_KEY)
            .agg(*aggregates)
        )
        return materialize(
            unpack_hex_columns(
                reachable, build_schema(token_address=TEXT, address=TEXT), _HOLDING_KEY
            )
        )


def _build_links(transfers: DataFrame) -> DataFrame:
    """Convert transfers to links from `sender` to `address`, with `sent` and `received` times and a `hops` count.

    A link with a null sender starts a chain: it is a mint or, in later passes, an arrival from another slice.
    Addresses are packed, since they are only compared.
    """
    event_position = F.struct("block_number", "log_index")
    is_link = is_account("to_address") & (F.col("from_address") != F.col("to_address"))
    sender = F.when(~is_zero_address("from_address"), F.col("from_address"))
    packed_transfers = pack_hex_columns(
        transfers.select(_MOVE_COLUMNS)
        .dropna()
        .filter(is_link)
        .withColumn("from_address", sender)
    ).distinct()
    return packed_transfers.select(
        "token_address",
        F.col("from_address").alias("sender"),
        event_position.alias("sent"),
        F.col("to_address").alias("address"),
        event_position.alias("received"),
        F.lit(1).alias("hops"),
    )


def _compress_relay_paths(
    links: DataFrame, slices: int, scratch: ScratchSpace
) -> DataFrame:
    """Link every relay of a hot token directly to the start of its path, without changing the trace result.

    A relay receives the token from only one sender. Each iteration joins a relay's earliest link to its sender's,
    which halves the path length, and drops links sent before the sender received the token. If every relay on a
    path received exactly once, the shortcut is flagged `only_way` and replaces the original link.
    """
    hot_tokens = (
        links.groupBy("token_address")
        .count()
        .filter(F.col("count") * slices > 2 * links.count())
    )
    if (hot_tokens := scratch.keep(hot_tokens.drop("count"))).isEmpty():
        return links
    source = F.struct("sender")
    by_receiver = _filter_by_keys(links, hot_tokens).groupBy(_HOLDING_KEY)
    receiver_stats = by_receiver.agg(
        F.min(F.struct("sent", "sender", "received", "hops")).alias("earliest"),
        (F.min(source) == F.max(source)).alias("is_relay"),
        (F.count("*") == 1).alias("only_way"),
    )
    relays = scratch.keep(
        receiver_stats.filter("is_relay").select(
            *_HOLDING_KEY, "earliest.*", "only_way"
        )
    )

    prev_link = F.col("before")
    extended_columns = {
        "sender": F.when(prev_link.isNull(), F.col("sender")).otherwise(
            prev_link.sender
        ),
        "sent": F.coalesce(prev_link.sent, "sent"),
        "hops": F.coalesce(prev_link.hops, F.lit(0)) + F.col("hops"),
        "only_way": F.coalesce(prev_link.only_way, F.lit(True)) & F.col("only_way"),
        "is_extended": prev_link.isNotNull(),
    }
    while True:
        predecessors = relays.select(
            *_HOLDING_KEY, F.struct("sender", "sent", "received", "hops", "only_way")
        )
        joined = lookup(
            relays,
            predecessors.toDF("token_address", "sender", "before"),
            ["token_address", "sender"],
            "left",
        )
        valid_links = joined.filter(
            prev_link.isNull() | (prev_link.received < F.col("sent"))
        )
        relays = scratch.supersede(
            relays, valid_links.withColumns(extended_columns).drop("before")
        )
        if relays.filter("is_extended").isEmpty():
            remaining_links = lookup(
                _filter_by_keys(links, hot_tokens),
                relays.filter("only_way").select(_HOLDING_KEY),
                _HOLDING_KEY,
                "left_anti",
            )
            compressed = scratch.supersede(
                relays, remaining_links.unionByName(relays.select(links.columns))
            )
            return compressed.unionByName(
                links.join(F.broadcast(hot_tokens), "token_address", "left_anti")
            )


def _swept(links: DataFrame, slices: int) -> DataFrame:
    """Compute the arrivals within each slice. Task memory is bounded by the size of one slice."""
    return (
        links.repartitionById(slices, "slice")
        .groupBy("slice")
        .applyInArrow(follow_chains, ARRIVAL_SCHEMA)
    )


def _find_cross_slice_tokens(sliced_links: DataFrame) -> DataFrame:
    tokens = sliced_links.groupBy("token_address").agg(
        (F.min("slice") < F.max("slice")).alias("spans")
    )
    return tokens.filter("spans").drop("spans")


def _get_slice_senders(sliced_links: DataFrame) -> DataFrame:
    """Return the last send time (`until`) for each token, sender and slice."""
    by_sender_slice = sliced_links.filter(F.isnotnull("sender")).groupBy(
        "token_address", "sender", "slice"
    )
    return by_sender_slice.agg(F.max("sent")).toDF(*_HOLDING_KEY, "sends_in", "until")


def _propagate_arrivals(
    arrivals: DataFrame, senders: DataFrame, slices: int
) -> DataFrame:
    """Copy each arrival to every other slice in which its address later sends the token.

    A hub sends in all slices, so arrivals are first replicated per group of slices to salt the join.
    """
    salted = senders.withColumn("salt", F.col("sends_in") % math.isqrt(slices))
    replicated = arrivals.join(
        salted.select(*_HOLDING_KEY, "salt").distinct(), _HOLDING_KEY
    ).join(salted, [*_HOLDING_KEY, "salt"])
    eligible = replicated.filter(
        (F.col("slice") != F.col("sends_in")) & (F.col("received") < F.col("until"))
    )
    return eligible.select(
        eligible.sends_in.alias("slice"),
        *_HOLDING_KEY,
        eligible.received.alias("sent"),
        "received",
        "hops",
    )


def _get_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Deduplicate arrivals across slices, keeping the earliest per token, address and hop count."""
    earliest = arrivals.groupBy(*_HOLDING_KEY, "hops").agg(
        F.min(F.struct("received", "slice")).alias("first")
    )
    return earliest.select(*_HOLDING_KEY, "hops", "first.*")


def _drop_dominated_arrivals(
    arrivals: DataFrame, known_arrivals: DataFrame
) -> DataFrame:
    """Drop an arrival if a known one for the same token and address is no later and has no more hops."""
    key_conditions = [
        F.col(f"old.{name}") == F.col(f"new.{name}") for name in _HOLDING_KEY
    ]
    dominance_conditions = [
        F.col(f"old.{name}") <= F.col(f"new.{name}") for name in ("hops", "received")
    ]
    return arrivals.alias("new").join(
        known_arrivals.alias("old"), key_conditions + dominance_conditions, "left_anti"
    )


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join rows to hot or cross-slice token keys. With at most two per slice, the keys are safe to broadcast."""
    return rows.join(F.broadcast(keys), keys.columns, "left_semi")


def _union_all(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)
