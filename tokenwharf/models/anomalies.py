"""Compute an anomaly score for each transfer relative to other transfers of the same token.

Each transfer has four features, each discretized into a few coarse buckets. A token's profile consists of its
histograms over these buckets, smoothed with a global prior so that tokens with few transfers fall back on
the distribution across all tokens. A feature's score is its relative surprisal in bits: 3 means that the
transfer's bucket is 2^3 times rarer than the token's most common bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenwharf.functions.amounts import is_amount
from tokenwharf.functions.hex_text import pack_hex_columns, unpack_hex_columns
from tokenwharf.operators.merge import deduplicate_partitioned
from tokenwharf.operators.skew import HotKeys, lookup
from tokenwharf.sources.storage import HIGH_COMPRESSION_CODEC, ScratchSpace, materialize

FEATURES = ["amount", "timing", "sender", "receiver"]

_ROLES = {"sender": "from_address", "receiver": "to_address"}
_UNKNOWN_CLASS = -1
_DIGITS_PER_CLASS = 2
_HOURS_PER_CLASS = 3
# Smoothing strength: the global prior has the same weight as this many of the token's own transfers.
_PRIOR_TRANSFERS = 5


def transfer_scores(transfers: DataFrame) -> DataFrame:
    """Return distinct token transfers with per-feature scores, their sum `score`, and the top feature as `reason`."""
    with ScratchSpace(
        transfers.sparkSession, "anomalies", codec=HIGH_COMPRESSION_CODEC
    ) as scratch:
        counted_df = _with_party_counts(
            pack_hex_columns(transfers.dropna(subset=["token_address"])), scratch
        )
        features_df = materialize(_with_classes(counted_df), HIGH_COMPRESSION_CODEC)
    score_cols = {feature: F.col(f"{feature}_score") for feature in FEATURES}
    top_feature = F.greatest(
        *[
            F.struct(score.alias("bits"), F.lit(feature).alias("trait"))
            for feature, score in score_cols.items()
        ]
    )
    return (
        unpack_hex_columns(
            lookup(
                features_df,
                materialize(_build_token_profiles(features_df)),
                "token_address",
            ),
            transfers.schema,
        )
        .withColumns(
            {
                f"{feature}_score": F.try_element_at(f"{feature}_bits", feature)
                for feature in FEATURES
            }
        )
        .select(
            *transfers.columns,
            *score_cols.values(),
            sum(score_cols.values()).alias("score"),
        )
        .withColumn(
            "reason", F.when(F.col("score") > 0, top_feature.trait).otherwise("none")
        )
    )


def _with_classes(counted_df: DataFrame) -> DataFrame:
    """Bucketize each feature. Senders and receivers are bucketed by per-token transfer count: 1, 2-7, 8-31, etc."""
    value = F.col("value")
    num_digits = F.when(is_amount(value), F.length(F.ltrim(value, F.lit("0"))))
    party_buckets = {
        role: F.when(F.isnotnull(address_col), F.floor((F.log2(role) + 1) / 2))
        for role, address_col in _ROLES.items()
    }
    return (
        counted_df.withColumns(party_buckets)
        .withColumn("amount", F.ceil(num_digits / _DIGITS_PER_CLASS))
        .withColumn("timing", F.floor(F.hour("block_timestamp") / _HOURS_PER_CLASS))
        .fillna(_UNKNOWN_CLASS, FEATURES)
    )


def _with_party_counts(transfers: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Deduplicate transfers and add each party's per-token transfer count as `sender` and `receiver`.

    Deduplication and both counts share one shuffle by token. Only hot tokens, too large for one task, use joins.
    """
    is_hot = HotKeys.find(transfers, ["token_address"]).is_hot()
    non_hot_df = deduplicate_partitioned(transfers.filter(~is_hot), ["token_address"])
    hot_df = hot_counted_df = scratch.keep(transfers.filter(is_hot).distinct())
    for role, address_col in _ROLES.items():
        non_hot_df = non_hot_df.withColumn(
            role, F.count("*").over(Window.partitionBy("token_address", address_col))
        )
        hot_counted_df = _with_joined_count(
            hot_counted_df, hot_df, address_col, role, scratch
        )
    return non_hot_df.unionByName(hot_counted_df)


def _with_joined_count(
    df: DataFrame,
    transfers: DataFrame,
    address_col: str,
    role: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add the transfer count per token and address, using their hash as the join key.

    Most parties occur only once, so only counts above 1 are joined to keep the lookup table small.
    """
    party_hash = F.xxhash64("token_address", address_col).alias("party")
    parties_df = transfers.select(party_hash)
    repeat_counts_df = scratch.keep(
        parties_df.groupBy("party").count().filter(F.col("count") > 1)
    )
    return (
        lookup(
            df.select("*", party_hash),
            repeat_counts_df,
            "party",
            "left",
            skewed_like=parties_df,
        )
        .withColumn(role, F.coalesce("count", F.lit(1)))
        .drop("party", "count")
    )


def _build_token_profiles(features_df: DataFrame) -> DataFrame:
    """Build a bucket-to-surprisal map per token and feature. There are fewer than 100 buckets across all features."""
    unpivoted_df = features_df.unpivot("token_address", FEATURES, "trait", "class")
    prior = (
        _PRIOR_TRANSFERS
        * F.col("count")
        / F.sum("count").over(Window.partitionBy("trait"))
    )
    priors_df = (
        unpivoted_df.groupBy("trait", "class")
        .count()
        .select("trait", "class", prior.alias("prior"))
    )
    max_weight = F.max("weight").over(Window.partitionBy("token_address", "trait"))
    return (
        unpivoted_df.groupBy(unpivoted_df.columns)
        .count()
        .join(F.broadcast(priors_df), ["trait", "class"])
        # Leave-one-out: exclude the transfer from its bucket's count so it does not bias its own score.
        .withColumn("weight", F.col("count") - 1 + F.col("prior"))
        .repartition("token_address")
        .withColumn("bits", F.log2(max_weight / F.col("weight")))
        .groupBy("token_address")
        .agg(*map(_surprisal_by_class, FEATURES))
    )


def _surprisal_by_class(trait: str) -> Column:
    entry = F.when(F.col("trait") == trait, F.struct("class", "bits"))
    return F.map_from_entries(F.collect_list(entry)).alias(f"{trait}_bits")
