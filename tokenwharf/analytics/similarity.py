"""Find tokens with similar receiver sets without an all-pairs comparison.

Candidates come from MinHash (Broder 1997) with LSH banding: two tokens share a bucket if all their MinHash values
match in some band. Each candidate pair is then verified exactly, and buckets are never truncated.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.addresses import is_account
from tokenwharf.operators.merge import frequent_keys, filter_by_keys
from tokenwharf.operators.sizing import shuffle_partitions
from tokenwharf.operators.skew import lookup
from tokenwharf.sources.storage import ScratchSpace, materialize

# Use the longest bands that need at most this many bands, since longer bands produce fewer false positives.
_BAND_BUDGET = 128
_MAX_HASHES_PER_BAND = 8
# Larger receiver sets are salted so that hashing is spread across tasks.
_RECEIVERS_PER_CHUNK = 2**12
# Prevents floating-point rounding from excluding values exactly at a bound.
_EPSILON = 1e-9


def similar_tokens(
    transfers: DataFrame,
    threshold: float = 0.5,
    min_audience: int = 5,
    miss_chance: float = 0.001,
) -> DataFrame:
    """Find token pairs whose receiver sets have a Jaccard similarity of at least `threshold`.

    `miss_chance` is the false negative probability for a pair exactly at the threshold. It is much lower for more
    similar pairs, and pairs with identical receiver sets are never missed.
    """
    if not (0 < threshold <= 1 and 0 < miss_chance < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the chance of a miss between 0 and 1"
        )
    valid_transfers = transfers.filter(
        F.isnotnull("token_address") & is_account("to_address")
    )
    with ScratchSpace(transfers.sparkSession, "similarity") as scratch:
        token_receivers = scratch.keep(
            valid_transfers.select("token_address", "to_address")
            .toDF("token", "receiver")
            .distinct()
        )
        tokens = materialize(
            _with_representatives(token_receivers, min_audience, scratch)
        )
        representatives = scratch.keep(
            _prune_representatives(tokens, token_receivers, threshold - _EPSILON)
        )
        members = scratch.keep(lookup(token_receivers, representatives, "token"))
        buckets = scratch.keep(
            _compute_lsh_buckets(
                members, *_choose_lsh_params(threshold - _EPSILON, miss_chance)
            )
        )
        shared_buckets = scratch.supersede(
            buckets, filter_by_keys(buckets, frequent_keys(buckets, ["bucket"]))
        )
        candidates = scratch.keep(
            _find_candidate_pairs(shared_buckets, threshold - _EPSILON)
        )
        pairs = materialize(
            _with_similarity(candidates, members).filter(
                F.col("similarity") >= threshold
            )
        )
    return _expand_representative_pairs(pairs, tokens)


def _with_representatives(
    token_receivers: DataFrame, min_audience: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign one representative (`stand_in`) per receiver set, by 128-bit digest, so each set is searched once."""
    digest = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(half), "receiver")).alias(half)
            for half in ("upper", "lower")
        ]
    )
    token_digests = token_receivers.groupBy("token").agg(
        F.count("*").alias("size"), digest.alias("digest")
    )
    tokens = scratch.keep(token_digests.filter(F.col("size") >= min_audience))
    representatives = tokens.groupBy("size", "digest").agg(
        F.min("token").alias("stand_in")
    )
    return lookup(tokens, representatives, ["size", "digest"]).drop("digest")


def _prune_representatives(
    tokens: DataFrame, token_receivers: DataFrame, threshold: float
) -> DataFrame:
    """Return representatives and their `size`, excluding those with too few shared receivers to reach `threshold`."""
    receivers = token_receivers.groupBy("receiver").agg(
        F.count("*").alias("tokens"), F.min("token").alias("token")
    )
    exclusive_counts = receivers.filter(F.col("tokens") == 1).groupBy("token").count()
    representatives = (
        tokens.filter(tokens.token == tokens.stand_in)
        .join(exclusive_counts, "token", "left")
        .fillna(0)
    )
    return representatives.filter(
        F.col("size") - F.col("count") >= threshold * F.col("size")
    ).select("token", "size")


def _choose_lsh_params(threshold: float, miss_chance: float) -> tuple[int, int]:
    """Return the number of bands and the number of hash functions per band."""
    bands_by_length = {
        length: math.ceil(math.log(miss_chance) / math.log1p(-(threshold**length)))
        for length in range(1, _MAX_HASHES_PER_BAND + 1)
    }
    length = max(
        (
            length
            for length, num_bands in bands_by_length.items()
            if num_bands <= _BAND_BUDGET
        ),
        default=1,
    )
    return bands_by_length[length], length


def _compute_lsh_buckets(members: DataFrame, num_bands: int, length: int) -> DataFrame:
    """Compute each token's `bucket` per band. Receivers are co-located first so aggregation shuffles only minima."""
    salt = F.pmod(F.xxhash64("receiver"), F.ceil(F.col("size") / _RECEIVERS_PER_CHUNK))
    hashed = members.select(
        "token", "size", salt.alias("piece"), F.xxhash64("receiver").alias("receiver")
    )
    repartitioned = hashed.repartition(shuffle_partitions(members), "token", "piece")
    banded = repartitioned.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
    )
    min_hashes = [
        F.min(F.xxhash64("receiver", F.col("band") * length + hash_index))
        for hash_index in range(length)
    ]
    return (
        banded.groupBy("token", "size", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _find_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Pair tokens that share a bucket and pass the size-ratio filter. The `partner` set is never the smaller one."""
    size = F.col("size")
    partner_size = F.col("partner_size")
    partners = buckets.select(
        "bucket", F.col("token").alias("partner"), size.alias("partner_size")
    )
    is_ordered = (size < partner_size) | (
        (size == partner_size) & (F.col("token") < F.col("partner"))
    )
    collisions = lookup(buckets, partners, "bucket").filter(
        is_ordered & (size >= threshold * partner_size)
    )
    return collisions.select("token", "partner", "partner_size").distinct()


def _with_similarity(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each candidate pair's exact Jaccard similarity, using a join to avoid collecting receiver sets."""
    partners = members.select(F.col("token").alias("partner"), "receiver")
    intersection_size = F.col("shared_receivers")
    similarity = intersection_size / (
        F.col("size") + F.col("partner_size") - intersection_size
    )
    return (
        lookup(members, candidates, "token")
        .join(partners, ["partner", "receiver"], "left_semi")
        .groupBy("token", "size", "partner", "partner_size")
        .agg(F.count("*").alias("shared_receivers"))
        .select("token", "partner", intersection_size, similarity.alias("similarity"))
    )


def _expand_representative_pairs(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Expand representative pairs into the token pairs they represent. The cost is proportional to the output size."""
    token = F.col("token")
    other = F.col("other")
    representative = F.col("stand_in")
    self_pairs = tokens.filter(token != representative).select(
        representative,
        representative.alias("partner"),
        F.col("size").alias("shared_receivers"),
        F.lit(1.0).alias("similarity"),
    )
    representative_pairs = pairs.withColumnRenamed("token", "stand_in").unionByName(
        self_pairs.distinct()
    )
    left_expanded = lookup(tokens, representative_pairs, "stand_in").repartition(
        shuffle_partitions(tokens), "token"
    )
    return (
        lookup(
            left_expanded,
            tokens.select(representative.alias("partner"), token.alias("other")),
            "partner",
        )
        .filter((representative != F.col("partner")) | (token < other))
        .withColumns(
            {"token_a": F.least(token, other), "token_b": F.greatest(token, other)}
        )
        .select("token_a", "token_b", "shared_receivers", "similarity")
    )
