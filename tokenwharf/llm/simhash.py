"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole blocking (Manku, Jain and Das Sarma 2007)."""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenwharf.graph.components import find_connected_components
from tokenwharf.llm.files import Workspace, repartition_summary, coalesce_by_size
from tokenwharf.llm.ranges import array_literal
from tokenwharf.llm.sieve import bloom_filter_join
from tokenwharf.llm.tasks import use_small_batches, utf8_texts
from tokenwharf.operators.skew import lookup
from tokenwharf.sources.storage import ScratchSpace, materialize, generate_unique_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
# Three blocks per key at Hamming distance 2 give 38-bit keys, so random collisions stay rare up to 10^11 texts.
_BLOCKS_PER_KEY = 3
_BUCKET_KEY = ["mask", "key"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half
    of the shingles, counting duplicates. Text shorter than `shingle_words` is one shingle; blank or null gives zero.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text_bytes, shingle_words)
                for text_bytes in utf8_texts(texts)
            ],
            pa.int64(),
        )

    use_small_batches()
    return compute_fingerprints(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and blank texts have
    fingerprint zero and are matched as usual. Duplicate rows are preserved. Rows with a null id still form edges,
    but are ignored when choosing the component id. Other columns are ignored.
    """
    fingerprinted = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        materialize(repartition_summary(fingerprinted)), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each near-duplicate group, with all of its columns unchanged.

    Ties between duplicate or all-null ids are broken by text hash, and identical rows are deduplicated.
    """
    doc_key = F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    groups = near_duplicate_groups(
        documents.select(doc_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    key_col = generate_unique_name("document")
    keep_col = generate_unique_name("stays")
    rank_col = generate_unique_name("rank")
    # The join only needs the keys of rows to drop and of retained rows that occur more than once.
    by_key = groups.groupBy(
        F.col("doc_id").alias(key_col),
        (F.col("doc_id") == F.col("component_id")).alias(keep_col),
    )
    dedup_keys = materialize(
        coalesce_by_size(
            by_key.count().filter(~F.col(keep_col) | (F.col("count") > 1)).drop("count")
        )
    )
    keyed = documents.withColumn(key_col, doc_key)
    deduplicated = bloom_filter_join(keyed, dedup_keys, key_col, "left_anti")
    tied_keys = dedup_keys.filter(keep_col)
    if not tied_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(F.to_json(F.struct("*")))
        )
        ranked = bloom_filter_join(keyed, tied_keys, key_col, "left_semi").withColumn(
            rank_col, row_number
        )
        deduplicated = deduplicated.unionByName(
            ranked.filter(F.col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(key_col)


def group_fingerprints(
    fingerprinted: DataFrame, max_distance: int = MAX_DISTANCE, pairwise_limit: int = 16
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`.

    Fingerprints are deduplicated first, so exact duplicates add no search cost. Buckets of up to `pairwise_limit`
    fingerprints are compared pairwise; larger ones are searched in linear time. Both paths preserve connectivity.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "64-bit fingerprints can be searched for 0 to 6 differing bits"
        )
    with Workspace(fingerprinted.sparkSession, "simhash") as scratch:
        nodes = scratch.keep(
            fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
        )
        edges = _find_edges(
            nodes.select("fingerprint"), max_distance, pairwise_limit, scratch
        )
        components = find_connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        membership = scratch.keep(nodes.join(components, "fingerprint", "left"))
        connected = membership.filter(F.col("part").isNotNull())
        component_ids = connected.groupBy("part").agg(
            F.min("least_id").alias("component_id")
        )
        isolated = membership.filter(F.col("part").isNull()).select(
            "fingerprint", F.col("least_id").alias("component_id")
        )
        labels = materialize(
            coalesce_by_size(
                lookup(connected, component_ids, "part")
                .select(isolated.columns)
                .union(isolated)
            )
        )
    return lookup(fingerprinted, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _find_edges(
    nodes: DataFrame, max_distance: int, pairwise_limit: int, scratch: ScratchSpace
) -> DataFrame:
    """Return enough (`source`, `target`) edges to connect all fingerprints within `max_distance` of each other."""
    masks = F.explode(array_literal(_key_masks(max_distance), "bigint")).alias("mask")
    keyed = nodes.select("fingerprint", masks).withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    buckets = keyed.groupBy(_BUCKET_KEY).agg(
        F.count("*").alias("members"), varying_bits.alias("varying")
    )
    members = scratch.keep(
        lookup(keyed, scratch.keep(buckets.filter(F.col("members") > 1)), _BUCKET_KEY)
    )

    small_buckets = members.filter(F.col("members") <= pairwise_limit).select(
        *_BUCKET_KEY, "fingerprint"
    )
    pairs = small_buckets.toDF(*_BUCKET_KEY, "source").join(
        small_buckets.toDF(*_BUCKET_KEY, "target"), _BUCKET_KEY
    )
    candidates = pairs.filter(F.col("source") < F.col("target")).select(
        "source", "target"
    )
    candidates = candidates.union(
        _find_hot_bucket_edges(
            members.filter(F.col("members") > pairwise_limit), max_distance
        )
    )
    return candidates.filter(
        F.bit_count(F.col("source").bitwiseXOR(F.col("target"))) <= max_distance
    ).distinct()


def _find_hot_bucket_edges(hot_buckets: DataFrame, max_distance: int) -> DataFrame:
    """Find edges within hot buckets without generating all pairs.

    Two fingerprints match if flipping up to half of `max_distance` bits in each makes them equal. Only bits that
    vary within their bucket need to be tried. Fingerprints that share a variant are linked to one representative.
    """
    nodes = hot_buckets.groupBy("fingerprint").agg(F.bit_or("varying").alias("varying"))

    def generate_variants(max_flips: int) -> DataFrame:
        masks = [
            _bitmask(bits)
            for count in range(max_flips + 1)
            for bits in combinations(range(_BITS), count)
        ]
        valid_masks = F.filter(
            array_literal(masks, "bigint"),
            lambda mask: mask.bitwiseAND(F.col("varying")) == mask,
        )
        exploded = nodes.select("fingerprint", F.explode(valid_masks).alias("flip"))
        return exploded.select(
            F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"),
            "fingerprint",
        )

    targets = (
        generate_variants(max_distance // 2)
        .groupBy("variant")
        .agg(F.min("fingerprint").alias("target"))
    )
    sources = generate_variants((max_distance + 1) // 2).toDF("variant", "source")
    return (
        sources.join(targets, "variant")
        .filter(F.col("source") != F.col("target"))
        .select("source", "target")
    )


def _key_masks(max_distance: int) -> list[int]:
    """Return the bitmasks used to build bucket keys.

    Near duplicates differ in at most `max_distance` blocks, so they are equal under at least one mask.
    """
    num_blocks = max_distance + _BLOCKS_PER_KEY
    subsets = combinations(range(num_blocks), _BLOCKS_PER_KEY)
    return [
        _bitmask(
            tuple(bit for bit in range(_BITS) if bit * num_blocks // _BITS in blocks)
        )
        for blocks in subsets
    ]


def _bitmask(bits: tuple[int, ...]) -> int:
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
