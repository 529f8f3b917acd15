"""Homomorphic fingerprints of the multiset of a text's paragraphs (based on Bellare and Micciancio 1997).

Each paragraph (a non-empty line) is hashed to a wide vector. A fingerprint is the lane-wise sum of these vectors
modulo 2^32. It is therefore order-independent but sensitive to duplicates, paragraphs can be added or removed
without reading the rest of the text, and document fingerprints sum to the corpus fingerprint.

Each paragraph contributes a signed 16-bit value to each of 64 lanes, 1,024 bits in total. The sums rarely overflow,
so a fingerprint is also a random projection of the multiset, which `estimate_similarity` uses to estimate overlap.
The risk of accidental collisions is negligible, but fingerprints can be forged. All processing runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 64

_MODULUS = 2**32
_VALUE_BITS = 16
_HEX_DIGITS = 8


def fingerprint(text: Column | str, num_lanes: int = LANES) -> Column:
    """Compute a text's fingerprint as an array of signed 32-bit lanes. Null or empty text yields all zeros."""
    paragraphs = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line != ""
    )
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_vector(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums,
            lambda total, lane: total
            + F.shiftright(F.xxhash64(lane, digest), 64 - _VALUE_BITS),
        )

    return F.aggregate(
        digests,
        F.array_repeat(F.lit(0).cast("bigint"), num_lanes),
        add_vector,
        _reduce_lanes,
    )


def add(left: Column | str, right: Column | str) -> Column:
    """Add two fingerprints to get the fingerprint of their combined paragraphs."""
    return _reduce_lanes(F.zip_with(left, right, lambda x, y: x.cast("bigint") + y))


def subtract(left: Column | str, right: Column | str) -> Column:
    """Subtract fingerprint `right` from `left` to get the fingerprint of the remaining paragraphs."""
    return _reduce_lanes(F.zip_with(left, right, lambda x, y: x.cast("bigint") - y))


def update_fingerprint(
    old_fingerprint: Column | str,
    deleted: Column | str,
    inserted: Column | str,
    num_lanes: int = LANES,
) -> Column:
    """Update a fingerprint incrementally from the `deleted` and `inserted` paragraph text. Null is treated as empty."""
    return add(
        subtract(old_fingerprint, fingerprint(deleted, num_lanes)),
        fingerprint(inserted, num_lanes),
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the paragraph overlap of two texts from their fingerprints, as a Dice coefficient from 0 to 1.

    Equal fingerprints score 1. Otherwise the standard error is at most 1 / sqrt(number of lanes).
    """
    dice = F.try_divide(2 * _dot(left, right), _dot(left, left) + _dot(right, right))
    return F.least(F.greatest(F.coalesce(dice, F.lit(1.0)), F.lit(0.0)), F.lit(1.0))


def to_hex(fingerprint_col: Column | str) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    hex_lanes = F.transform(
        fingerprint_col,
        lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(_MODULUS))), _HEX_DIGITS, "0"),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_col: Column | str) -> Column:
    """Decode a fingerprint from a hex string produced by `to_hex`."""
    hex_lanes = F.regexp_extract_all(hex_col, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return _reduce_lanes(
        F.transform(hex_lanes, lambda lane: F.conv(lane, 16, 10).cast("bigint"))
    )


def fingerprint_documents(documents: DataFrame, num_lanes: int = LANES) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from `text`. Does not shuffle."""
    return documents.withColumn("fingerprint", fingerprint("text", num_lanes))


def aggregate_fingerprints(fingerprints_df: DataFrame, group_key: Column) -> DataFrame:
    """Return the combined `fingerprint` of all documents for each value of `group_key`, including null.

    The result does not depend on how paragraphs are ordered or split into documents. Map-side partial aggregation
    means each group shuffles only one vector per task, regardless of its size.
    """
    lanes_df = fingerprints_df.select(
        group_key.alias("group"), F.posexplode("fingerprint").alias("lane", "value")
    )
    lane_sum = (F.sum(F.col("value").cast("decimal(28, 0)")) % _MODULUS).cast("bigint")
    lane_sums_df = lanes_df.groupBy("group", "lane").agg(lane_sum.alias("value"))
    ordered_sums = F.sort_array(F.collect_list(F.struct("lane", "value")))["value"]
    return lane_sums_df.groupBy("group").agg(
        _reduce_lanes(ordered_sums).alias("fingerprint")
    )


def _reduce_lanes(sums: Column) -> Column:
    """Reduce each lane modulo 2^32 to a signed 32-bit integer."""
    half_modulus = _MODULUS // 2
    return F.transform(
        sums,
        lambda lane: (F.pmod(lane + half_modulus, F.lit(_MODULUS)) - half_modulus).cast(
            "int"
        ),
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
