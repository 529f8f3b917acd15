"""Join documents to a lookup table, using a Bloom filter to avoid shuffling the text of unmatched documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.operators.skew import HotKeys
from tokenwharf.sources.storage import generate_unique_name

# Maximum Bloom filter size in 64-bit words, regardless of the size of the lookup table.
_WORDS = 2**20


def bloom_filter_join(
    documents: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `documents` on `key` to a materialized lookup table that grows with the corpus.

    Supports inner, left, left_semi and left_anti joins. A bounded-size Bloom filter of the join keys is broadcast
    instead of the table itself. Only documents that pass the filter are shuffled, with hot keys salted. Hundreds of
    millions of keys raise the false positive rate, which slows the join but does not change the result.
    """
    word_col = generate_unique_name("word")
    bits_col = generate_unique_name("bits")
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6)
    )
    key_mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )

    probed = documents.join(
        F.broadcast(bloom_filter), word_index == F.col(word_col), "left"
    )
    might_match = F.col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    joined = HotKeys.find(documents, [key]).join(
        probed.filter(might_match).drop(word_col, bits_col),
        lookup_df.hint("merge"),
        how,
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        probed.filter(~might_match).drop(word_col, bits_col), allowMissingColumns=True
    )
