"""Detect benchmark contamination in training documents and remove the matching spans or whole documents.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A benchmark item yields one
n-gram per `ngram` consecutive words, or a single shorter n-gram if it has fewer. All processing runs in the JVM.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.llm.files import repartition_summary, coalesce_by_size
from tokenwharf.llm.sieve import bloom_filter_join
from tokenwharf.sources.storage import materialize, generate_unique_name

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_SEPARATOR_PATTERN = "[" + "".join(f"\\x{ord(char):02x}" for char in _SEPARATORS) + "]*"
# Overhead per broadcast entry, excluding its text and item IDs.
_BYTES_PER_ENTRY = 96


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against a benchmark.

    Attributes:
        ngram: Number of consecutive words required for a match.
        one_word_in: A document is contaminated if at least 1 / `one_word_in` of its words are part of a match.
        broadcast_bytes: Broadcast threshold for the n-gram table. Larger tables use an equivalent shuffle join.
    """

    ngram: int = 13
    one_word_in: int = 20
    broadcast_bytes: int = 2**27


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words`, `n_hit`, `item_ids` and a `contaminated` flag for each document.

    `hit_words` holds the zero-based positions of words covered by a benchmark n-gram, and `item_ids` holds the
    matching `benchmark` items. Both are sorted. Every document n-gram is looked up by hash, and matches are verified
    by exact comparison. Only the matches and one row per document are shuffled.

    Null and empty texts have no words, in either table. Rows with the same `doc_id` and text, including nulls, count
    as one document. An item with a null ID produces matches but is not listed. Other columns are ignored.
    """
    return _compute_contamination(documents, benchmark, config).drop("document")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the uncontaminated rows unchanged, preserving all columns and duplicates."""
    join_key = generate_unique_name("document")
    contaminated_df = _compute_contamination(documents, benchmark, config).filter(
        "contaminated"
    )
    contaminated_keys_df = materialize(
        repartition_summary(contaminated_df.select(F.col("document").alias(join_key)))
    )
    return bloom_filter_join(
        documents.withColumn(join_key, _document_key()),
        contaminated_keys_df,
        join_key,
        "left_anti",
    ).drop(join_key)


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove each matched word and its trailing separators from `text`, preserving all rows and columns.

    Texts without a match are unchanged. Words that become adjacent after a removal are not checked again.
    """
    join_key = generate_unique_name("document")
    hit_words_col = generate_unique_name("hit_words")
    matched_df = _compute_contamination(documents, benchmark, config).filter(
        F.col("n_hit") > 0
    )
    hit_words_df = materialize(
        repartition_summary(
            matched_df.select("document", "hit_words").toDF(join_key, hit_words_col)
        )
    )
    joined_df = bloom_filter_join(
        documents.withColumn(join_key, _document_key()), hit_words_df, join_key, "left"
    )
    cleaned_text = F.when(F.col(hit_words_col).isNull(), F.col("text")).otherwise(
        _remove_words(F.col("text"), F.col(hit_words_col))
    )
    return joined_df.withColumn("text", cleaned_text).drop(join_key, hit_words_col)


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    benchmark_ngrams_df = materialize(
        coalesce_by_size(_benchmark_ngrams(benchmark, config.ngram))
    )
    entry_bytes = (
        F.octet_length("words")
        + F.octet_length(F.col("items").cast("string"))
        + 8 * F.size("items")
        + _BYTES_PER_ENTRY
    )
    lengths, total_bytes = benchmark_ngrams_df.agg(
        F.collect_set("length"), F.sum(entry_bytes)
    ).first()
    lookup_df = benchmark_ngrams_df.groupBy("hash").agg(
        F.map_from_entries(F.collect_list(F.struct("words", "items"))).alias("known")
    )

    lengths = sorted(lengths) or [config.ngram]
    doc_ngrams_df = _document_ngrams(documents, lengths)
    if (total_bytes or 0) <= config.broadcast_bytes:
        joined_df = doc_ngrams_df.join(F.broadcast(lookup_df), "hash", "left")
    else:
        joined_df = bloom_filter_join(
            doc_ngrams_df, materialize(lookup_df), "hash", "left"
        )
    # Keep each document's first n-gram even if unmatched, so the same scan also reports clean documents.
    candidates_df = joined_df.filter(
        F.col("known").isNotNull()
        | ((F.col("start") == 0) & (F.col("length") == lengths[0]))
    )
    verified_df = candidates_df.withColumn(
        "items", F.try_element_at("known", F.col("words"))
    )

    hit_positions = F.when(
        F.col("items").isNotNull(), F.sequence("start", F.col("end") - 1)
    )
    doc_hits_df = verified_df.groupBy("document", "n_words").agg(
        _collect_array_union(hit_positions).alias("hit_words"),
        _collect_array_union(F.col("items")).alias("item_ids"),
    )
    n_hit = F.size("hit_words").cast("bigint")
    return doc_hits_df.select(
        "document",
        "document.doc_id",
        F.col("n_words").cast("bigint"),
        "hit_words",
        n_hit.alias("n_hit"),
        "item_ids",
        ((n_hit > 0) & (n_hit * config.one_word_in >= F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct benchmark n-gram with its `hash`, space-joined `words`, `length` and source `items`."""
    items_df = benchmark.select(
        "item_id", _split_words("text").alias("all_words")
    ).filter(F.size("all_words") > 0)
    ngrams_df = _slide(
        items_df.withColumn("length", F.least(F.size("all_words"), F.lit(ngram_size)))
    )
    return ngrams_df.groupBy("hash", "words", "length").agg(
        F.collect_set("item_id").alias("items")
    )


def _document_ngrams(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """Return all n-grams of each length. A text shorter than a given length yields one n-gram of all its words."""
    tokenized_df = documents.select(
        _document_key().alias("document"), _split_words("text").alias("all_words")
    )
    with_lengths_df = tokenized_df.select(
        "*",
        F.size("all_words").alias("n_words"),
        F.explode(F.lit(lengths)).alias("length"),
    )
    return _slide(with_lengths_df).withColumn(
        "end", F.least(F.col("start") + F.col("length"), "n_words")
    )


def _slide(texts: DataFrame) -> DataFrame:
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("all_words") - F.col("length"), F.lit(0))
    )
    ngram = F.slice("all_words", F.col("start") + 1, "length")
    exploded_df = texts.withColumn("start", F.explode(starts))
    return exploded_df.withColumns(
        {"hash": F.xxhash64(ngram), "words": F.concat_ws(" ", ngram)}
    ).drop("all_words")


def _split_words(text: str) -> Column:
    """Split text into words. One `translate` call lowercases and replaces separators with spaces, avoiding a regex."""
    normalized = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")


def _remove_words(text: Column, positions: Column) -> Column:
    def join_remaining(tokens: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: tokens[position]), ""
        )

    # Wrap the tokens in a single-element array so the text is split once rather than once per remaining word.
    tokens = F.array(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0)
    )
    return F.concat(
        F.regexp_extract(text, _SEPARATOR_PATTERN, 0),
        F.transform(tokens, join_remaining)[0],
    )


def _document_key() -> Column:
    """Build a join key that distinguishes documents with duplicate IDs. Null struct fields compare equal in joins."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
