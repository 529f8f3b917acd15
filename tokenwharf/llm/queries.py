"""Run each operator on a directory of tables with production settings. Texts and ids are reported as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenwharf.llm.chat import rotate_perspectives
from tokenwharf.llm.decontamination import find_contamination
from tokenwharf.llm.packing import Packing, pack_documents, explode_pieces
from tokenwharf.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from tokenwharf.llm.quality import THRESHOLD, score_quality, train_quality_model
from tokenwharf.llm.secret_scan import GENERIC_RULES, scan_secrets
from tokenwharf.llm.sharding import assign_shards, document_size
from tokenwharf.llm.simhash import near_duplicate_groups
from tokenwharf.llm.tokenizer import Tokenizer
from tokenwharf.llm.training_order import read_training_order, write_training_order
from tokenwharf.sources.storage import ScratchSpace

NUM_SHARDS = 24
NUM_FOLDS = 5
SHUFFLE_KEY = "epoch-0"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the one in five documents held out of training for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").filter(~is_held_out())


def piece_report(sequences: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, with its token ids and their CRC-32."""
    pieces = explode_pieces(sequences).withColumn("ids_crc32", F.crc32("token_ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the generic secrets, plus all secret spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per piece."""
    return piece_report(
        pack_documents(read_table(spark, sf_dir, "documents"), Tokenizer())
    ).drop("token_ids")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matched item ids."""
    overlap = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def pseudo_likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a model trained on the whole corpus."""
    documents = read_table(spark, sf_dir, "documents")
    return score_pseudo_likelihood(documents, train_masked_model(documents))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_table(spark, sf_dir, "documents")
    scores = score_quality(
        documents, train_quality_model(documents, training_labels(spark, sf_dir))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def training_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents, write them in training order, and report every slot as it is read back from the files."""
    packing = Packing(token_bytes=2)
    output_dir = ScratchSpace(spark, "training_order").location.path
    sequences = pack_documents(
        read_table(spark, sf_dir, "documents"), Tokenizer(), packing
    )
    write_training_order(sequences, output_dir, SHUFFLE_KEY, packing)
    slots = (
        read_training_order(spark, output_dir)
        .withColumn("record_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )
    source_doc_ids = sequences.select(
        "sequence_id", F.col("pieces.doc_id").alias("doc_ids")
    )
    return slots.join(source_doc_ids, "sequence_id").select(*slots.columns, "doc_ids")


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every conversation from each participant's perspective."""
    return rotate_perspectives(
        read_table(spark, sf_dir, "conversations"), Tokenizer(special_as_text=True)
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 byte-balanced shards. A new shard count needs a full reshard, so `grown_shard` is null."""
    metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded = assign_shards(
        metadata,
        NUM_SHARDS,
        key=F.col("text_hash"),
        tie=F.col("doc_id"),
        size=F.col("size"),
    )
    return sharded.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))
