"""Clean raw documents and pack them into training sequences: `spark-submit corpus_pipeline.py TABLES OUTPUT`.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenwharf.llm.decontamination import drop_contaminated
from tokenwharf.llm.files import coalesce_by_size
from tokenwharf.llm.packing import pack_documents
from tokenwharf.llm.quality import drop_low_quality, train_quality_model
from tokenwharf.llm.queries import piece_report, read_table, training_labels
from tokenwharf.llm.secret_scan import redact_secrets
from tokenwharf.llm.simhash import drop_near_duplicates
from tokenwharf.llm.tokenizer import Tokenizer
from tokenwharf.session import build_session, set_defaults
from tokenwharf.sources.storage import ScratchSpace, working_tables

# Text rows are wide, and a task holds a full row group and batch in memory.
# Small row groups also keep large files splittable.
STORAGE_DEFAULTS = {
    "parquet.block.size": str(2**23),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as empty text. If there are no labels, no documents are dropped.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return _apply_storage_defaults(drop_low_quality(docs, model))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group.

    Null and blank texts form a single group. Duplicate rows count once.
    """
    return _apply_storage_defaults(drop_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return _apply_storage_defaults(
        drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    )


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. All documents are kept, and null text stays null."""
    redacted_df = _apply_storage_defaults(redact_secrets(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per document piece, with its `token_ids`.

    Null text produces only the end-of-document token.
    """
    return _apply_storage_defaults(piece_report(pack_documents(docs, Tokenizer())))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each output in shared storage until the next one is written."""
    scratch = ScratchSpace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with working_tables(spark):
            docs = scratch.supersede(docs, stage(spark, docs, sf_dir))
    return docs


def _apply_storage_defaults(df: DataFrame) -> DataFrame:
    """Prepare a stage's output to be written as large files with small row groups. Session settings take precedence."""
    set_defaults(df.sparkSession, STORAGE_DEFAULTS)
    return coalesce_by_size(df)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args, spark = parser.parse_args(), build_session()
    with working_tables(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
