"""Tests that each pipeline stage drops or redacts its target documents and leaves clean documents unchanged."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)

RNG = random.Random(3)
CLEAN_DOCS = {doc_id: random_prose(RNG, 300) for doc_id in range(40)}
BENCHMARK_ITEM = random_prose(RNG, 30)
# The low-quality text and the credential below are synthetic test data.
LOW_QUALITY_DOCS = {
    doc_id: random_prose(RNG, 100).replace(" ", "### ") for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1].replace(" ", "  ")}
CONTAMINATED_DOCS = {300: f"{random_prose(RNG, 200)} {BENCHMARK_ITEM}"}
DOCS_WITH_SECRETS = {400: f"{random_prose(RNG, 300)} password=made-up-1"}


def write_corpus(spark, data_dir, rows, labelled_ids):
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in labelled_ids]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(
    spark, tmp_path, library_tokenizer
):
    expected = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | DOCS_WITH_SECRETS
    )
    data_dir = write_corpus(
        spark, tmp_path, expected.items(), [*range(30), *range(100, 120)]
    )
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    redacted = {400: DOCS_WITH_SECRETS[400].replace("made-up-1", "[REDACTED]")}
    expected_changes = [
        (LOW_QUALITY_DOCS, {}),
        (DUPLICATE_DOCS, {}),
        (CONTAMINATED_DOCS, {}),
        ({}, redacted),
    ]
    for (name, stage), (dropped, updated) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in dropped
        } | updated
        assert docs_df.schema == source_df.schema
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [(*row, len(row[1])) for row in expected.items()],
        )

    tokens_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset").collect()
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert {
        doc_id: library_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("rows", "left"),
    [([], 0), ([*EDGE_CASE_ROWS, (1, random_prose(RNG, 200_000))], 8)],
    ids=["none", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows, left):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
        .filter("start = 0")
        .count()
        == left
    )
