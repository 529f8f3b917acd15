"""Tests that a Bloom filter join matches a plain join, regardless of filter saturation."""

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tokenwharf.llm import sieve


@pytest.mark.parametrize("words", [1, 2**20], ids=["full", "sparse"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_plain_join_with_hot_key(
    spark, without_broadcast, monkeypatch, words, how
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    corpus_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((doc_id, "text") for doc_id in range(600)),
            *[(4, "hot")] * 300,
        ],
    )
    lookup_rows = [(doc_id, True) for doc_id in [None, *range(0, 2000, 4)]]
    lookup_df = spark.createDataFrame(lookup_rows, "doc_id bigint, mark boolean")
    assert_same_rows(
        sieve.bloom_filter_join(corpus_df, lookup_df, "doc_id", how),
        corpus_df.join(lookup_df, "doc_id", how),
    )


def test_columns_of_any_type_and_name_pass_through(spark, without_broadcast):
    corpus_df = make_documents_df(spark, [(1, "hot")] * 50 + [(2, "kept")]).selectExpr(
        "*", "map('a', 1) AS `meta.data`"
    )
    assert sieve.bloom_filter_join(
        corpus_df, spark.range(2).toDF("doc_id"), "doc_id", "left_anti"
    ).collect() == [(2, "kept", {"a": 1})]
