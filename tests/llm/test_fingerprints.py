"""Tests for the multiset hash: algebraic properties and per-lane agreement with a reference implementation."""

import hashlib
import random
import re
from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tokenwharf.llm import fingerprints
from tokenwharf.llm.fingerprints import (
    LANES,
    aggregate_fingerprints,
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
)


def reference_fingerprint(text):
    seeds = [
        xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(LANES)
    ]
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    return [
        sum(
            int.from_bytes(xxhash.xxh64_digest(digest, seed)[:2], signed=True)
            for digest in digests
        )
        for seed in seeds
    ]


def of(text):
    return fingerprint(F.lit(text))


def evaluate(spark, *columns):
    return spark.range(1).select(*columns).first()


def test_lanes_match_reference_without_python_udfs_or_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, (1, random_prose(random.Random(0), 200_000))]
    result_df = fingerprint_documents(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    expected = [(doc_id, *reference_fingerprint(text)) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, *row.fingerprint) for row in result_df.collect()], expected
    )
    assert not re.search(
        "EvalPython|Arrow|Pandas|Exchange", get_physical_plan(result_df)
    )
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_ignores_paragraph_order_but_counts_duplicates(spark):
    original, reordered, *variants = evaluate(
        spark, *map(of, ["a\nb\na", "b\n\na\na\n", "a\nb", "a\nb\nb", "a\nB\na"])
    )
    assert original == reordered and original not in variants


def test_incremental_update_matches_full_recompute(spark):
    updated = fingerprints.update_fingerprint(
        of("a\nb\na\nc"), deleted=F.lit("c\na"), inserted=F.lit("d")
    )
    unchanged = fingerprints.update_fingerprint(
        of("a"), deleted=F.lit(None), inserted=F.lit("")
    )
    assert evaluate(spark, updated, unchanged) == evaluate(
        spark, of("a\nb\nd"), of("a")
    )


def test_lanes_wrap_on_overflow_and_round_trip_through_hex(spark):
    boundary_values = F.lit([2**31 - 1, -(2**31), -1])
    ones = F.lit([1, 1, 1])
    incremented = fingerprints.add(boundary_values, ones)
    restored = fingerprints.subtract(incremented, ones)
    hex_string = fingerprints.to_hex(boundary_values)
    results = evaluate(
        spark,
        incremented,
        restored == boundary_values,
        hex_string,
        fingerprints.from_hex(hex_string) == boundary_values,
    )
    assert results == ([-(2**31), 1 - 2**31, 0], True, "7fffffff80000000ffffffff", True)


@pytest.mark.parametrize("shared", [0, 10, 15, 20])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, shared):
    def make_text(pair_id, suffix):
        return "\n".join(
            f"{pair_id} {line} {suffix * (line >= shared)}" for line in range(20)
        )

    pairs_df = spark.createDataFrame(
        [(make_text(pair_id, "x"), make_text(pair_id, "y")) for pair_id in range(60)],
        ["one", "other"],
    )
    estimates = [
        row[0]
        for row in pairs_df.select(
            estimate_similarity(fingerprint("one"), fingerprint("other"))
        ).collect()
    ]
    assert all(0 <= estimate <= 1 for estimate in estimates)
    assert mean(estimates) == pytest.approx(shared / 20, abs=0.07)


def test_empty_text_is_similar_only_to_empty_text(spark):
    assert evaluate(
        spark,
        estimate_similarity(of(""), of("\n")),
        estimate_similarity(of(""), of("a")),
    ) == (1, 0)


def test_group_fingerprint_matches_concatenated_documents(spark):
    fingerprints_df = fingerprint_documents(
        make_documents_df(
            spark, [(1, "a\nb"), (1, "a\nb"), (1, None), (None, "c"), (None, "d")]
        )
    )
    group_fingerprints = dict(
        aggregate_fingerprints(fingerprints_df, F.col("doc_id")).collect()
    )
    assert group_fingerprints == {
        1: reference_fingerprint("b\nb\na\na"),
        None: reference_fingerprint("c\nd"),
    }
