"""Tests for decontamination, using a brute-force comparison of every n-gram with every benchmark item."""

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tokenwharf.llm import decontamination, queries, sql
from tokenwharf.llm.decontamination import (
    MatchConfig,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

QUESTION = " ".join(f"q{i}" for i in range(15))


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(rows, items):
    for doc_id, text in set(rows):
        doc_words, matched_positions, matched_ids = words(text), set(), set()
        for item_id, item_words in (
            (item_id, words(item_text)) for item_id, item_text in items
        ):
            n = min(13, len(item_words))
            ngrams = [
                item_words[start : start + n]
                for start in range(len(item_words) - n + 1)
                if n
            ]
            for start in (
                start
                for start in range(len(doc_words))
                if doc_words[start : start + n] in ngrams
            ):
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(doc_words)
        yield doc_id, len(doc_words), tuple(sorted(matched_positions)), len(
            matched_positions
        ), tuple(sorted(matched_ids - {None})), is_contaminated


def collect_contamination(spark, rows, items, config=MatchConfig()):
    input_dfs = map(
        with_clashing_columns,
        (make_documents_df(spark, rows), make_benchmark_df(spark, items)),
    )
    results = find_contamination(*input_dfs, config).collect()
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in results
    ]


def make_contaminated_corpus():
    rng = random.Random(2)
    items = [
        (item_id, random_prose(rng, length))
        for item_id, length in enumerate([30, 13, 14, 12, 5, 2, 40])
    ]
    items += [
        (7, items[0][1]),
        (7, "Öl"),
        (8, None),
        (9, "?!"),
        (None, QUESTION),
        (10, "same ROW"),
        items[1],
    ]
    passages = [
        text[: rng.randrange(len(text) // 2, 2 * len(text))]
        for _, text in items * 4
        if text
    ]
    rows = [
        (doc_id, f"{random_prose(rng, rng.randrange(400))} {text}")
        for doc_id, text in enumerate(passages)
    ]
    rows += [
        (100, QUESTION.upper().replace(" ", "_-\n")),
        (101, "öl ÖL"),
        (102, "q0 q1 q2"),
    ]
    return [*rows, (103, f"{QUESTION} " * 3), *EDGE_CASE_ROWS], items


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(broadcast_bytes=0)],
    ids=["broadcast", "shuffled"],
)
def test_results_match_brute_force(spark, without_broadcast, matching):
    assert_same_rows(
        collect_contamination(spark, *make_contaminated_corpus(), matching),
        brute_force_contamination(*make_contaminated_corpus()),
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_slide = decontamination._slide
    monkeypatch.setattr(
        decontamination,
        "_slide",
        lambda df: original_slide(df).withColumn("hash", F.col("hash") % 8),
    )
    assert_same_rows(
        collect_contamination(spark, *make_contaminated_corpus()),
        brute_force_contamination(*make_contaminated_corpus()),
    )


def test_finds_match_at_end_of_long_document(spark):
    rows = [(1, "filler " * 300_000 + QUESTION)]
    items = [(1, QUESTION)]
    assert collect_contamination(spark, rows, items) == [
        (1, 300_015, tuple(range(300_000, 300_015)), 15, (1,), False)
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, QUESTION)]), (EDGE_CASE_ROWS, [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_same_rows(
        collect_contamination(spark, rows, items),
        brute_force_contamination(rows, items),
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark, without_broadcast):
    expected_rows = [*EDGE_CASE_ROWS, (1, QUESTION + " x" * 286)]
    rows = [
        *expected_rows,
        (2, QUESTION + " x" * 285),
        (905, QUESTION),
        (None, QUESTION),
    ]
    result_df = drop_contaminated(
        with_clashing_columns(make_documents_df(spark, rows)),
        make_benchmark_df(spark, [(1, QUESTION)]),
    )
    assert_same_rows(
        result_df, with_clashing_columns(make_documents_df(spark, expected_rows))
    )


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    cases = {
        f"« Before: {QUESTION.upper()}?\nAfter, É.": "« Before: After, É.",
        f"({QUESTION})": "(",
        "q0": "q0",
    }
    input_df, expected_df = [
        make_documents_df(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
        for texts in (cases, cases.values())
    ]
    result_df = remove_contaminated_spans(
        with_clashing_columns(input_df), make_benchmark_df(spark, [(1, QUESTION)])
    )
    assert_same_rows(result_df, with_clashing_columns(expected_df))


def test_sample_report_matches_sql_without_python_udfs(spark, sample_dir):
    report_df = queries.contamination_report(spark, sample_dir)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.sql(sql.CONTAMINATION_SQL)
        assert report_df.columns == expected.columns
        assert_same_rows(report_df, expected.fetchall())
    assert not report_df.where("contaminated").isEmpty()
    assert "BroadcastHashJoin" in get_physical_plan(report_df) and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(report_df)
    )
