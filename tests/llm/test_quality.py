"""Tests for the quality classifier, evaluated on held-out documents."""

import random
import re
import zlib
from statistics import mean

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
    random_word,
)
from tokenwharf.llm import quality, queries
from tokenwharf.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    ngram_features,
    score_quality,
    train_quality_model,
)
from tokenwharf.llm.svm import fit_hinge
from tokenwharf.llm.words import split_words

TEXTS = st.lists(
    st.text("ab É.!\n\0", max_size=30).map(str.encode), min_size=1, max_size=5
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def make_mixed_corpus(seed):
    """Build a synthetic corpus with prose at even IDs and deliberately corrupted text at odd IDs."""
    rng = random.Random(seed)
    transforms = [
        str,
        lambda text: text.upper().replace(" ", "!! "),
        str,
        lambda text: f"{random_word(rng)} " * 50,
    ]
    return [
        (doc_id, transforms[doc_id % 4](random_prose(rng, 80))) for doc_id in range(120)
    ]


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [
        (index, word)
        for index, text in enumerate(texts)
        for word in re.findall(rb"[.!]+|[^.! \n\0]+", text)
    ]
    words = split_words(texts)
    assert words.texts.tolist() == [index for index, _ in expected]
    pairs = set(zip(words.hashes.tolist(), [word for _, word in expected]))
    assert (
        len(pairs)
        == len(set(words.hashes.tolist()))
        == len({word for _, word in expected})
    )


@given(TEXTS)
def test_features_do_not_depend_on_other_texts_in_batch(texts):
    assert [row.tolist() for row in ngram_features(texts)] == [
        ngram_features([text])[0].tolist() for text in texts
    ]


def test_dual_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((60, 8)) < 0.5
    scales = rng.normal(size=8)
    signs = np.sign(feature_mask @ rng.normal(size=8) + rng.normal(size=60))
    scaled = feature_mask * scales
    design_matrix = np.c_[
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12),
        np.ones(60),
    ]

    def objective(weights):
        return (
            weights @ weights / 2
            + 2 * np.maximum(0, 1 - signs * (design_matrix @ weights)).sum()
        )

    solution = np.append(
        *fit_hinge(
            [np.flatnonzero(row) for row in feature_mask],
            signs,
            scales,
            cost=2,
            tolerance=1e-6,
        )
    )
    assert all(
        objective(solution) < objective(solution + step) + 1e-4
        for step in rng.normal(0, 0.01, (2000, 9))
    )


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(), TrainingConfig(max_rows=40), TrainingConfig(max_bytes=20_000)],
)
def test_drops_corrupted_text_and_keeps_prose_in_unseen_corpus(
    spark, monkeypatch, training
):
    training_rows = []
    monkeypatch.setattr(
        quality,
        "fit_hinge",
        lambda rows, *args: training_rows.extend(rows) or fit_hinge(rows, *args),
    )
    labels_df = labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(120)])
    model = train_quality_model(
        make_documents_df(spark, make_mixed_corpus(0)), labels_df, training
    )
    assert (
        len(training_rows) == 120
        if training == TrainingConfig()
        else 20 < len(training_rows) < 60
    )
    filtered_df = drop_low_quality(
        with_clashing_columns(make_documents_df(spark, make_mixed_corpus(1))), model
    )
    assert_same_rows(
        filtered_df,
        with_clashing_columns(make_documents_df(spark, make_mixed_corpus(1)[::2])),
    )


def test_smoothed_log_count_ratios_use_all_examples(spark):
    rows = make_mixed_corpus(0)
    counts = np.zeros((2, quality.NUM_FEATURES))
    for (doc_id, _), features in zip(
        rows, ngram_features([text.encode() for _, text in rows])
    ):
        counts[doc_id % 2, features] += 1
    is_frequent = counts.sum(axis=0) >= 3
    pos, neg = counts[:, is_frequent] + 1
    labels_df = labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows])
    model = train_quality_model(
        make_documents_df(spark, rows), labels_df, TrainingConfig(max_rows=10)
    )
    assert model.ratios[is_frequent] == pytest.approx(
        np.log(pos / pos.sum() / (neg / neg.sum())), abs=1e-5
    )
    assert not model.ratios[~is_frequent].any()


def test_scores_full_text_of_every_row_with_edge_case_rows_and_labels(
    spark, without_broadcast
):
    long_text = random_prose(random.Random(2), 150_000)
    rows = [
        *make_mixed_corpus(0),
        *EDGE_CASE_ROWS,
        (500, long_text),
        (501, f"{long_text} {make_mixed_corpus(1)[1][1]}"),
    ]
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)] * 2
    label_rows += [
        (901, 1),
        (902, None),
        (903, 7),
        (904, 0),
        (904, 1),
        (905, 1),
        (None, 0),
        (999, 0),
    ]
    corpus_df = with_clashing_columns(make_documents_df(spark, rows))
    scored_rows = score_quality(
        corpus_df,
        train_quality_model(
            corpus_df, with_clashing_columns(labels(spark, label_rows))
        ),
    ).collect()
    assert_same_rows([row[:1] for row in scored_rows], [row[:1] for row in rows])
    scores = dict(scored_rows)
    assert (
        all(0 <= row.score <= 1 for row in scored_rows)
        and scores[901] == scores[902] == scores[903]
    )
    assert scores[501] < scores[500]


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 1 / 2), ([(901, 1), (902, 1)], 3 / 4), ([(901, 0)], 1 / 3)],
)
def test_score_is_constant_when_a_class_is_missing(spark, known, score):
    corpus_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scored_rows = score_quality(
        corpus_df, train_quality_model(corpus_df, labels(spark, known))
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )


def test_classifies_held_out_sample_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            )
            > 0.9
        )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), rows)
