"""Tests that the masked model outputs valid probabilities, uses bidirectional context, and scores every word."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_clashing_columns,
    random_word,
)
from tokenwharf.llm import queries
from tokenwharf.llm.pseudo_likelihood import (
    TrainingConfig,
    count_words,
    score_pseudo_likelihood,
    train_masked_model,
)
from tokenwharf.llm.window_network import NetworkShape, WindowNetwork
from tokenwharf.llm.words import split_words

TINY_SHAPE = NetworkShape(radius=1, embedding=3, hidden=4, classes=3, members=2)
FAST_TRAINING = TrainingConfig(
    NetworkShape(classes=4, members=8), common_words=2**12, batch=64, epochs=2, merges=2
)


def make_paired_word_corpus(seed, n_docs):
    """Generate synthetic texts in which each `openN` word is followed by the matching `closeN`."""
    rng = random.Random(seed)
    return [
        " ".join(
            f"open{pair_id} close{pair_id}" for pair_id in rng.choices(range(10), k=40)
        )
        for _ in range(n_docs)
    ]


def hashes(text):
    return split_words([text.encode()], np.uint64).hashes.view(np.int64).tolist()


def mean_token_log_likelihood(scores_df):
    rows = scores_df.collect()
    return sum(row.pseudo_log_likelihood for row in rows) / sum(
        row.n_tokens for row in rows
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        make_documents_df(spark, enumerate(make_paired_word_corpus(0, 300))),
        FAST_TRAINING,
    )


def test_symbol_probabilities_sum_to_one():
    network = WindowNetwork.untrained(TINY_SHAPE, np.arange(6), seed=0)
    symbols = np.arange(6)
    assert np.exp(
        network.log_probabilities(np.tile([6, 2], (6, 1)), symbols)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(
        TINY_SHAPE, rng.normal(0, 0.5, len(WindowNetwork(TINY_SHAPE).parameters))
    )
    examples = rng.integers(7, size=(20, 2)), rng.integers(6, size=20)

    def compute_loss(delta):
        return (
            -WindowNetwork(TINY_SHAPE, network.parameters + delta)
            .log_probabilities(*examples)
            .sum()
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 0.02
        for delta in 0.01 * np.eye(len(network.parameters))
    ]
    assert network.gradient(*examples) == pytest.approx(numerical_gradient, abs=2e-3)


def test_predicts_masked_words_from_bidirectional_context(spark, model):
    # Only the right neighbour identifies an `openN` word, so a unidirectional model cannot exceed log(1/10) / 2.
    texts = make_paired_word_corpus(1, 20)
    shuffled_texts = [
        " ".join(random.Random(0).sample(text.split(), 80)) for text in texts
    ]
    assert (
        mean_token_log_likelihood(
            score_pseudo_likelihood(make_documents_df(spark, enumerate(texts)), model)
        )
        > -0.2
    )
    assert (
        mean_token_log_likelihood(
            score_pseudo_likelihood(
                make_documents_df(spark, enumerate(shuffled_texts)), model
            )
        )
        < -3
    )


def test_word_counts_are_exact_for_large_vocabulary(spark):
    texts = [" ".join(f"w{i}" for i in range(0, 1_200_000, step)) for step in (1, 2, 4)]
    counts_df = count_words(
        make_documents_df(spark, [*enumerate(texts), (3, None), (4, " ")])
    )
    histogram_df = counts_df.toDF("word", "occurrences").groupBy("occurrences").count()
    assert_same_rows(histogram_df, [(1, 600_000), (2, 300_000), (3, 300_000)])


@pytest.mark.parametrize(
    "common_words", [1, 200, 2**20], ids=["all joined", "some joined", "none joined"]
)
def test_score_equals_sum_of_masked_word_log_probabilities(
    spark, without_broadcast, common_words
):
    rng = random.Random(2)
    train_texts = [" ".join(random_word(rng) for _ in range(60)) for _ in range(30)]
    model = train_masked_model(
        make_documents_df(spark, enumerate(train_texts)),
        replace(FAST_TRAINING, common_words=common_words, epochs=1),
    )
    shape = FAST_TRAINING.shape
    predictor = model.predictor
    network = WindowNetwork(shape, predictor.parameters)
    symbol_by_hash = dict(zip(predictor.words.tolist(), predictor.symbols.tolist()))
    rare_counts = Counter(
        word_hash
        for word_hash in hashes(" ".join(train_texts))
        if not symbol_by_hash.get(word_hash)
    )

    def compute_reference_score(text):
        word_hashes = hashes(text)
        padding = [shape.symbols] * 2
        padded = np.array(
            [
                *padding,
                *(symbol_by_hash.get(word_hash, 0) for word_hash in word_hashes),
                *padding,
            ]
        )
        windows = [padded[start : start + 5] for start in range(len(word_hashes))]
        log_probs = [
            network.log_probabilities(np.delete(window, 2)[None], window[2:3])[0]
            for window in windows
        ]
        rare_probs = [
            rare_counts.get(word_hash, 1) / (rare_counts.total() + 1)
            for word_hash in word_hashes
            if not symbol_by_hash.get(word_hash)
        ]
        return sum(log_probs) + np.log(rare_probs).sum()

    texts = [*train_texts[:5], train_texts[0], "ka novel lo novel"]
    scores = score_pseudo_likelihood(
        make_documents_df(spark, [(7, text) for text in texts]), model
    ).collect()
    expected = pytest.approx(sorted(map(compute_reference_score, texts)), rel=1e-5)
    assert sorted(row.pseudo_log_likelihood for row in scores) == expected


def test_trains_on_and_scores_edge_case_rows_without_truncation(spark):
    rows = [*EDGE_CASE_ROWS, (1, "on and " * 200_000)]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    scores = score_pseudo_likelihood(docs_df, train_masked_model(docs_df)).collect()
    assert_same_rows([row[:1] for row in scores], [row[:1] for row in rows])
    scores_by_id = {row.doc_id: row[1:] for row in scores}
    assert scores_by_id[901] == scores_by_id[902] == scores_by_id[903] == (0, 0, None)
    assert (scores_by_id[1][0], scores_by_id[904][0]) == (400_000, 5)
    assert all(1 <= row.pseudo_perplexity < np.inf for row in scores if row.n_tokens)


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    untrained_model = train_masked_model(
        make_documents_df(spark, []), replace(FAST_TRAINING, epochs=1)
    )
    assert (
        score_pseudo_likelihood(make_documents_df(spark, []), untrained_model).collect()
        == []
    )
    assert (
        -np.inf
        < mean_token_log_likelihood(
            score_pseudo_likelihood(
                make_documents_df(spark, [(1, "word")]), untrained_model
            )
        )
        < 0
    )


def test_trained_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    train_df = docs_df.filter(~queries.is_held_out())
    held_out_df = docs_df.filter(queries.is_held_out())
    baseline, trained = [
        train_masked_model(train_df, TrainingConfig(epochs=epochs)) for epochs in (0, 1)
    ]
    assert (
        mean_token_log_likelihood(score_pseudo_likelihood(held_out_df, trained))
        > mean_token_log_likelihood(score_pseudo_likelihood(held_out_df, baseline))
        + 0.4
    )
    assert (
        queries.pseudo_likelihood_scores(spark, sample_dir)
        .filter("n_tokens > 0")
        .count()
        == docs_df.count()
    )
