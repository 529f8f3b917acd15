"""A quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shapes capture all-caps text, symbols and
repetition, even in unseen words. Each binary feature is scaled by its log-count ratio between good and bad documents.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenwharf.llm.files import Workspace
from tokenwharf.llm.sieve import bloom_filter_join
from tokenwharf.llm.svm import fit_hinge, fit_platt_scale, logistic
from tokenwharf.llm.tasks import broadcast_model, sum_over_tasks, batch_texts
from tokenwharf.llm.words import Words, mix32, split_words

THRESHOLD = 0.3
NUM_FEATURES = 2**20

_SAMPLE_TASKS = 64
_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 3, 6)
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".!?",
    ",;:",
    string.punctuation,
)
_KIND_OF_BYTE = np.array(
    [
        next(
            (
                kind
                for kind, chars in enumerate(_CHARACTER_KINDS, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the quality model. Log-count ratios are always computed from all labeled documents.

    Attributes:
        max_rows: Maximum number of documents in the deterministic random sample used to fit the hinge-loss model.
        max_bytes: Limit on the sample's total text size. The document that reaches the limit is included.
        cost: Weight of the hinge loss relative to the regularization term (the SVM's C parameter).
        smoothing: Additive smoothing applied to every feature count in each class.
        min_documents: Minimum document frequency. Rarer features are ignored, as they only leak their document's label.
    """

    max_rows: int = 20_000
    max_bytes: int = 2**25
    cost: float = 4.0
    smoothing: float = 1.0
    min_documents: int = 3


@dataclass(frozen=True)
class QualityModel:
    """A linear model: log-odds are `bias` plus the dot product of `weights` and a text's L2-normalized feature `ratios`."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        def compute_margin(features: np.ndarray) -> float:
            values = self.ratios[features].astype(np.float64)
            return values @ self.weights[features] / (np.linalg.norm(values) or 1.0)

        return np.array([compute_margin(row) for row in rows], np.float64) + self.bias


def train_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the documents whose `quality` in `labels` is 1 (good) or 0 (bad). Features come from the text only.

    Labels that are null, non-binary, missing an ID or conflicting are ignored, and duplicate labels count once. If
    either class has no examples, the model scores every text as the smoothed fraction of good examples.
    """
    labels_by_doc = labels.filter(F.col("quality").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    consistent_labels_df = labels_by_doc.agg(
        F.avg(F.col("quality").cast("double")).alias("share")
    ).filter(F.col("share").isin(0, 1))
    with Workspace(documents.sparkSession, "quality") as workspace:
        valid_labels_df = workspace.keep(
            consistent_labels_df.select("doc_id", (F.col("share") == 1).alias("good"))
        )
        labeled_df = bloom_filter_join(
            documents.select("doc_id", "text"), valid_labels_df, "doc_id"
        )
        examples_df = workspace.keep(
            labeled_df.select(
                F.xxhash64("doc_id", "text").alias("draw"), "good", "text"
            )
        )
        ratios = _log_count_ratios(examples_df, config)
        rows, targets = _sample_examples(examples_df, config)

    num_good = (targets > 0).sum()
    num_bad = (targets < 0).sum()
    if not num_good or not num_bad:
        return QualityModel(
            ratios, np.zeros_like(ratios), float(np.log((num_good + 1) / (num_bad + 1)))
        )
    weights, bias = fit_hinge(rows, targets, ratios, config.cost)
    platt_scale = fit_platt_scale(
        QualityModel(ratios, weights, bias).log_odds(rows), targets
    )
    return QualityModel(
        ratios, (platt_scale * weights).astype(np.float32), platt_scale * bias
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return the probability that a full text is good. Null and empty texts are scored from the model's bias alone."""
    model_bc = broadcast_model(spark, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        log_odds = [
            model_bc.value.log_odds(ngram_features(text_batch))
            for text_batch in batch_texts(texts)
        ]
        return pa.array(logistic(np.concatenate([np.zeros(0), *log_odds])))

    return score(text)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score` without a shuffle. Null IDs and duplicate rows are scored normally."""
    return documents.select(
        "doc_id", quality_score(documents.sparkSession, model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with all columns unchanged."""
    return documents.filter(quality_score(documents.sparkSession, model) >= threshold)


def ngram_features(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the sorted, distinct indices of each text's hashed n-gram features."""
    words, key_arrays = split_words(texts), []
    for symbols, ngram_sizes in (
        (mix32(words.hashes), _WORD_NGRAMS),
        (_word_shapes(words), _SHAPE_NGRAMS),
    ):
        hashes = np.zeros(len(symbols) + 1, np.uint32)
        for ngram_size in range(1, max(ngram_sizes) + 1):
            hashes = mix32(hashes[:-1] * np.uint32(31) + symbols[ngram_size - 1 :])
            if ngram_size in ngram_sizes:
                text_indices = words.texts[ngram_size - 1 :]
                key_arrays.append(
                    (text_indices * NUM_FEATURES + hashes % NUM_FEATURES)[
                        text_indices == words.texts[: len(text_indices)]
                    ]
                )
    feature_keys = np.sort(np.concatenate(key_arrays))
    feature_keys = feature_keys[np.diff(feature_keys, prepend=-1) != 0]
    return np.split(
        (feature_keys % NUM_FEATURES).astype(np.int32),
        np.searchsorted(feature_keys, np.arange(1, len(texts)) * NUM_FEATURES),
    )


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each word's shape: its first and last character classes, and whether it repeats either of the previous two words."""
    shapes = (
        1 + _KIND_OF_BYTE[words.first_bytes] + (_KIND_OF_BYTE[words.last_bytes] << 3)
    )
    for lag in (1, 2):
        is_repeat = (words.hashes[lag:] == words.hashes[:-lag]) & (
            words.texts[lag:] == words.texts[:-lag]
        )
        shapes[lag:] += is_repeat.astype(np.uint32) << (5 + lag)
    return shapes


def _log_count_ratios(examples_df: DataFrame, config: TrainingConfig) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((2, NUM_FEATURES), np.int32)
        for batch in batches:
            rows = (
                row
                for text_batch in batch_texts(batch["text"])
                for row in ngram_features(text_batch)
            )
            for is_good, features in zip(batch["good"].to_pylist(), rows):
                counts[int(is_good)][features] += 1
        return counts.ravel()

    counts = sum_over_tasks(
        examples_df.select("good", "text"), count_partition, 2 * NUM_FEATURES, np.int32
    ).reshape(2, -1)
    feature_mask = counts.sum(axis=0) >= config.min_documents
    bad_counts, good_counts = counts[:, feature_mask] + config.smoothing
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[feature_mask] = np.log(good_counts / good_counts.sum()) - np.log(
        bad_counts / bad_counts.sum()
    )
    return ratios


def _sample_examples(
    examples_df: DataFrame, config: TrainingConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sample distinct examples in hash order, up to the row and byte limits, and return their features and +1/-1 labels."""
    sizes_df = examples_df.groupBy("draw").agg(
        F.coalesce(F.max(F.octet_length("text")), F.lit(0))
    )
    cutoff_hash, total_bytes = None, 0
    for cutoff_hash, size_bytes in sizes_df.orderBy("draw").take(config.max_rows):
        total_bytes += size_bytes
        if total_bytes >= config.max_bytes:
            break

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for text_batch in batch_texts(texts)
                for row in ngram_features(text_batch)
            ],
            pa.binary(),
        )

    sample_df = (
        examples_df.filter(F.col("draw") <= F.lit(cutoff_hash))
        .repartition(_SAMPLE_TASKS, "draw")
        .distinct()
    )
    sample_rows = sorted(
        sample_df.select(
            "draw", "good", extract_features("text").alias("features")
        ).collect()
    )
    return [np.frombuffer(row.features, np.int32) for row in sample_rows], np.array(
        [2.0 * row.good - 1 for row in sample_rows]
    )
