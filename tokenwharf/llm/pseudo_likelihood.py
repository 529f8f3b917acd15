"""Score documents by masked pseudo-likelihood (Besag 1975; Salazar et al. 2020).

Each word is masked in turn and predicted from its left and right context, and the log-probabilities are summed.
The model is trained on the full corpus itself. Its network has one symbol for each of the most frequent words and
a shared rare-word symbol for the rest, whose probability is split among them in proportion to their corpus counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.llm.files import repartition_summary, coalesce_by_size
from tokenwharf.llm.tasks import (
    batch_by_size,
    broadcast_model,
    sum_over_tasks,
    batch_texts,
    use_small_batches,
)
from tokenwharf.llm.window_network import NetworkShape, WindowNetwork
from tokenwharf.llm.words import split_words
from tokenwharf.operators.skew import lookup
from tokenwharf.sources.storage import materialize

_RARE = 0
_UNCOMMON = -1
_SCORE_BATCH_SIZE = 3000
_COUNT_BATCH_SIZE = 2**22
_PREDICTION_SCHEMA = (
    "doc_id bigint, n_tokens bigint, predicted double, uncommon array<bigint>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the masked model.

    Attributes:
        shape: Network dimensions.
        common_words: Maximum number of words to broadcast. A word is common if its frequency is >= 1 / `common_words`.
        epochs: Number of passes over the corpus.
        merges: Number of training rounds per epoch. Parameters are averaged across tasks after each round.
        batch: Number of words per AdaGrad step.
    """

    shape: NetworkShape = NetworkShape()
    common_words: int = 2**20
    epochs: int = 1
    merges: int = 3
    batch: int = 3000
    learning_rate: float = 0.15
    seed: int = 0


class _Examples(NamedTuple):
    """A batch of texts encoded as symbols and padded on both sides, with each word's position, text index, hash and rank."""

    symbols: np.ndarray
    places: np.ndarray
    texts: np.ndarray
    words: np.ndarray
    ranks: np.ndarray
    radius: int

    def masked(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context symbols and target symbols for the words at `positions`."""
        context_offsets = np.r_[-self.radius : 0, 1 : self.radius + 1]
        return (
            self.symbols[positions[:, None] + context_offsets],
            self.symbols[positions],
        )


@dataclass(frozen=True)
class Predictor:
    """The broadcast part of the model: the network and the common `words`, sorted by descending count.

    `symbols` and `log_shares` are indexed by rank in `words` and hold each word's symbol and its log-probability
    given that symbol. Their last entry covers any other word, with an assumed count of 1.
    """

    shape: NetworkShape
    parameters: np.ndarray
    words: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray

    def examples(self, texts: Sequence[bytes]) -> _Examples:
        words = split_words(texts, np.uint64)
        radius = self.shape.radius
        word_hashes = words.hashes.view(np.int64)
        ranks = self._ranks.get_indexer(word_hashes)
        positions = np.arange(len(word_hashes)) + radius * (words.texts + 1)
        symbols = np.full(
            len(word_hashes) + radius * (len(texts) + 1),
            self.shape.symbols,
            self.symbols.dtype,
        )
        symbols[positions] = self.symbols[ranks]
        return _Examples(symbols, positions, words.texts, word_hashes, ranks, radius)

    def score(self, texts: Sequence[bytes]) -> pa.RecordBatch:
        """Return each text's `n_tokens`, summed log-probability (`predicted`) and `uncommon` words."""
        network = WindowNetwork(self.shape, self.parameters)
        examples = self.examples(texts)
        log_probs = self.log_shares[examples.ranks].astype(np.float64)
        for start in range(0, len(log_probs), _SCORE_BATCH_SIZE):
            batch_slice = slice(start, start + _SCORE_BATCH_SIZE)
            log_probs[batch_slice] += network.log_probabilities(
                *examples.masked(examples.places[batch_slice])
            )
        is_uncommon = examples.ranks == _UNCOMMON
        offsets = np.searchsorted(
            examples.texts[is_uncommon], np.arange(len(texts) + 1)
        ).astype(np.int32)
        return pa.record_batch(
            {
                "n_tokens": np.bincount(examples.texts, minlength=len(texts)),
                "predicted": np.bincount(examples.texts, log_probs, len(texts)).astype(
                    np.float64
                ),
                "uncommon": pa.ListArray.from_arrays(
                    offsets, examples.words[is_uncommon]
                ),
            }
        )

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.words)


@dataclass(frozen=True)
class MaskedModel:
    """A bounded-size `predictor` and a materialized table of word `counts`, which grows with the corpus."""

    predictor: Predictor
    counts: DataFrame


def count_words(documents: DataFrame) -> DataFrame:
    """Return each distinct `word`, as a 64-bit hash, with its `count`. Counts are pre-aggregated within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            split_words(text_batch, np.uint64).hashes
            for batch in batches
            for text_batch in batch_texts(batch["text"])
        )
        for hash_batch in batch_by_size(hashes, len, _COUNT_BATCH_SIZE):
            counts = pa.array(np.concatenate(hash_batch).view(np.int64)).value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    use_small_batches()
    partial_counts_df = documents.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def train_masked_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Count the words in all documents, then train a masked model on every word.

    Each task trains a copy of the network on its partition, and the copies are averaged, weighted by word count
    (McDonald, Hall and Mann 2010). Only counts and networks are shuffled, never text, and task retries are
    deterministic. The model depends slightly on the input partitioning. Rows are not deduplicated, null texts have
    no words, and a corpus without words yields an untrained model.
    """
    counts_df = materialize(coalesce_by_size(count_words(documents)))
    predictor = _init_predictor(counts_df, config)
    squared_grad_sums = np.ones_like(predictor.parameters)
    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(config.merges))
    for round_index in range(config.epochs * config.merges):
        texts_df = documents.where(shard_id == round_index % config.merges).select(
            "text"
        )
        predictor, squared_grad_sums = _train_round(
            texts_df,
            predictor,
            squared_grad_sums,
            replace(config, seed=config.seed + round_index),
        )
    return MaskedModel(predictor, counts_df)


def score_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` for each row.

    Tokens are words and runs of punctuation. All tokens are scored, and unseen tokens are given a count of 1. Text
    is not shuffled; only uncommon words are, to join with their counts, and hot keys are salted.

    Null or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Null IDs and duplicate rows are
    scored normally, and other columns are ignored.
    """
    predictor_bc = broadcast_model(documents.sparkSession, model.predictor)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = pa.concat_batches(
                [
                    predictor_bc.value.score(text_batch)
                    for text_batch in batch_texts(batch["text"])
                ]
            )
            yield scores.add_column(0, "doc_id", batch["doc_id"])

    predictions_df = documents.select(
        F.col("doc_id").cast("bigint"), "text"
    ).mapInArrow(score_partition, _PREDICTION_SCHEMA)
    # Document IDs may not be unique, so add a surrogate key and materialize it to keep it stable.
    keyed_df = materialize(
        repartition_summary(predictions_df).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    uncommon_df = keyed_df.select("row", F.explode("uncommon").alias("word"))
    uncommon_counts_df = lookup(
        uncommon_df, model.counts.where(F.col("count") > 1), "word"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    corrections_df = uncommon_counts_df.groupBy("row").agg(
        F.sum(F.log("count").cast("decimal(8, 6)")).cast("double").alias("gain")
    )
    log_likelihood = F.col("predicted") + F.coalesce("gain", F.lit(0.0))
    return keyed_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _init_predictor(counts_df: DataFrame, config: TrainingConfig) -> Predictor:
    shape = config.shape
    total_words = counts_df.agg(F.sum("count")).first()[0] or 0
    common_words = counts_df.where(
        F.col("count") >= -(-total_words // config.common_words)
    ).toArrow()
    ranked_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    word_counts = np.append(ranked_words["count"].to_numpy(), 1)
    # Map words seen once to the rare symbol even if symbols are free, so the network learns the rate of unseen words.
    num_frequent = min(shape.symbols - 1, np.count_nonzero(word_counts > 1))
    symbols = np.full(len(word_counts), _RARE, np.min_scalar_type(shape.symbols))
    symbols[:num_frequent] = np.arange(1, num_frequent + 1)

    symbol_counts = np.bincount(symbols, word_counts, shape.symbols)
    symbol_counts[_RARE] = total_words + 1 - word_counts[:num_frequent].sum()
    log_shares = np.log(word_counts / symbol_counts[symbols]).astype(np.float32)
    network = WindowNetwork.untrained(shape, symbol_counts, config.seed)
    return Predictor(
        shape, network.parameters, ranked_words["word"].to_numpy(), symbols, log_shares
    )


def _train_round(
    texts_df: DataFrame,
    predictor: Predictor,
    squared_grad_sums: np.ndarray,
    config: TrainingConfig,
) -> tuple[Predictor, np.ndarray]:
    """Train on each partition, then average the network parameters and AdaGrad's squared-gradient sums across tasks."""
    state_bc = broadcast_model(texts_df.sparkSession, (predictor, squared_grad_sums))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        initial_predictor = state_bc.value[0]
        local_squared_grad_sums = state_bc.value[1].copy()
        network = WindowNetwork(initial_predictor.shape, initial_predictor.parameters)
        rng = np.random.default_rng(config.seed)
        num_words = 0
        for examples in (
            initial_predictor.examples(text_batch)
            for batch in batches
            for text_batch in batch_texts(batch["text"])
        ):
            positions = rng.permutation(examples.places)
            for start in range(0, len(positions), config.batch):
                gradient = network.gradient(
                    *examples.masked(positions[start : start + config.batch])
                )
                local_squared_grad_sums += gradient * gradient
                gradient *= config.learning_rate
                network.parameters -= np.divide(
                    gradient, np.sqrt(local_squared_grad_sums), out=gradient
                )
            num_words += len(positions)
        return num_words * np.concatenate(
            [[1], network.parameters, local_squared_grad_sums]
        )

    weighted_sums = sum_over_tasks(
        texts_df, train_partition, 1 + 2 * len(squared_grad_sums), np.float32
    )
    state_bc.unpersist()
    if not weighted_sums[0]:
        return predictor, squared_grad_sums
    parameters, squared_grad_sums = (
        (weighted_sums[1:] / weighted_sums[0]).astype(np.float32).reshape(2, -1)
    )
    return replace(predictor, parameters=parameters), squared_grad_sums
