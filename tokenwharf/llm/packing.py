"""Pack documents, in order, into training sequences that end at document or sentence boundaries."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.llm.ranges import RangePartitioner, array_literal
from tokenwharf.llm.tasks import shuffle_cleanup, batch_by_size, broadcast_model
from tokenwharf.llm.tokenizer import Tokenizer
from tokenwharf.operators.sizing import estimate_task_count
from tokenwharf.session import overridden
from tokenwharf.sources.storage import materialize

_PACKED_SCHEMA = (
    "run int, number bigint, length bigint, token_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>>"
)
_RUNS_PER_TASK = 4
# Characters per tokenizer batch. A fixed per-document overhead keeps batches of empty documents bounded.
_ENCODE_BATCH_SIZE = 2**23
_DOCUMENT_CHARS = 64
# Snappy compresses token IDs poorly.
_STORAGE_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class Packing:
    """Sequence packing settings. Penalties express the cost of a cut as an equivalent number of padding tokens.

    Attributes:
        window: Maximum sequence length in tokens.
        end_id: ID of the end token appended to every document.
        token_bytes: Bytes per stored token ID, 2 or 4.
        sentence_penalty: Penalty for cutting a document at a sentence boundary.
        run_on_penalty: Penalty for cutting mid-sentence, allowed only in sentences longer than 1/8 of the window.
        run_bytes: Approximate size of a run, a range of consecutive documents that is packed independently.
        block_tokens: Number of tokens a task optimizes at a time. A longer document is processed whole.
    """

    window: int = 2048
    end_id: int = 1
    token_bytes: int = 4
    sentence_penalty: int = 16
    run_on_penalty: int = 128
    run_bytes: int = 2**22
    block_tokens: int = 2**21

    def __post_init__(self) -> None:
        if (
            self.window < 1
            or self.token_bytes not in (2, 4)
            or min(self.sentence_penalty, self.run_on_penalty) < 0
        ):
            raise ValueError(
                "a window holds at least one id of 2 or 4 bytes, and penalties are not negative"
            )


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, config: Packing = Packing()
) -> DataFrame:
    """Pack documents and return one row per sequence with `sequence_id`, `length`, `token_ids` and `pieces`.

    Sequence IDs are contiguous from 0. Read in that order, the sequences contain all documents sorted by `doc_id`,
    each followed by the end token. `token_ids` holds unpadded little-endian unsigned integers. Each piece maps
    `length` of a document's `doc_tokens` tokens, beginning at token `start`, to `offset` in the sequence.

    The text is shuffled once, into runs of consecutive documents, and tokenized once. Cuts are optimal within a
    block, and each block boundary wastes less than one sequence.

    Null or empty text yields only the end token. Rows with a null or duplicate `doc_id` are packed normally, with
    nulls first and ties broken by text hash. Other columns are ignored, and empty input yields no sequences.
    """
    if max(tokenizer.size - 1, config.end_id) >= 256**config.token_bytes:
        raise ValueError(f"the ids do not fit into {config.token_bytes} bytes")
    spark = documents.sparkSession
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    sort_key = F.struct("doc_id", F.xxhash64("text").alias("tie"))
    partitioner = RangePartitioner.of(
        texts_df, sort_key, F.octet_length("text") + 1, config.run_bytes
    )
    num_partitions = min(
        len(partitioner),
        max(estimate_task_count(texts_df), len(partitioner) // _RUNS_PER_TASK),
    )
    partition_id = F.floor(
        F.col("run").cast("bigint") * num_partitions / len(partitioner)
    ).cast("int")
    partitioned_df = texts_df.select(
        partitioner.number(sort_key).alias("run"), "*"
    ).repartitionById(num_partitions, partition_id)
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", F.xxhash64("text"))

    tokenizer_bc = broadcast_model(spark, tokenizer)
    with shuffle_cleanup(spark), overridden(spark, _STORAGE_CONF):
        packed_df = materialize(
            sorted_df.mapInArrow(
                lambda batches: _pack_runs(batches, tokenizer_bc.value, config),
                _PACKED_SCHEMA,
            )
        )

    counts_by_run = dict(packed_df.groupBy("run").count().collect())
    run_offsets = array_literal(
        accumulate(
            (counts_by_run.get(run, 0) for run in range(len(partitioner))), initial=0
        ),
        "bigint",
    )
    sequence_id = F.get(run_offsets, "run") + F.col("number")
    return packed_df.select(
        sequence_id.alias("sequence_id"), "length", "token_ids", "pieces"
    )


def explode_pieces(sequences_df: DataFrame, config: Packing = Packing()) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and its slice of `token_ids`."""
    token_bytes = config.token_bytes
    piece_token_ids = F.substring(
        "token_ids",
        (F.col("offset") * token_bytes + 1).cast("int"),
        (F.col("length") * token_bytes).cast("int"),
    )
    return sequences_df.select(
        "sequence_id", F.inline("pieces"), "token_ids"
    ).withColumn("token_ids", piece_token_ids)


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Select cuts from the ascending `positions`, including both endpoints, to minimize padding plus penalties.

    Padding is total sequence capacity minus the fixed token count. Each cut therefore costs `max_length` plus its
    penalty, added to the cost of the cheapest cut at most `max_length` tokens earlier. A monotonic queue holds the
    candidate predecessors by increasing position and cost. Each is pushed and popped at most once, giving linear time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - max_length:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += max_length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _pack_runs(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, config: Packing
) -> Iterator[pa.RecordBatch]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for run, run_rows in groupby(rows, key=itemgetter(0)):
        encoded_docs = _encode_documents(run_rows, tokenizer, config.end_id)
        num_emitted = 0
        for block in batch_by_size(
            encoded_docs, lambda document: len(document[1]), config.block_tokens
        ):
            doc_ids, doc_token_ids = zip(*block)
            token_ids = np.concatenate(doc_token_ids)
            doc_offsets = np.cumsum([0, *map(len, doc_token_ids)])
            cuts = np.array(
                find_optimal_cuts(
                    *_candidate_cuts(token_ids, doc_offsets, tokenizer, config),
                    config.window,
                )
            )
            sequences = np.split(
                token_ids.astype(f"<u{config.token_bytes}", copy=False), cuts[1:-1]
            )
            yield pa.record_batch(
                {
                    "run": np.full(len(sequences), run, np.int32),
                    "number": np.arange(num_emitted, num_emitted + len(sequences)),
                    "length": np.diff(cuts),
                    "token_ids": pa.array(
                        [sequence.tobytes() for sequence in sequences], pa.binary()
                    ),
                    "pieces": _build_pieces(
                        pa.array(doc_ids, pa.int64()), doc_offsets, cuts
                    ),
                }
            )
            num_emitted += len(sequences)


def _encode_documents(
    rows: Iterable[list], tokenizer: Tokenizer, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each row's `doc_id` and token IDs, with the end token appended."""
    end_token = np.array([end_id], np.uint32)
    for batch in batch_by_size(
        rows, lambda row: len(row[-1]) + _DOCUMENT_CHARS, _ENCODE_BATCH_SIZE
    ):
        _, doc_ids, texts = zip(*batch)
        yield from (
            (doc_id, np.concatenate([token_ids, end_token]))
            for doc_id, token_ids in zip(doc_ids, tokenizer.encode_all(texts))
        )


def _candidate_cuts(
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    tokenizer: Tokenizer,
    config: Packing,
) -> tuple[list, list]:
    """Return the positions where a sequence may end, at most one window apart, and their penalties."""
    penalties = np.full(len(token_ids) + 1, -1, np.int32)
    penalties[tokenizer.sentence_ends(token_ids)] = config.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = max(1, config.window // 128)
    for index in np.flatnonzero(np.diff(boundaries) > config.window // 8):
        penalties[boundaries[index] + step : boundaries[index + 1] : step] = (
            config.run_on_penalty
        )
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _build_pieces(
    doc_ids: pa.Array, doc_offsets: np.ndarray, cuts: np.ndarray
) -> pa.ListArray:
    """Return the document spans in each sequence. `cuts` delimits sequences and `doc_offsets` delimits documents."""
    boundaries = np.union1d(doc_offsets, cuts)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "offset": starts - cuts[sequence_indices],
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
        }
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, cuts).astype(np.int32), pieces.to_struct_array()
    )
