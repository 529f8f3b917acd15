"""Helpers for moving data into and out of Python tasks in bounded-size batches."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenwharf.operators.sizing import shuffle_partitions
from tokenwharf.session import overridden, set_defaults

_BATCH_BYTES = 2**22
_GROUP_BYTES = 2**19
_BLOCK_VALUES = 2048
_BLOCK_SCHEMA = "block int, values binary"


def use_small_batches() -> None:
    """Limit the active session's Arrow batches to a few megabytes, unless the user has configured a size.

    Spark defaults to 10,000 rows or 64 MB per batch, and the JVM and Python worker each hold several copies off-heap.
    """
    set_defaults(
        SparkSession.active(),
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)},
    )


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield batches of consecutive items, ending each batch once its total size reaches or exceeds `limit`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating nulls as empty."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts)


def batch_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Group whole texts into batches large enough to amortize NumPy overhead and small enough to fit in CPU cache."""
    return batch_by_size(utf8_texts(texts), len, _GROUP_BYTES)


def broadcast_model(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a fixed-size model or tokenizer along with its class definition, and enable small Arrow batches."""
    use_small_batches()
    return spark.sparkContext.broadcast(_PickleByValue(value))


def sum_over_tasks(
    documents: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
    dtype: type,
) -> np.ndarray:
    """Sum the vectors that `aggregate_fn` computes for each partition. Each has `length` values of `dtype`.

    Vectors are split into blocks and summed in a shuffle, so the driver collects one vector regardless of task count.
    """

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = np.split(
            aggregate_fn(batches).astype(dtype),
            range(_BLOCK_VALUES, length, _BLOCK_VALUES),
        )
        yield _to_record_batch(
            {block_id: block for block_id, block in enumerate(blocks) if block.any()}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for block_id, values in zip(*batch.columns):
                sums[block_id.as_py()] += np.frombuffer(values.as_py(), dtype).astype(
                    np.float64
                )
        yield _to_record_batch(sums)

    use_small_batches()
    num_tasks = min(shuffle_partitions(documents), length // _BLOCK_VALUES + 1)
    blocks = documents.mapInArrow(split_into_blocks, _BLOCK_SCHEMA).repartitionById(
        num_tasks, F.col("block") % num_tasks
    )
    total = np.zeros(length)
    for block_id, values in blocks.mapInArrow(sum_blocks, _BLOCK_SCHEMA).collect():
        total[block_id * _BLOCK_VALUES : (block_id + 1) * _BLOCK_VALUES] = (
            np.frombuffer(values)
        )
    return total


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files after each action rather than on garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
    return pa.record_batch(
        {"block": pa.array(list(blocks), pa.int32()), "values": values}
    )


class _PickleByValue:
    """Serializes a value with cloudpickle, because broadcasts use plain pickle, which stores classes by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)
