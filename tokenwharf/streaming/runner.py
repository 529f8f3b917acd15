"""Start streaming queries with a checkpoint on shared storage and an on-disk RocksDB state store."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tokenwharf.session import overridden
from tokenwharf.sources.storage import Location, ScratchSpace
from tokenwharf.streaming.seen_rows import DeduplicationStore

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config at startup, so queries must not start concurrently.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and state partitioning settings for a streaming query.

    With an `interval` such as "1 minute" the query keeps running; without one, it processes available data and stops.
    `state_partitions` applies to queries with a state store. It is fixed at the first start, and defaults to the
    session's shuffle partition count.
    """

    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamConfig()


def start(
    stream: DataFrame,
    home: Location,
    on_batch: Callable[[DataFrame, int], None],
    config: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the streaming query checkpointed under `home`.

    After a restart, the last batch may be replayed with the same batch ID, so `on_batch` must be idempotent.
    """
    settings = dict(_STATE_SETTINGS)
    if config.state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _START_LOCK, overridden(stream.sparkSession, settings):
        return writer.option("checkpointLocation", (home / "checkpoint").path).start()


def start_deduplicated_stream(
    stream: DataFrame,
    home: Location,
    on_batch: Callable[[DataFrame, int], None],
    config: StreamConfig,
) -> StreamingQuery:
    """Like `start`, but pass each distinct transfer to `on_batch` once, however late its duplicates arrive."""
    dedup_store = DeduplicationStore(home / "seen")

    def process_deduplicated_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(home.spark, "batch") as scratch:
            on_batch(dedup_store.admit(batch_df, batch_id, scratch), batch_id)

    return start(stream, home, process_deduplicated_batch, config)
