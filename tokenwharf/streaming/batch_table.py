"""A table maintained incrementally by a stream, at a cost that scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tokenwharf.sources.storage import HIGH_COMPRESSION_CODEC, Location, create_empty_df

MergeFunction = Callable[[DataFrame], DataFrame]

_COMPLETE_FILE = "_complete.json"
_PREFIX = "batch-"


@dataclass(frozen=True)
class MicroBatchTable:
    """A table with one Parquet folder per micro-batch. A replay overwrites its own folder, so writes are idempotent.

    `fold` merges rows from several batches, for example by summing counts, and must accept its own output as
    input; without it, the table is append-only. With `snapshot_every=50`, every 50th batch writes a snapshot of
    the last 50, every 2,500th batch a snapshot of the last 2,500, and so on. The number of folders read and the
    write amplification therefore grow logarithmically with the batch count. Folders covered by a snapshot may be expired.
    """

    location: Location
    schema: StructType
    fold: MergeFunction | None = None
    snapshot_every: int = 50

    def __post_init__(self) -> None:
        if self.snapshot_every < 2:
            raise ValueError("a snapshot takes in at least two batches")

    def add(
        self, df: DataFrame, batch_id: int, thin_out: MergeFunction | None = None
    ) -> None:
        """Write a micro-batch. For a table without `fold`, `thin_out` selects the rows to retain in a snapshot."""
        df = df.select(self.schema.names)
        compact = self.fold or thin_out
        num_batches = 1
        while (batch_id + 1) % (num_batches * self.snapshot_every) == 0:
            num_batches *= self.snapshot_every
        first_batch = batch_id + 1 - num_batches
        if num_batches > 1:
            df = df.union(self._stored(first_batch, batch_id))
            df = compact(df) if compact else df.hint("rebalance")
        self._folder(batch_id).write_table(
            df.sortWithinPartitions(self.schema.names[0]), codec=HIGH_COMPRESSION_CODEC
        )
        (self._folder(batch_id) / _COMPLETE_FILE).write_json(
            {"first_batch": first_batch}
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of its latest completed batch, or as it was just before the batch with ID `before`."""
        if before is None:
            before = max(
                (
                    int(folder.name.removeprefix(_PREFIX)) + 1
                    for folder in self.location.children()
                ),
                default=0,
            )
        df = self._stored(0, before)
        return self.fold(df) if self.fold else df

    def _folder(self, batch_id: int) -> Location:
        return self.location / f"{_PREFIX}{batch_id:012d}"

    def _stored(self, first_batch: int, before: int) -> DataFrame:
        """Read the completed batches in `[first_batch, before)`, walking backward and skipping those a snapshot covers."""
        spark, paths = self.location.spark, []
        while before > first_batch:
            before -= 1
            folder = self._folder(before)
            if (marker := (folder / _COMPLETE_FILE).read_json()) is not None:
                paths.append(folder.path)
                before = marker["first_batch"]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )
