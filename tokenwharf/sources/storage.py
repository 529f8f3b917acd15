"""Shared storage utilities built on the Hadoop FileSystem API to support both HDFS and object stores."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark's default codec only compresses repeated sequences. Zstd also halves the hex strings that dominate transfers.
HIGH_COMPRESSION_CODEC = "zstd"

_WORKING_FOLDER: ContextVar[Location | None] = ContextVar(
    "working_folder", default=None
)


class Location:
    """A file or directory path. Deletion is only available through `ScratchSpace`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> Location:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)
        return self

    def children(self) -> list[Location]:
        """List directory entries sorted by name, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def move_to(self, destination: Location) -> None:
        """Rename this path to `destination`, which must not already exist."""
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def write_json(self, content: Any) -> None:
        """Atomically write a small JSON file. The file must not already exist."""
        temp_file = Location(
            self.spark,
            f"{self.path.rpartition('/')[0]}/.{generate_unique_name('draft')}",
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def claim(self, name: str, content: Any) -> bool:
        """Create this directory with one JSON file if absent, and return whether the stored JSON matches `content`.

        The first writer wins: unlike a file rename, a directory rename does not overwrite on any file system.
        """
        temp_dir = Location(
            self.spark,
            f"{self.path.rpartition('/')[0]}/.{generate_unique_name('draft')}",
        )
        if not self.exists():
            (temp_dir / name).write_json(content)
            self._files.rename(temp_dir._path, self._path)
        return (self / name).read_json() == content

    def read_json(self) -> Any:
        """Read a small JSON file, or return None if it does not exist."""
        if not self.is_file():
            return None
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_table(
        self,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ) -> DataFrame:
        """Overwrite the Parquet table at this path with `frame` and return a DataFrame backed by the written files."""
        frame.write.parquet(
            self.path,
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            compression=codec,
        )
        return frame.sparkSession.read.schema(frame.schema).parquet(self.path)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchSpace:
    """A temporary directory for the intermediate tables of one operation.

    Tables materialized here survive executor loss, have no lineage to recompute and, unlike checkpointed plans,
    give the optimizer accurate size statistics. When used as a context manager, the directory is deleted on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        prefix: str,
        parent: Location | None = None,
        codec: str | None = None,
    ):
        self.location = (
            (parent or get_shared_folder(spark)) / generate_unique_name(prefix)
        ).create()
        self._codec = codec
        self._tables: dict[DataFrame, Location] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def keep(self, frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `frame` as Parquet and return a DataFrame backed by the written files."""
        location = self.location / generate_unique_name("table")
        stored_df = location.write_table(frame, partition_by, self._codec)
        self._tables[stored_df] = location
        return stored_df

    def supersede(self, previous_df: DataFrame, frame: DataFrame) -> DataFrame:
        """Materialize an iteration's result, then delete the previous iteration's table."""
        stored_df = self.keep(frame)
        self.release(previous_df)
        return stored_df

    def reopen(self, stored_df: DataFrame, session: SparkSession) -> DataFrame:
        """Read a table materialized by `keep` in another Spark session."""
        return session.read.schema(stored_df.schema).parquet(
            self._tables[stored_df].path
        )

    def location_of(self, frame: DataFrame) -> Location | None:
        """Return the location of a DataFrame returned by `keep`, or None for any other DataFrame."""
        return self._tables.get(frame)

    def release(self, *frames: DataFrame) -> None:
        """Delete any of the given tables that `keep` materialized here. They must not be read afterwards."""
        for frame in frames:
            if frame in self._tables:
                self._delete(self._tables.pop(frame))

    def release_partitions(
        self, stored_df: DataFrame, partition_values: Iterable[int]
    ) -> None:
        """Delete the given partitions of a table from `keep`, which must be partitioned by one integer column."""
        values_to_delete = set(map(str, partition_values))
        for partition in self._tables[stored_df].children():
            if partition.name.partition("=")[2] in values_to_delete:
                self._delete(partition)

    def remove(self) -> None:
        """Recursively delete the scratch directory."""
        self._delete(self.location)

    @staticmethod
    def _delete(location: Location) -> None:
        location._files.delete(location._path, True)


def materialize(frame: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialize `frame` in the shared directory so that a lazily evaluated result can read it later."""
    return ScratchSpace(frame.sparkSession, "result", codec=codec).keep(frame)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables and sandboxes created in this context. Consume results before then."""
    with ScratchSpace(spark, "work") as scratch:
        reset_token = _WORKING_FOLDER.set(scratch.location)
        try:
            yield
        finally:
            _WORKING_FOLDER.reset(reset_token)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def create_string_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a small list of strings, such as column or file names."""
    return spark.range(1).select(
        F.explode(F.lit(list(values)).cast("array<string>")).alias(column)
    )


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the directory for intermediate tables, under the cluster's configured checkpoint directory."""
    if working_dir := _WORKING_FOLDER.get():
        return Location(spark, working_dir.path)
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tokenwharf-"))
        root = sc.getCheckpointDir()
    return Location(spark, root) / "tokenwharf"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name that is valid as a directory name or SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex}"
