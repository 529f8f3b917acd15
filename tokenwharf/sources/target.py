"""The target: a day-partitioned Parquet catalog table with atomic commits.

Parquet tables have no transactions, and a crash during an `INSERT OVERWRITE` can lose a partition. So a
transaction first stages its rows in a load buffer, then commits by publishing one small file, and only then
modifies the table. A crash before the commit changes nothing. After it, `read` already returns the committed
state and the next writer finishes applying it. Commits are versioned: of two transactions opened on the same
version, only the first gets the next version; the other is rejected. Only one writer at a time applies a commit.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import (
    Days,
    is_in_days,
    as_date,
    block_date,
    timestamp_literal,
)
from tokenwharf.functions.hex_text import pack_hex_columns, unpack_hex_columns
from tokenwharf.functions.limits import (
    NARROW_LIMITS,
    WIDE_LIMITS,
    ColumnLimits,
    get_length_limited_columns,
)
from tokenwharf.schemas import TARGET_SCHEMA
from tokenwharf.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    Location,
    ScratchSpace,
    create_empty_df,
    generate_unique_name,
)
from tokenwharf.sources.turns import own_turn

_COMMIT_FILE = "_commit.json"
_APPENDED = "appended"
_NULL_PARTITION = "block_date=__HIVE_DEFAULT_PARTITION__"
_VALID_ROWS_PARTITION = "fault=__HIVE_DEFAULT_PARTITION__"
_LIMIT_COMMENT = "at most {} characters"
_PARALLEL_MOVES = 16
# Above this many timestamp ranges, the filter costs more than scanning their partitions in full.
_MAX_PUSHDOWN_RANGES = 32


class ConcurrentModificationError(Exception):
    """Another job modified the target after this transaction began. Nothing was written, so it is safe to retry."""


class TargetTable:
    """The table `<namespace>.<table>`, stored under `warehouse`."""

    def __init__(self, warehouse: Location, namespace: str, table: str):
        self.spark = warehouse.spark
        self.name = f"{validate_identifier(namespace)}.{validate_identifier(table)}"
        self._namespace = warehouse / namespace
        self.location = self._namespace / table
        self.buffers = self._namespace / f"{table}-buffers"
        self._receipts = self._namespace / f"{table}-receipts"
        self._commits = self._namespace / f"{table}-commits"
        self._widened = self._namespace / f"{table}-widened.json"

    @property
    def limits(self) -> ColumnLimits:
        """The column limits enforced on load. Persisted next to the data, as a catalog may not outlive its session."""
        return WIDE_LIMITS if self._widened.exists() else NARROW_LIMITS

    def create(self) -> None:
        """Create the namespace and the table if they do not exist, preserving any existing data.

        Length limits are enforced on load and recorded in column comments. VARCHAR types would silently truncate
        trailing spaces, and could not hold older rows that exceed the limits.
        """
        if not self.spark.catalog.tableExists(self.name):
            self._declare()
        elif self.limits is NARROW_LIMITS and not self.max_chars():
            raise ValueError(f"{self.name} exists, but was not created as a target")
        elif ColumnLimits.of(self.spark.table(self.name).schema) is not self.limits:
            self._declare()

    def widen(self) -> None:
        """Permanently lift the column limits. Parquet readers upcast stored integers, so only the schema changes.

        If this is interrupted, the next `create` completes it.
        """
        self.create()
        if self.limits is NARROW_LIMITS:
            self._widened.write_json(True)
            self._declare()

    def max_chars(self) -> dict[str, int]:
        """Return the maximum length allowed per text column, parsed from the table's column comments."""
        comments = {
            column.name: column.metadata.get("comment", "")
            for column in self.spark.table(self.name).schema
        }
        pattern = re.compile(_LIMIT_COMMENT.format(r"(\d+)"))
        return {
            name: int(match[1])
            for name, comment in comments.items()
            if (match := pattern.fullmatch(comment))
        }

    def days(self) -> Days:
        """Return the table's partition dates from the catalog."""
        return _parse_partition_dates(
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the 13 target columns for the given days (default: all). Files in other partitions are not listed."""
        self.spark.catalog.refreshTable(self.name)
        table_days = self.days() if days is None else set(days)
        dfs = []
        if commit := self._unfinished(self._version()):
            table_days -= commit.days
            changed_days = _parse_partition_dates(commit.filled + commit.extended)
            day_filter = is_in_days(
                block_date(), changed_days if days is None else changed_days & days
            )
            dfs.append(self._committed_rows(commit).filter(day_filter))
        dfs.append(
            self.spark.table(self.name)
            .filter(is_in_days(F.col("block_date"), table_days))
            .drop("block_date")
        )
        return reduce(DataFrame.unionByName, dfs)

    def read_between(self, first_day: date | None, last_day: date | None) -> DataFrame:
        """Read an inclusive date range. A None bound is open-ended; if both are None, all rows are returned."""
        if first_day is None and last_day is None:
            return self.read()
        start = first_day or date.min
        end = last_day or date.max
        return self.read({day for day in self.days() - {None} if start <= day <= end})

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read a superset of the target rows that share a timestamp with `df`, pruning files by timestamp range."""
        timestamp = F.col("block_timestamp")
        day_ranges = (
            df.filter(timestamp.isNotNull())
            .groupBy(block_date())
            .agg(F.min(timestamp), F.max(timestamp))
            .collect()
        )
        existing_df = self.read({day for day, _, _ in day_ranges})
        if not 0 < len(day_ranges) <= _MAX_PUSHDOWN_RANGES:
            return existing_df
        range_filters = [
            timestamp.between(timestamp_literal(start), timestamp_literal(end))
            for _, start, end in day_ranges
        ]
        return existing_df.filter(reduce(or_, range_filters))

    @contextmanager
    def change(self, receipt: str | None = None) -> Iterator[Transaction]:
        """Open a transaction. If the block commits it, the commit is applied to the table on exit.

        `receipt` is the transaction ID, which lets `has_applied` check after a restart whether it was committed.
        """
        commit_dir = self._commits / str(self.recover() + 1)
        buffer = ScratchSpace(
            self.spark, "load", parent=self.buffers, codec=HIGH_COMPRESSION_CODEC
        )
        try:
            yield Transaction(self, buffer, receipt or buffer.location.name, commit_dir)
        finally:
            commit = _Commit.read(commit_dir)
            if commit is not None and commit.buffer == buffer.location.name:
                self._apply(commit)
            buffer.remove()

    def has_applied(self, receipt: str) -> bool:
        """Return whether the transaction with this ID has been committed."""
        if not (self._receipts / receipt).exists():
            self.recover()
        return (self._receipts / receipt).exists()

    def days_changed_by(self, receipt: str) -> Days:
        """Return the days that the given transaction wrote or emptied, or an empty set if it was never committed."""
        return (
            _Commit(**(self._receipts / receipt).read_json()).days
            if self.has_applied(receipt)
            else set()
        )

    def recover(self) -> int:
        """Finish applying a transaction interrupted after its commit, and return the table version (commit count).

        That transaction's buffer is then unused and can be cleaned up. Blocks while another writer is applying it.
        """
        version = self._version()
        if commit := self._unfinished(version):
            self._apply(commit)
        return version

    def _declare(self) -> None:
        """Register the table in the catalog, under a temporary name until all existing partitions are recovered."""
        limits = self.limits
        location_exists = self.location.exists()
        name = (
            f"{self._namespace.name}.{generate_unique_name('draft')}"
            if location_exists
            else self.name
        )
        limited_columns = (
            get_length_limited_columns(TARGET_SCHEMA.names) if limits.max_chars else []
        )
        comments = dict.fromkeys(
            limited_columns, f"COMMENT '{_LIMIT_COMMENT.format(limits.max_chars)}'"
        )
        types = {
            column.name: column.dataType.simpleString() for column in limits.schema
        }
        columns = [
            f"{column} {data_type} {comments.get(column, '')}"
            for column, data_type in types.items()
        ]
        schema_ddl = (
            f"CREATE SCHEMA IF NOT EXISTS {self._namespace.name} LOCATION :place"
        )
        table_ddl = f"""
            CREATE TABLE IF NOT EXISTS {name} ({", ".join(columns)}, block_date DATE)
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression '{HIGH_COMPRESSION_CODEC}')
            PARTITIONED BY (block_date) LOCATION :place
        """
        self.spark.sql(schema_ddl, args={"place": self._namespace.uri})
        self.spark.sql(table_ddl, args={"place": self.location.create().uri})
        if location_exists:
            self.spark.catalog.recoverPartitions(name)
            # Dropping or renaming an external table does not affect its data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {self.name}")

    def _version(self) -> int:
        """Find the latest commit version by binary search, since a stream creates too many commits to list."""

        def is_unused(version: int) -> bool:
            return not (self._commits / str(version)).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def _unfinished(self, version: int) -> _Commit | None:
        """Return the commit if it is unapplied. Only the latest can be, as every transaction runs recovery first."""
        commit = _Commit.read(self._commits / str(version))
        return (
            None
            if commit is None or (self._receipts / commit.receipt).exists()
            else commit
        )

    def _committed_rows(self, commit: _Commit) -> DataFrame:
        """Return the rows that the overwritten or appended partitions will contain once the commit is applied."""
        buffer = self.buffers / commit.buffer
        schema = self.limits.schema
        folders = [buffer / table for table in commit.tables]
        folders += [
            root / partition
            for partition in commit.extended
            for root in (self.location, buffer / _APPENDED)
        ]
        paths = [
            folder.path
            for folder in folders
            if folder.name in commit.tables or folder.exists()
        ]
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )
        return df.filter(
            is_in_days(
                block_date(), _parse_partition_dates(commit.filled + commit.extended)
            )
        )

    def _apply(self, commit: _Commit) -> None:
        """Apply a commit to the table, unless another writer already has. Every step is idempotent.

        A lock serializes writers; otherwise a slow writer could apply this commit over a faster writer's next one.
        """
        with own_turn(self._commits / "turns" / commit.buffer):
            if (self._receipts / commit.receipt).exists():
                return
            if commit.filled:
                self._overwrite_days(self._committed_rows(commit))
            for day in _parse_partition_dates(commit.emptied):
                self._empty_day(day)
            if commit.extended:
                self._adopt_files(
                    self.buffers / commit.buffer / _APPENDED,
                    _parse_partition_dates(commit.extended),
                )
            (self._receipts / commit.receipt).write_json(asdict(commit))

    def _overwrite_days(self, df: DataFrame) -> None:
        _rebalance_by_day(df).write.insertInto(self.name, overwrite=True)

    def _empty_day(self, day: date | None) -> None:
        """Truncate and drop a partition explicitly, since a dynamic overwrite skips partitions with no input rows."""
        empty_df = create_empty_df(self.spark, TARGET_SCHEMA)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {_build_partition_clause(day)} SELECT * FROM {{rows}}",
            rows=empty_df,
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {_build_partition_clause(day)}"
        )

    def _adopt_files(self, folder: Location, days: Days) -> None:
        """Move staged files into their partitions. A file is only ever in one location, so none can be duplicated."""
        existing_partitions = {partition.name for partition in self.location.children()}
        for partition in folder.children():
            if partition.name in existing_partitions:
                files, partition_dir = (
                    partition.children(),
                    self.location / partition.name,
                )
                # On an object store a move is a copy, so run the moves in parallel.
                with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
                    list(
                        pool.map(
                            Location.move_to,
                            files,
                            [partition_dir / file.name for file in files],
                        )
                    )
            else:
                partition.move_to(self.location / partition.name)
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_build_partition_clause, days))}"
        )


class Transaction:
    """A transaction on the target, opened by `TargetTable.change`. It can be committed only once."""

    def __init__(
        self, target: TargetTable, buffer: ScratchSpace, receipt: str, place: Location
    ):
        self.target = target
        self.receipt = receipt
        self._buffer = buffer
        self._place = place
        self._laid_out: dict[DataFrame, Location] = {}
        self._wholes: dict[tuple[DataFrame, frozenset], DataFrame] = {}

    def ensure_unchallenged(self) -> None:
        """Raise `ConcurrentModificationError` early if a conflicting commit already exists."""
        if self._place.exists():
            raise self._overtaken()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the load buffer for the duration of the transaction."""
        return self._buffer.keep(df)

    def of_days(self, staged_df: DataFrame, days: Days) -> DataFrame:
        """Filter a result of `keep` to `days`. Replacing exactly these days with it avoids staging a second copy."""
        filtered_df = staged_df.filter(is_in_days(block_date(), days))
        self._wholes[filtered_df, frozenset(days)] = staged_df
        return filtered_df

    def lay_out(self, checked_df: DataFrame) -> DataFrame:
        """Stage checked rows in the table's partition layout, so that appending them only has to move files."""
        folder = self._buffer.location / generate_unique_name("days")
        df = _rebalance_by_day(checked_df, "fault")
        df.write.partitionBy("fault", "block_date").parquet(
            folder.path, compression=HIGH_COMPRESSION_CODEC
        )
        staged_df = (
            self.target.spark.read.schema(df.schema)
            .parquet(folder.path)
            .drop("block_date")
        )
        self._laid_out[staged_df] = folder / _VALID_ROWS_PARTITION
        return staged_df

    def replace_days(
        self, days: Days, *dfs: DataFrame, emptied: Iterable[date | None] = ()
    ) -> None:
        """Commit an overwrite of `days` from `dfs` and drop the `emptied` days. Each of `days` must have a row."""
        dfs = [self._wholes.get((df, frozenset(days)), df) for df in dfs]
        staged_dfs = [df for df in dfs if self._buffer.location_of(df)]
        unstaged_dfs = [
            df.select(TARGET_SCHEMA.names)
            for df in dfs
            if not self._buffer.location_of(df)
        ]
        if days and unstaged_dfs:
            staged_dfs.append(self.keep(reduce(DataFrame.unionByName, unstaged_dfs)))
        tables = [self._buffer.location_of(df).name for df in staged_dfs]
        self._commit(
            tables=tables,
            filled=_format_partition_names(days),
            emptied=_format_partition_names(emptied),
        )

    def append(self, df: DataFrame) -> None:
        """Commit an append of `df` as new files. The rows are written once, and no existing file is rewritten."""
        folder = self._buffer.location / _APPENDED
        if df in self._laid_out:
            self._laid_out[df].create().move_to(folder)
        else:
            _rebalance_by_day(df).write.partitionBy("block_date").parquet(
                folder.path, compression=HIGH_COMPRESSION_CODEC
            )
        self._commit(extended=[partition.name for partition in folder.children()])

    def _commit(self, **changes: list[str]) -> None:
        commit = _Commit(self.receipt, self._buffer.location.name, **changes)
        if not self._place.claim(_COMMIT_FILE, asdict(commit)):
            raise self._overtaken()

    def _overtaken(self) -> ConcurrentModificationError:
        return ConcurrentModificationError(
            f"another job has changed {self.target.name} since this change was opened"
        )


@dataclass(frozen=True)
class _Commit:
    """A commit record: the partitions to overwrite from the buffer's `tables`, to drop, and to append to."""

    receipt: str
    buffer: str
    tables: list[str] = field(default_factory=list)
    filled: list[str] = field(default_factory=list)
    emptied: list[str] = field(default_factory=list)
    extended: list[str] = field(default_factory=list)

    @property
    def days(self) -> Days:
        return _parse_partition_dates(self.filled + self.emptied + self.extended)

    @classmethod
    def read(cls, place: Location) -> _Commit | None:
        content = (place / _COMMIT_FILE).read_json()
        return None if content is None else cls(**content)


def collect_partition_dates(df: DataFrame) -> Days:
    """Collect the distinct partition dates in `df`. The result size is bounded by the number of days, not rows."""
    return {row.block_date for row in df.select(block_date()).distinct().collect()}


def validate_identifier(name: str) -> str:
    """A name becomes part of SQL statements and paths, so only plain identifiers pass."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name


def _rebalance_by_day(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Rebalance by date, so that a small day is written as one file and a large day is split across many tasks.

    Sorting by timestamp makes a block's rows compress well and lets timestamp filters skip most of a file.
    """
    dated_df = df.select(*TARGET_SCHEMA.names, *extra_columns, block_date())
    rebalanced_df = pack_hex_columns(dated_df).hint("rebalance", "block_date")
    return unpack_hex_columns(
        rebalanced_df.sortWithinPartitions(
            *extra_columns, "block_date", "block_timestamp"
        ),
        dated_df.schema,
    )


def _parse_partition_dates(partitions: Iterable[str]) -> Days:
    return {
        None if name == _NULL_PARTITION else as_date(name.partition("=")[2])
        for name in partitions
    }


def _format_partition_names(days: Iterable[date | None]) -> list[str]:
    return sorted(
        _NULL_PARTITION if day is None else f"block_date={day}" for day in days
    )


def _build_partition_clause(day: date | None) -> str:
    return (
        "PARTITION (block_date = NULL)"
        if day is None
        else f"PARTITION (block_date = DATE '{day}')"
    )
