"""Data lake of headerless `token_transfers_<suffix>.csv` files, with a listing of their arrival times."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tokenwharf.functions.csv_text import format_record
from tokenwharf.functions.days import block_date
from tokenwharf.functions.hex_text import pack_hex_columns, unpack_hex_columns
from tokenwharf.functions.limits import NARROW_LIMITS, ColumnLimits
from tokenwharf.operators.admission import check_records, validate_text_columns
from tokenwharf.schemas import LAKE_FILES_SCHEMA, LAKE_RECORDS_SCHEMA, STAGING_SCHEMA
from tokenwharf.sources.csv_files import (
    read_delivered_records,
    read_exported_fields,
    read_exported_records,
)
from tokenwharf.sources.staging import validate_suffix
from tokenwharf.sources.storage import (
    Location,
    ScratchSpace,
    create_empty_df,
    generate_unique_name,
)
from tokenwharf.sources.tables import InputTables

_PREFIX, _EXTENSION = "token_transfers_", ".csv"
_MANIFEST_FILE = "_seal.json"
# Part files with quoted newlines are not splittable, so limit each to about 80 MB.
_RECORDS_PER_PART_FILE = 200_000


def file_name(suffix: str) -> str:
    """Return the lake file name for a run. The suffix is the run date or `backfill`."""
    return _PREFIX + validate_suffix(suffix) + _EXTENSION


class IncompleteExportError(Exception):
    """Raised when an export is missing, partially written, or does not match its manifest's record count."""


class LakeSource(Protocol):
    """Interface for jobs that read from a lake."""

    def listing(self) -> DataFrame:
        """Return one row per file, with `file_name` and `written_at`."""

    def arrivals(self) -> DataFrame:
        """Return the file listing as a streaming DataFrame."""

    def records(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read raw records (`record_id`, `file_name`, `csv_text`) from the given files (default: all)."""

    def read(
        self, file_names: Sequence[str], limits: ColumnLimits = NARROW_LIMITS
    ) -> DataFrame:
        """Read the given files as validated target rows with a `file_name` column."""

    def bad_records(
        self, file_names: Sequence[str] | None, limits: ColumnLimits
    ) -> DataFrame:
        """Return the raw records a load would reject, with the `reason` and, for plain CSV files, `last_line`."""

    def verify(self, counts: Mapping[str, int]) -> None:
        """Raise `IncompleteExportError` if a file's count differs from the number of records written to it."""


class Lake:
    """A lake backed by a directory.

    An export is a directory of part files written in parallel. It is only complete once it has a manifest
    with its record count, so partial exports are never read. External producers may also deliver plain
    CSV files that follow the same naming convention.
    """

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location
        self._notices = location / "listing"

    def create(self) -> None:
        self._notices.create()

    def export(
        self, suffix: str, staged_df: DataFrame, batch_id: str | None = None
    ) -> str:
        """Export a materialized batch, overwriting any previous export for `suffix`, and return the file name."""
        name = file_name(suffix)
        self._write(staged_df.select(format_record(STAGING_SCHEMA))).text(
            self._file(name).path
        )
        (self._file(name) / _MANIFEST_FILE).write_json(
            {"records": staged_df.count(), "batch_id": batch_id}
        )
        self.announce([name])
        return name

    def export_days(self, staged_df: DataFrame) -> list[str]:
        """Export a materialized batch as one lake file per day and return the file names.

        A single Spark job writes all days. Previously exported days are then copied over their existing files.
        """
        counts = dict(staged_df.groupBy(block_date()).count().collect())
        with ScratchSpace(self.spark, "export", parent=self.location) as scratch:
            packed_df = pack_hex_columns(
                staged_df.select(*STAGING_SCHEMA.names, block_date())
            ).hint("rebalance", "block_date")
            csv_df = unpack_hex_columns(packed_df, STAGING_SCHEMA).select(
                format_record(STAGING_SCHEMA), "block_date"
            )
            self._write(csv_df).partitionBy("block_date").text(
                (scratch.location / "days").path
            )
            for day, record_count in counts.items():
                partition, file = (
                    scratch.location / f"days/block_date={day}",
                    self._file(file_name(str(day))),
                )
                if file.exists():
                    self._write(
                        read_exported_records(self.spark, [partition.path]).select(
                            "csv_text"
                        )
                    ).text(file.path)
                else:
                    partition.move_to(file)
                (file / _MANIFEST_FILE).write_json(
                    {"records": record_count, "batch_id": None}
                )
        file_names = sorted(file_name(str(day)) for day in counts)
        self.announce(file_names)
        return file_names

    def announce(self, file_names: Sequence[str]) -> None:
        """Register files in the listing with the current timestamp.

        Exports are registered automatically; external deliveries require an explicit call.
        """
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        listing_file = self._notices / f"{generate_unique_name('notice')}.json"
        listing_file.write_json(
            [
                {"file_name": self._file(name).name, "written_at": now}
                for name in file_names
            ]
        )

    def holds_batch(self, suffix: str, batch_id: str) -> bool:
        """Return whether the file for `suffix` is a complete export of the given batch."""
        manifest = (self._file(file_name(suffix)) / _MANIFEST_FILE).read_json()
        return manifest is not None and manifest["batch_id"] == batch_id

    def listing(self) -> DataFrame:
        """Return the latest arrival of each file, excluding files that no longer exist."""
        arrivals_df = self.spark.read.schema(LAKE_FILES_SCHEMA).json(self._notices.path)
        return get_latest_arrivals(
            arrivals_df.filter(
                arrivals_df.file_name.isin(
                    [file.name for file in self.location.children()]
                )
            )
        )

    def arrivals(self) -> DataFrame:
        return self.spark.readStream.schema(LAKE_FILES_SCHEMA).json(self._notices.path)

    def records(self, file_names: Sequence[str] | None = None) -> DataFrame:
        exports, deliveries = self._complete_files(
            collect_file_names(self.listing()) if file_names is None else file_names
        )
        records_df = self._exported_records(exports)
        return (
            records_df.union(
                read_delivered_records(self.spark, deliveries).drop("last_line")
            )
            if deliveries
            else records_df
        )

    def read(
        self, file_names: Sequence[str], limits: ColumnLimits = NARROW_LIMITS
    ) -> DataFrame:
        """Read and validate the given files.

        Exports are known to be well formed and use Spark's CSV reader; external deliveries are parsed strictly.
        """
        exports, deliveries = self._complete_files(file_names)
        if not exports:
            return _validate_records(self.records(file_names), limits)
        df = validate_text_columns(
            read_exported_fields(self.spark, exports).withColumn(
                "fault", F.lit(None).cast("string")
            ),
            limits,
        )
        if deliveries:
            df = df.unionByName(
                _validate_records(
                    read_delivered_records(self.spark, deliveries), limits
                )
            )
        return df

    def bad_records(
        self, file_names: Sequence[str] | None, limits: ColumnLimits
    ) -> DataFrame:
        exports, deliveries = self._complete_files(
            collect_file_names(self.listing()) if file_names is None else file_names
        )
        invalid_df = _find_bad_records(self._exported_records(exports), limits)
        if deliveries:
            invalid_df = invalid_df.union(
                _find_bad_records(
                    read_delivered_records(self.spark, deliveries),
                    limits,
                    F.col("last_line"),
                )
            )
        return invalid_df

    def verify(self, counts: Mapping[str, int]) -> None:
        for name, record_count in counts.items():
            manifest = (self._file(name) / _MANIFEST_FILE).read_json()
            if manifest is not None and manifest["records"] != record_count:
                raise IncompleteExportError(
                    f"{name} was written with {manifest['records']} records, but {record_count} were read"
                )

    def _exported_records(self, paths: list[str]) -> DataFrame:
        return (
            read_exported_records(self.spark, paths)
            if paths
            else create_empty_df(self.spark, LAKE_RECORDS_SCHEMA)
        )

    def _file(self, name: str) -> Location:
        if name != file_name(name.removeprefix(_PREFIX).removesuffix(_EXTENSION)):
            raise ValueError(f"{name!r} is not the name of a lake file")
        return self.location / name

    def _complete_files(self, file_names: Sequence[str]) -> tuple[list[str], list[str]]:
        """Return the export paths and plain CSV file paths. Raise if any file is missing or incomplete."""
        exports, deliveries = [], []
        for file in map(self._file, file_names):
            if file.is_file():
                deliveries.append(file.path)
            elif (file / _MANIFEST_FILE).exists():
                exports.append(file.path)
            else:
                raise IncompleteExportError(f"the lake holds no complete {file.name}")
        return exports, deliveries

    @staticmethod
    def _write(csv_df: DataFrame) -> DataFrameWriter:
        return csv_df.write.mode("overwrite").option(
            "maxRecordsPerFile", _RECORDS_PER_PART_FILE
        )


@dataclass(frozen=True)
class LakeArchive:
    """A lake backed by two tables: `lake_files` and `lake_records` (one row per CSV record)."""

    tables: InputTables

    def listing(self) -> DataFrame:
        return self.tables.read("lake_files")

    def arrivals(self) -> DataFrame:
        return self.tables.stream("lake_files")

    def records(self, file_names: Sequence[str] | None = None) -> DataFrame:
        records_df = self.tables.read("lake_records")
        return (
            records_df
            if file_names is None
            else records_df.filter(records_df.file_name.isin(list(file_names)))
        )

    def read(
        self, file_names: Sequence[str], limits: ColumnLimits = NARROW_LIMITS
    ) -> DataFrame:
        return _validate_records(self.records(file_names), limits)

    def bad_records(
        self, file_names: Sequence[str] | None, limits: ColumnLimits
    ) -> DataFrame:
        return _find_bad_records(self.records(file_names), limits)

    def verify(self, counts: Mapping[str, int]) -> None:
        """No-op: a table-backed lake has no export part files that could go missing."""


def get_latest_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Return the latest write timestamp for each file."""
    return arrivals_df.groupBy("file_name").agg(F.max("written_at").alias("written_at"))


def collect_file_names(listing_df: DataFrame) -> list[str]:
    """Return the sorted file names. The listing has only one row per run, so it is safe to collect."""
    return sorted(row.file_name for row in listing_df.select("file_name").collect())


def _validate_records(records_df: DataFrame, limits: ColumnLimits) -> DataFrame:
    return check_records(records_df, limits).drop("record_id", "csv_text", "last_line")


def _find_bad_records(
    records_df: DataFrame, limits: ColumnLimits, last_line: Column | None = None
) -> DataFrame:
    invalid_df = check_records(records_df, limits).filter(F.isnotnull("fault"))
    return invalid_df.select(
        *LAKE_RECORDS_SCHEMA.names,
        F.lit(last_line).cast("long").alias("last_line"),
        invalid_df.fault.alias("reason"),
    )
