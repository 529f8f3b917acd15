"""Deployment configuration: the locations of the sources, staging area, lake, target and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenwharf.schemas import BYTES, INT32, INT64, TEXT, TIMESTAMP
from tokenwharf.sources.database import ConnectionConfig, DatabaseTarget
from tokenwharf.sources.lake import Lake
from tokenwharf.sources.reports import Quarantine, ReportStore
from tokenwharf.sources.staging import StagingArea
from tokenwharf.sources.storage import Location
from tokenwharf.sources.tables import InputTables
from tokenwharf.sources.target import TargetTable

_TYPE_NAMES = {
    TEXT: "text",
    BYTES: "bytes",
    INT32: "int32",
    INT64: "int64",
    TIMESTAMP: "timestamp",
}


@dataclass(frozen=True)
class Site:
    """A single deployment. Jobs write everything under `root`, except for the lake when `lake_path` is set.

    If `connection` is set, runs and loads also write their batch to that database, under the same table name.
    """

    tables: InputTables
    root: str
    namespace: str = "chain"
    table: str = "token_transfers"
    lake_path: str | None = None
    connection: ConnectionConfig | None = None
    retry_delay_seconds: float = 300

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def folder(self, name: str) -> Location:
        return Location(self.spark, self.root) / name

    @property
    def staging(self) -> StagingArea:
        return StagingArea(self.folder("staging"))

    @property
    def lake(self) -> Lake:
        return Lake(
            Location(self.spark, self.lake_path)
            if self.lake_path
            else self.folder("lake")
        )

    @property
    def target(self) -> TargetTable:
        return TargetTable(self.folder("warehouse"), self.namespace, self.table)

    @property
    def database(self) -> DatabaseTarget:
        if self.connection is None:
            raise ValueError("the site has no database connection")
        return DatabaseTarget(self.spark, self.connection, self.namespace, self.table)

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.folder("quarantine"))

    @property
    def reports(self) -> ReportStore:
        return ReportStore(self.folder("reports"))


def set_up(site: Site) -> None:
    """Create the lake directory, namespace and target if they do not exist, leaving existing ones unchanged."""
    site.lake.create()
    site.target.create()
    if site.connection is not None:
        site.database.create()


def describe_target(target: TargetTable) -> DataFrame:
    """Return one row per target column with its position, data type, length limit and non-null count."""
    target_df = target.read()
    limits = target.max_chars()
    column_stats = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.name).alias("column_name"),
            F.lit(_TYPE_NAMES[field.dataType]).alias("kind"),
            F.lit(limits.get(field.name)).cast("int").alias("max_chars"),
            F.count(field.name).alias("filled_rows"),
        )
        for ordinal, field in enumerate(target_df.schema, start=1)
    ]
    return target_df.agg(F.array(column_stats).alias("columns")).select(
        F.inline("columns")
    )
