"""Report and quarantine tables for rejected rows, skipped data and other job findings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tokenwharf.operators.merge import find_missing_rows
from tokenwharf.schemas import STAGING_SCHEMA, TEXT
from tokenwharf.sources.storage import Location, create_empty_df, generate_unique_name

QUARANTINE_SCHEMA = StructType(list(STAGING_SCHEMA)).add("misfit_column", TEXT)

log = logging.getLogger(__name__)


class ReportStore:
    """Named Parquet tables, each containing the latest report from one job."""

    def __init__(self, location: Location):
        self.location = location

    def write(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite the report and return a DataFrame backed by the written files."""
        stored_df = (self.location / name).write_table(report_df)
        log.info("wrote the report %s", (self.location / name).path)
        return stored_df

    def read(self, name: str) -> DataFrame:
        return self.location.spark.read.parquet((self.location / name).path)


class Quarantine:
    """Staged rows that exceed the target's type limits, each stored once in full with its `misfit_column`."""

    def __init__(self, location: Location):
        self.location = location

    def add(self, invalid_df: DataFrame) -> None:
        """Append only rows that are not already quarantined, so reruns and retries are idempotent."""
        if not invalid_df.isEmpty():
            (self.location / generate_unique_name("rows")).write_table(
                find_missing_rows(invalid_df, self.read())
            )

    def read(self) -> DataFrame:
        spark = self.location.spark
        paths = [batch_dir.path for batch_dir in self.location.children()]
        return (
            spark.read.schema(QUARANTINE_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(spark, QUARANTINE_SCHEMA)
        )
