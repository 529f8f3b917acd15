"""Staging tables that materialize each run's batch so the extract is computed only once."""

import re

from pyspark.sql import DataFrame

from tokenwharf.schemas import STAGING_SCHEMA
from tokenwharf.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    Location,
    generate_unique_name,
)

_BATCH_FILE = "_batch.json"


class StagingArea:
    """One Parquet table per run suffix, so that concurrent runs do not overwrite each other."""

    def __init__(self, location: Location):
        self.location = location

    def replace(self, suffix: str, batch_df: DataFrame) -> DataFrame:
        """Overwrite the staging table for `suffix` with `batch_df` and return the staged rows."""
        table = self._table(suffix)
        staged_df = table.write_table(
            batch_df.select(STAGING_SCHEMA.names), codec=HIGH_COMPRESSION_CODEC
        )
        (table / _BATCH_FILE).write_json(generate_unique_name("batch"))
        return staged_df

    def batch_id(self, suffix: str) -> str:
        """Return the staged batch's ID, which a restarted run uses to identify completed steps."""
        batch_id = (self._table(suffix) / _BATCH_FILE).read_json()
        if batch_id is None:
            raise FileNotFoundError(f"no complete batch is staged for {suffix!r}")
        return batch_id

    def read(self, suffix: str) -> DataFrame:
        """Read the staged batch. Raise `FileNotFoundError` if it is missing or partially written."""
        self.batch_id(suffix)
        return self.location.spark.read.schema(STAGING_SCHEMA).parquet(
            self._table(suffix).path
        )

    def _table(self, suffix: str) -> Location:
        return self.location / f"transfers_{validate_suffix(suffix)}"


def validate_suffix(suffix: str) -> str:
    """Validate and return `suffix`. It is used in paths, so it must not contain separators or glob characters."""
    if not re.fullmatch(r"[\w-]+", suffix, re.ASCII):
        raise ValueError(
            f"a suffix consists of letters, digits, '_' and '-', unlike {suffix!r}"
        )
    return suffix
