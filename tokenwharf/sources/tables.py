"""Readers that load the input tables and cast them to their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from tokenwharf import schemas
from tokenwharf.functions.days import (
    EPOCH,
    Day,
    date_literal,
    in_date_range,
    timestamp_literal,
)

TABLE_SCHEMAS = {
    "token_transfers": schemas.TRANSFERS_SCHEMA,
    "tokens": schemas.TOKENS_SCHEMA,
    "token_labels": schemas.TOKEN_LABELS_SCHEMA,
    "staged_transfers": schemas.STAGING_SCHEMA,
    "loaded_transfers": schemas.TARGET_SCHEMA,
    "mirrored_transfers": schemas.TARGET_SCHEMA,
    "lake_files": schemas.LAKE_FILES_SCHEMA,
    "lake_records": schemas.LAKE_RECORDS_SCHEMA,
}

_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")
_BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class ExternalTable:
    """An input table read from the catalog or from any Spark data source, such as a warehouse."""

    table: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.options(**self.options)
        return (
            reader.table(self.table)
            if self.table
            else reader.format(self.format).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.options(**self.options)
        if self.table:
            return reader.table(self.table)
        # Streaming file sources require an explicit schema, so infer it from the existing files.
        return reader.format(self.format).load(
            schema=self.read(spark).schema if self.format in _FILE_FORMATS else None
        )


@dataclass(frozen=True)
class InputTables:
    """Input tables, read from `<folder>/<name>.parquet` unless overridden in `external`."""

    spark: SparkSession
    folder: str
    external: Mapping[str, ExternalTable] = field(default_factory=dict)
    _schemas: dict[str, StructType] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, name: str) -> DataFrame:
        return conform_to_schema(self._as_stored(name), TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream, splitting any file backlog into micro-batches sized for the cluster."""
        if name in self.external:
            return conform_to_schema(
                self.external[name].stream(self.spark), TABLE_SCHEMAS[name]
            )
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(self._stored_schema(name)).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The braces turn the path into a glob, so the file source accepts a single file as well as a directory.
        return conform_to_schema(
            reader.parquet(f"{self.folder}/{{{name}.parquet}}"), TABLE_SCHEMAS[name]
        )

    def transfers(
        self, first_day: Day | None = None, last_day: Day | None = None
    ) -> DataFrame:
        """Read the raw on-chain transfer log, optionally filtered to a date range.

        Filters use the source's `block_date` partitions, if present, and its native timestamp type
        to enable partition pruning and predicate pushdown.
        """
        df = self._as_stored("token_transfers")
        if first_day is None and last_day is None:
            return conform_to_schema(df, schemas.TRANSFERS_SCHEMA)
        if "block_date" in df.columns:
            start_date = date_literal(first_day or date.min)
            end_date = date_literal(last_day or date.max)
            df = df.filter(df.block_date.between(start_date, end_date))
        if df.schema["block_timestamp"].dataType == TimestampType():
            df = df.filter(in_date_range(first_day, last_day, zoned=True))
        return conform_to_schema(df, schemas.TRANSFERS_SCHEMA).filter(
            in_date_range(first_day, last_day)
        )

    def tokens(self) -> DataFrame:
        """Read token metadata, with one row per token listing."""
        return self.read("tokens")

    def labels(self) -> DataFrame:
        """Read spam labels, which cover only a subset of tokens."""
        return self.read("token_labels")

    def staged(self) -> DataFrame:
        """Read a snapshot of a staged batch."""
        return self.read("staged_transfers")

    def loaded(self) -> DataFrame:
        """Read a snapshot of the target table."""
        return self.read("loaded_transfers")

    def _as_stored(self, name: str) -> DataFrame:
        if name in self.external:
            return self.external[name].read(self.spark)
        return self.spark.read.schema(self._stored_schema(name)).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _stored_schema(self, name: str) -> StructType:
        """Infer and cache the schema of the table's files. Fall back to the declared schema if there are none."""
        if name not in self._schemas:
            try:
                # Corrupt files are only ignored when inferring the schema from a footer; reading them still fails.
                df = self.spark.read.option("ignoreCorruptFiles", True).parquet(
                    f"{self.folder}/{name}.parquet"
                )
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                return TABLE_SCHEMAS[name]
            self._schemas[name] = df.schema
        return self._schemas[name]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name and cast them to match `schema`. Invalid or lossy casts raise an error."""
    if df.schema == schema:
        return df
    df = df.select(schema.names)
    return df.select(
        [
            _strict_cast(column.name, df.schema[column.name].dataType, column.dataType)
            for column in schema
        ]
    )


def _strict_cast(name: str, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column, raising instead of introducing nulls or truncating fractions, regardless of ANSI mode."""
    column = F.col(name)
    if source_type == TimestampType():
        # A plain cast would use the session time zone instead of UTC.
        return (
            F.timestamp_add(
                "MICROSECOND", F.unix_micros(column), timestamp_literal(EPOCH)
            )
            .cast(target_type)
            .alias(name)
        )
    cast_column = column.cast(target_type)
    if target_type in (source_type, StringType()) or (
        isinstance(source_type, IntegralType) and target_type == schemas.INT64
    ):
        return cast_column.alias(name)
    is_lossy = column.isNotNull() & (
        cast_column.isNull() | column.try_cast(target_type).isNull()
    )
    if isinstance(source_type, FractionalType):
        is_lossy |= cast_column != column
    error_message = F.concat(
        F.lit(f"{name} is no {target_type.simpleString()}: "), column.cast("string")
    )
    return (
        F.when(is_lossy, F.raise_error(error_message))
        .otherwise(cast_column)
        .alias(name)
    )
