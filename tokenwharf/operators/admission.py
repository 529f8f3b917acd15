"""Cast rows to the target schema and flag the ones that fail validation.

A *validated* DataFrame has the 13 target columns plus `fault`, which is null for a valid row
and otherwise one of `quoting`, `field_count`, `too_long`, `bad_integer` and `bad_timestamp`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.csv_text import parse_fields, parse_integer, parse_timestamp
from tokenwharf.functions.limits import INTEGER_COLUMNS, NARROW_LIMITS, ColumnLimits
from tokenwharf.schemas import STAGING_SCHEMA, TARGET_SCHEMA


def parsed_fields(limits: ColumnLimits = NARROW_LIMITS) -> dict[str, Column]:
    """Return expressions that parse the integer and timestamp CSV fields. Unparseable values become null."""
    integers = {
        name: parse_integer(F.col(name), limits.integer) for name in INTEGER_COLUMNS
    }
    return integers | {"block_timestamp": parse_timestamp(F.col("block_timestamp"))}


def hash_bytes() -> Column:
    """Cast `transaction_hash` to binary. The target stores the string's UTF-8 bytes, not the decoded hex."""
    return F.col("transaction_hash").cast("binary").alias("transaction_hash")


def validate_staged(
    staged_df: DataFrame, limits: ColumnLimits = NARROW_LIMITS
) -> DataFrame:
    """Validate staging rows against the column limits and convert them to the target schema."""
    is_out_of_range = limits.is_oversize("log_index") | limits.is_oversize(
        "block_number"
    )
    fault = F.when(limits.too_long(STAGING_SCHEMA.names), "too_long").when(
        is_out_of_range, "bad_integer"
    )
    return to_target(staged_df.withColumn("fault", fault), limits)


def check_records(
    records_df: DataFrame, limits: ColumnLimits = NARROW_LIMITS
) -> DataFrame:
    """Parse and validate the raw CSV records in `csv_text`. The input columns come first in the result."""
    fields = F.col("fields")
    text_columns = [
        F.get(fields, index).alias(name)
        for index, name in enumerate(TARGET_SCHEMA.names)
    ]
    fault = F.when(fields.isNull(), "quoting").when(
        F.size(fields) != len(TARGET_SCHEMA), "field_count"
    )
    return validate_text_columns(
        with_fields(records_df).select(
            *records_df.columns, *text_columns, fault.alias("fault")
        ),
        limits,
    )


def validate_text_columns(
    text_df: DataFrame, limits: ColumnLimits = NARROW_LIMITS
) -> DataFrame:
    """Parse and validate the 13 target columns from strings, preserving any `fault` set while splitting the CSV."""
    parsed_columns = parsed_fields(limits)
    parse_failed = {
        name: text_df[name].isNotNull() & value.isNull()
        for name, value in parsed_columns.items()
    }
    fault = (
        F.when(text_df.fault.isNotNull(), text_df.fault)
        .when(limits.too_long(TARGET_SCHEMA.names), "too_long")
        .when(parse_failed["log_index"] | parse_failed["block_number"], "bad_integer")
        .when(parse_failed["block_timestamp"], "bad_timestamp")
    )
    return text_df.withColumns(
        {**parsed_columns, "transaction_hash": hash_bytes(), "fault": fault}
    )


def with_fields(records_df: DataFrame) -> DataFrame:
    """Split the raw CSV record in `csv_text` into a `fields` array, which is null if the quoting is malformed."""
    # Splitting inside a generator keeps a later filter from repeating the split for every field.
    return records_df.withColumn(
        "fields", F.explode(F.array(parse_fields(records_df.csv_text)))
    )


def split_valid_invalid(
    staged_df: DataFrame, limits: ColumnLimits = NARROW_LIMITS
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows in the target schema, and the invalid rows unchanged with `misfit_column` added."""
    invalid_column = limits.misfit_column()
    valid_df = to_target(staged_df.filter(invalid_column.isNull()), limits)
    return valid_df, staged_df.filter(invalid_column.isNotNull()).withColumn(
        "misfit_column", invalid_column
    )


def to_target(staged_df: DataFrame, limits: ColumnLimits = NARROW_LIMITS) -> DataFrame:
    """Convert staging rows to the target schema. Integers that overflow become null, so validate rows first."""
    narrowed_columns = {
        name: F.col(name).try_cast(limits.integer) for name in INTEGER_COLUMNS
    }
    return staged_df.withColumns(
        {**narrowed_columns, "transaction_hash": hash_bytes()}
    ).withColumnRenamed("eth_value", "value")


def to_staged(target_df: DataFrame) -> DataFrame:
    """Convert target rows to the staging schema. The conversion is lossless."""
    widened_columns = {
        name: F.col(name).cast(STAGING_SCHEMA[name].dataType)
        for name in [*INTEGER_COLUMNS, "transaction_hash"]
    }
    return target_df.withColumns(widened_columns).withColumnRenamed(
        "value", "eth_value"
    )
