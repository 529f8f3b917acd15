"""Readers for the two kinds of CSV in the lake.

An *export* is a directory of well-formed part files of bounded size, each read by a single task. A *delivery* is
a single plain file from an external producer, of any size and quality, read by many tasks in parallel.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenwharf.functions.csv_text import ends_in_quotes, split_records
from tokenwharf.operators.running import RunningAggregate, with_running_aggregates
from tokenwharf.schemas import TARGET_SCHEMA, TEXT, build_schema
from tokenwharf.sources.storage import materialize

_CHUNK_BITS = 14


def read_exported_fields(spark: SparkSession, export_dirs: list[str]) -> DataFrame:
    """Read exported records as string fields with the target's column names, plus each record's `file_name`."""
    raw_fields = spark.read.schema(
        build_schema(**dict.fromkeys(TARGET_SCHEMA.names, TEXT))
    ).csv(
        export_dirs,
        header=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        escape='"',
        charToEscapeQuoteEscaping='"',
        # Use a null sentinel that never occurs in the data, so only unquoted empty fields are read as null.
        nullValue=uuid.uuid4().hex,
    )
    return raw_fields.select(_folder_name(), "*")


def read_exported_records(spark: SparkSession, export_dirs: list[str]) -> DataFrame:
    """Read raw CSV records from exports without a shuffle."""
    part_files = spark.read.text(export_dirs, wholetext=True)
    records = part_files.select(
        _folder_name(), F.explode(split_records(part_files.value)).alias("csv_text")
    )
    return records.select(F.monotonically_increasing_id().alias("record_id"), "*")


def read_delivered_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read raw CSV records of any length from deliveries. Each spans line numbers `record_id` through `last_line`.

    A record ends at a line break outside quoted fields. A record with an unterminated quote extends to the end of
    its file, but its text holds only the first line, which shows the malformed quoting. Spark's CSV reader is
    unsuitable: it repairs malformed quoting, skips blank lines, and reads a multiline CSV file in a single task.
    """
    line_number = F.col("line")
    is_continuation = F.col("starts_in_quotes")
    has_open_quote = F.col("ends_in_quotes")
    lines = _with_running_aggregates_per_file(
        _with_quote_states(_read_lines_with_position(spark, paths)),
        record_id=RunningAggregate(
            "max", F.when(~is_continuation, line_number), "through"
        ),
        next_closing=RunningAggregate(
            "min", F.when(~has_open_quote, line_number), "after"
        ),
        file_end=RunningAggregate("max", line_number, "after"),
    )
    is_unterminated = has_open_quote & F.isnull("next_closing")
    last_line = F.max(
        F.when(is_unterminated, F.coalesce("file_end", line_number)).otherwise(
            line_number
        )
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line", "value")))["value"], "\n"
    )
    return (
        lines.filter(~(is_unterminated & is_continuation))
        .groupBy("record_id", "file_name")
        .agg(
            F.regexp_replace(record_text, r"\r\z", "").alias("csv_text"),
            last_line.alias("last_line"),
        )
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's number and its `starts_in_quotes` and `ends_in_quotes` flags.

    A line either preserves the incoming quote state, toggles it, or resets it to a fixed value. The current state
    is therefore the one set by the most recent resetting line, inverted once for each toggling line since.
    """
    open_from_outside = F.col("open_from_outside")
    open_from_inside = F.col("open_from_inside")
    toggle_count = RunningAggregate(
        "sum", (open_from_outside & ~open_from_inside).cast("int"), "before"
    )
    numbered_lines = _with_running_aggregates_per_file(
        lines, line=RunningAggregate("sum", F.lit(1), "through"), flips=toggle_count
    )
    is_toggled = F.col("flips") % 2 == 1
    reset_state = F.when(
        open_from_outside == open_from_inside,
        F.struct("line", (open_from_outside != is_toggled).alias("unflipped")),
    )
    lines_with_last_reset = _with_running_aggregates_per_file(
        numbered_lines, anchor=RunningAggregate("max", reset_state, "before")
    )
    start_state = F.coalesce("anchor.unflipped", F.lit(False)) != is_toggled
    end_state = F.when(start_state, open_from_inside).otherwise(open_from_outside)
    return lines_with_last_reset.withColumns(
        {"starts_in_quotes": start_state, "ends_in_quotes": end_state}
    )


def _with_running_aggregates_per_file(
    lines: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    return with_running_aggregates(
        lines, ["file_name"], "place", _CHUNK_BITS, **aggregates
    )


def _read_lines_with_position(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines with a position (`place`) that increases monotonically within each file.

    The result is materialized because input splits can differ between reads.
    """
    lines = spark.read.text(paths, lineSep="\n").select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("id"),
        "value",
    )
    row_number_in_split = F.row_number().over(
        Window.partitionBy("file_name", "file_block_start").orderBy("id")
    )
    lines_with_position = lines.select(
        "file_name",
        "value",
        # A split of n bytes has at most n + 1 lines, so doubling the offset keeps positions unique across splits.
        (2 * lines.file_block_start + row_number_in_split).alias("place"),
        ends_in_quotes(lines.value, starts_in_quotes=False).alias("open_from_outside"),
        ends_in_quotes(lines.value, starts_in_quotes=True).alias("open_from_inside"),
    )
    # All running aggregates reuse this partitioning.
    return materialize(lines_with_position).repartition(
        "file_name", F.shiftright("place", _CHUNK_BITS)
    )


def _folder_name() -> Column:
    return F.element_at(F.split("_metadata.file_path", "/"), -2).alias("file_name")
