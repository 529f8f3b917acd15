"""Individual pipeline steps, for debugging where a row is modified or dropped.

Each function takes a Spark session and a directory of input tables, and calls the same code as the jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from tokenwharf.functions.days import Day
from tokenwharf.functions.rules import is_complete, is_positive, has_hex_prefix
from tokenwharf.operators.admission import validate_staged
from tokenwharf.operators.extract import (
    enrich,
    extract,
    token_versions,
    filter_valid_transfers,
)
from tokenwharf.operators.merge import distinct_keys, filter_by_keys, unmatched_rows
from tokenwharf.plans.load import load_staged
from tokenwharf.plans.queries import HANDOVER_DAY
from tokenwharf.plans.runs import BACKFILL, HISTORY_START, TRIAL_LIMIT
from tokenwharf.plans.sandbox import create_loaded_sandbox, create_sandbox
from tokenwharf.sources.lake import LakeArchive, collect_file_names
from tokenwharf.sources.tables import InputTables


def scan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source transfers, cast to their declared schema."""
    return InputTables(spark, data_dir).transfers()


def scan_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source tokens, cast to their declared schema."""
    return InputTables(spark, data_dir).tokens()


def filter_day(spark: SparkSession, data_dir: str, ds: Day = HANDOVER_DAY) -> DataFrame:
    """Return the source rows read by the daily run for `ds`."""
    return InputTables(spark, data_dir).transfers(ds, ds)


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: Day = HISTORY_START,
    ds: Day = HANDOVER_DAY,
) -> DataFrame:
    """Return the source rows read by a backfill from `start_date` through `ds`."""
    return InputTables(spark, data_dir).transfers(start_date, ds)


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows with no nulls in required columns."""
    return InputTables(spark, data_dir).transfers().filter(is_complete())


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows whose token address starts with `0x`."""
    return InputTables(spark, data_dir).transfers().filter(has_hex_prefix())


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows with a positive block number and log index."""
    return InputTables(spark, data_dir).transfers().filter(is_positive())


def extract_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that pass all validation rules, including duplicates."""
    return filter_valid_transfers(InputTables(spark, data_dir).transfers())


def enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid transfers to each version of their token's metadata, in the staging schema, keeping duplicates."""
    tables = InputTables(spark, data_dir)
    return enrich(
        filter_valid_transfers(tables.transfers()), token_versions(tables.tokens())
    )


def dedup_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated extract for all dates, as it would be staged."""
    tables = InputTables(spark, data_dir)
    return extract(tables.transfers(), tables.tokens())


def extract_limit(
    spark: SparkSession, data_dir: str, query_limit: int = TRIAL_LIMIT
) -> DataFrame:
    """Return the rows of the full extract that a trial run would select."""
    tables = InputTables(spark, data_dir)
    return extract(tables.transfers(), tables.tokens(), limit=query_limit)


def load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged batch to the target schema, with each invalid row's validation error in `fault`."""
    return validate_staged(InputTables(spark, data_dir).staged())


def lake_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged batch to the lake and read it back, giving the same result as `load_typed`."""
    site = create_sandbox(spark, data_dir)
    return site.lake.read([site.lake.export(BACKFILL, site.tables.staged())]).drop(
        "file_name"
    )


def lake_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from all archived lake files, cast to the target schema."""
    lake = LakeArchive(InputTables(spark, data_dir))
    validated = lake.read(collect_file_names(lake.listing()))
    return validated.filter(validated.fault.isNull()).drop("fault")


def replace_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct timestamps that the staged batch replaces."""
    return distinct_keys(InputTables(spark, data_dir).staged())


def replace_delete_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows that loading the staged batch would delete."""
    return filter_by_keys(
        InputTables(spark, data_dir).loaded(), replace_keys(spark, data_dir)
    )


def replace_keep_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows that loading the staged batch would retain."""
    return unmatched_rows(
        InputTables(spark, data_dir).loaded(), replace_keys(spark, data_dir)
    )


def replace_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch twice to simulate a rerun, and return the target."""
    site = create_loaded_sandbox(spark, data_dir)
    for _ in range(2):
        load_staged(site, site.tables.staged())
    return site.target.read()
