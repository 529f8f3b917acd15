"""Entry points for running each job in a sandbox against a directory of input tables.

Every function takes a Spark session and the input directory, runs the job in its own sandbox, and returns the
job's output, read back from storage. The input directory is never modified.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenwharf.functions.days import Day
from tokenwharf.operators import listings, salvage
from tokenwharf.operators.admission import validate_staged, to_staged
from tokenwharf.plans import (
    catchup,
    lake_jobs,
    load,
    maintenance,
    modes,
    sync,
    widening,
)
from tokenwharf.plans.sandbox import (
    create_empty_sandbox,
    create_loaded_sandbox,
    create_sandbox,
    with_database,
)
from tokenwharf.plans.site import describe_target, set_up
from tokenwharf.sources.lake import LakeArchive
from tokenwharf.sources.tables import InputTables

# Default cutover date from the backfill to daily runs.
HANDOVER_DAY = date(2023, 5, 5)


def setup_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up over a target that already holds rows, and describe its columns as they then stand."""
    site = create_loaded_sandbox(spark, data_dir)
    set_up(site)
    return describe_target(site.target)


def load_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch into a database copy of the target and return that table."""
    site = create_sandbox(spark, data_dir)
    site = with_database(site, site.tables.loaded())
    load.load_database(site, validate_staged(site.tables.staged()))
    return site.database.read()


def widen_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after widening its column types and loading the dates that needed the wider types."""
    site = create_loaded_sandbox(spark, data_dir)
    widening.widen_target(site)
    return site.target.read()


def daily_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a catch-up over all source dates and return the outcome for each date."""
    return catchup.catch_up(create_loaded_sandbox(spark, data_dir))


def replace_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after loading the staged batch, replacing rows with matching timestamps."""
    return _run_staged_load(spark, data_dir, modes.replace_timestamps)


def replace_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after overwriting the date partitions covered by the staged batch."""
    return _run_staged_load(spark, data_dir, modes.replace_dates)


def append_only_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after appending the staged rows with new log keys."""
    return _run_staged_load(spark, data_dir, modes.append_new_log_keys)


def upsert_by_log_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after upserting the staged batch by transaction hash and log index."""
    return _run_staged_load(spark, data_dir, modes.upsert_log_keys)


def full_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into an empty target and return the loaded and quarantined rows in the staging schema."""
    site = create_empty_sandbox(spark, data_dir)
    sync.load_history(site)
    loaded_df = to_staged(site.target.read()).withColumn("destination", F.lit("target"))
    quarantined_df = site.quarantine.read().withColumn(
        "destination", F.lit("quarantine")
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after an incremental load that uses its latest timestamp as the watermark."""
    site = create_loaded_sandbox(spark, data_dir)
    sync.load_increment(site)
    return site.target.read()


def fill_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after backfilling the blocks that were missing entirely."""
    site = create_loaded_sandbox(spark, data_dir)
    sync.load_missing_blocks(site)
    return site.target.read()


def reload_changed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload and return the timestamps at which the target differs from a fresh extract."""
    return sync.reload_changed(create_loaded_sandbox(spark, data_dir))


def rebuild_target_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after rebuilding it from all files in the lake archive."""
    site = create_sandbox(spark, data_dir)
    lake_jobs.rebuild_target(site, LakeArchive(site.tables))
    return site.target.read()


def validate_lake_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived lake records that the target would reject, each with its rejection reason."""
    site = create_sandbox(spark, data_dir)
    return lake_jobs.validate_records(site, LakeArchive(site.tables)).drop(
        "csv_text", "last_line"
    )


def lake_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each archived lake file that no later file has superseded."""
    site = create_sandbox(spark, data_dir)
    return lake_jobs.trace_files(site, LakeArchive(site.tables))


def lake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived lake file was fully loaded into the target and therefore purged."""
    site = create_sandbox(spark, data_dir)
    return lake_jobs.purge_loaded_files(
        site, LakeArchive(site.tables), site.tables.loaded()
    ).verdicts


def compact_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after compaction."""
    site = create_loaded_sandbox(spark, data_dir)
    maintenance.compact(site)
    return site.target.read()


def repair_placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after replacing placeholder amounts with the source values."""
    site = create_loaded_sandbox(spark, data_dir)
    maintenance.repair_placeholders(site)
    return site.target.read()


def rollback_orphaned_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete blocks orphaned by a chain reorg from the target and return a report of them."""
    return maintenance.roll_back_orphans(create_loaded_sandbox(spark, data_dir))


def refresh_token_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after updating its rows with the latest token metadata."""
    site = create_loaded_sandbox(spark, data_dir)
    maintenance.refresh_metadata(site)
    return site.target.read()


def token_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the token metadata history, with the block range in which each version was valid."""
    site = create_sandbox(spark, data_dir)
    return site.reports.write(
        "token_metadata_history", listings.metadata_history(site.tables.tokens())
    )


def enrich_as_of_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid transfer, enriched with the token metadata as of its block."""
    tables = InputTables(spark, data_dir)
    return listings.enrich_as_of(tables.transfers(), tables.tokens())


def salvage_misspelt_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the transfers that the extract drops only because their token address is misspelt."""
    tables = InputTables(spark, data_dir)
    return salvage.recover_misspelt_transfers(tables.transfers(), tables.tokens())


def salvage_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover transfers from archived lake records in the legacy schema, which does not identify the token."""
    tables = InputTables(spark, data_dir)
    return salvage.recover_legacy_transfers(
        LakeArchive(tables).records(), tables.transfers(), tables.tokens()
    )


def _run_staged_load(
    spark: SparkSession, data_dir: str, mode: modes.LoadMode
) -> DataFrame:
    site = create_loaded_sandbox(spark, data_dir)
    load.load_staged(site, site.tables.staged(), mode=mode)
    return site.target.read()
