"""Audit entry points. Each function takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tokenwharf.audits import feed, losses, target_state
from tokenwharf.plans.sandbox import create_sandbox
from tokenwharf.sources.tables import InputTables


def rejected_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine report of the source rows the extract drops, with the rule each failed."""
    sandbox = create_sandbox(spark, data_dir)
    rejected = losses.rejected_transfers(
        sandbox.tables.transfers(), sandbox.tables.tokens()
    )
    return sandbox.reports.write("rejected_transfers", rejected)


def extract_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the extract, per day."""
    tables = InputTables(spark, data_dir)
    return losses.extract_funnel(tables.transfers(), tables.tokens())


def unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted tokens, whose transfers are dropped, and suggest the likely intended address."""
    tables = InputTables(spark, data_dir)
    return losses.unknown_tokens(tables.transfers(), tables.tokens())


def token_metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens with conflicting metadata and count the extra rows each produces."""
    tables = InputTables(spark, data_dir)
    return losses.metadata_conflicts(tables.transfers(), tables.tokens())


def duplicate_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate log keys in the source and classify them as exact duplicates, forks or conflicts."""
    return feed.duplicate_log_keys(InputTables(spark, data_dir).transfers())


def block_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks with multiple hashes or timestamps, or with a shared or out-of-order timestamp."""
    return feed.inconsistent_blocks(InputTables(spark, data_dir).transfers())


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, lengths and oversize values for every column in both source tables."""
    tables = InputTables(spark, data_dir)
    return feed.source_profile(tables.transfers(), tables.tokens())


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's transfer count with the prior week's median and flag anomalies."""
    return feed.volume_alerts(InputTables(spark, data_dir).transfers())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten transfers per day."""
    return feed.daily_sample(InputTables(spark, data_dir).transfers())


def replace_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per day that loading the staged batch would delete, keep and delete without replacing."""
    tables = InputTables(spark, data_dir)
    return target_state.dry_run(tables.staged(), tables.loaded())


def replace_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net row changes from loading the staged batch, for syncing replicas of the target."""
    tables = InputTables(spark, data_dir)
    return target_state.change_feed(tables.staged(), tables.loaded())


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target's matched, missing, unexpected and duplicate rows per day against a fresh extract."""
    tables = InputTables(spark, data_dir)
    return target_state.reconcile(tables.transfers(), tables.tokens(), tables.loaded())


def target_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block ranges that were never loaded."""
    tables = InputTables(spark, data_dir)
    return target_state.coverage_gaps(
        tables.transfers(), tables.tokens(), tables.loaded()
    )


def target_day_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily row counts and checksums for comparing target replicas without transferring their rows."""
    return target_state.day_checksums(InputTables(spark, data_dir).loaded())
