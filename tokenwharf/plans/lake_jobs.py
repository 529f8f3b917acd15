"""Lake-wide jobs: replay files, find invalid records and evaluate file retention.

Jobs use the site's own lake unless they are given another one, such as an archive.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import Days
from tokenwharf.functions.totals import sum_where
from tokenwharf.operators.admission import check_records
from tokenwharf.operators.merge import keep_latest_file_rows, filter_by_keys
from tokenwharf.plans.load import summarize_by
from tokenwharf.plans.modes import replace_timestamps
from tokenwharf.plans.site import Site
from tokenwharf.schemas import LAKE_RECORDS_SCHEMA, TARGET_SCHEMA
from tokenwharf.sources.lake import LakeSource, collect_file_names
from tokenwharf.sources.storage import Location, ScratchSpace
from tokenwharf.sources.target import Transaction, collect_partition_dates

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionResult:
    """The retention decision for each lake file, and the Parquet archive of the retained files' raw records."""

    verdicts: DataFrame
    archive: Location

    def kept_records(self) -> DataFrame:
        return (
            self.archive.spark.read.schema(LAKE_RECORDS_SCHEMA)
            .parquet(self.archive.path)
            .select(LAKE_RECORDS_SCHEMA.names)
        )


def rebuild_target(site: Site, lake: LakeSource | None = None) -> None:
    """Rebuild the target as if all lake files were loaded into an empty table in export order.

    Files with any invalid record are skipped entirely and listed in the `skipped_files` report.
    """
    lake = lake or site.lake
    site.target.create()
    with site.target.change() as transaction:
        replayed_df, days = _replay_files(
            site, transaction, lake, lake.listing(), "skipped_files"
        )
        if existing_days := site.target.days():
            transaction.replace_days(days, replayed_df, emptied=existing_days - days)
        else:
            transaction.append(replayed_df)


def load_files(
    site: Site, lake: LakeSource, listing_df: DataFrame, receipt: str
) -> None:
    """Load the listed files as if sequentially, in a single transaction with `receipt` as its idempotency key."""
    if site.target.has_applied(receipt):
        return
    with site.target.change(receipt) as transaction:
        replace_timestamps(
            transaction,
            *_replay_files(
                site, transaction, lake, listing_df, f"skipped_files_{receipt}"
            ),
        )


def validate_records(site: Site, lake: LakeSource | None = None) -> DataFrame:
    """Quarantine every record that would cause its file to be rejected, in the `bad_lake_records` report."""
    return site.reports.write(
        "bad_lake_records", (lake or site.lake).bad_records(None, site.target.limits)
    )


def trace_files(site: Site, lake: LakeSource | None = None) -> DataFrame:
    """Write the `lake_file_lineage` report, showing how many records each lake file would contribute to a rebuild.

    A file with an invalid record contributes none. Otherwise, a record is superseded if a later file has its timestamp.
    """
    lake = lake or site.lake
    listing_df = lake.listing()
    with ScratchSpace(site.spark, "lineage") as scratch:
        timestamp_counts_df = scratch.keep(
            lake.read(collect_file_names(listing_df), site.target.limits)
            .groupBy("file_name", "block_timestamp")
            .agg(F.count("*").alias("records"), F.count("fault").alias("bad_records"))
        )
        file_counts_df = timestamp_counts_df.groupBy("file_name").agg(
            *[F.sum(name).alias(name) for name in ("records", "bad_records")]
        )
        loadable_df = filter_by_keys(
            timestamp_counts_df,
            file_counts_df.filter(file_counts_df.bad_records == 0).select("file_name"),
        )
        effective_counts_df = (
            keep_latest_file_rows(loadable_df, listing_df)
            .groupBy("file_name")
            .agg(F.sum("records").alias("effective_records"))
        )
        lineage_df = (
            listing_df.join(file_counts_df, "file_name", "left")
            .join(effective_counts_df, "file_name", "left")
            .fillna(0)
        )
        return site.reports.write("lake_file_lineage", lineage_df)


def purge_loaded_files(
    site: Site, lake: LakeSource | None = None, stored: DataFrame | None = None
) -> RetentionResult:
    """Copy the lake, and purge from the copy each file whose records are all in the target.

    Retention is evaluated on that same copy, so a concurrent re-export cannot cause a wrong decision.
    The lake itself is not modified: the `lake_retention` report shows which of its files can be expired.
    Pass `stored` to compare against other rows, such as a snapshot, instead of the site's target.
    """
    lake = lake or site.lake
    file_names = collect_file_names(lake.listing())
    listing_df = site.spark.range(1).select(
        F.posexplode(F.lit(file_names).cast("array<string>")).alias(
            "file_no", "file_name"
        )
    )
    archive = ScratchSpace(site.spark, "lake", parent=site.folder("archives"))
    numbered_df = (
        lake.records(file_names)
        .join(listing_df, "file_name")
        .select(*LAKE_RECORDS_SCHEMA.names, "file_no")
    )
    archived_df = archive.keep(numbered_df, partition_by=["file_no"])
    validated_df = check_records(archived_df, site.target.limits)
    if stored is None:
        stored = site.target.read(collect_partition_dates(validated_df))
    retention_df = site.reports.write(
        "lake_retention", evaluate_retention(listing_df, validated_df, stored)
    )
    purged_files = set(collect_file_names(retention_df.filter("purged")))
    archive.release_partitions(
        archived_df,
        [file_no for file_no, name in enumerate(file_names) if name in purged_files],
    )
    return RetentionResult(retention_df, archive.location_of(archived_df))


def evaluate_retention(
    listing_df: DataFrame, validated_df: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count each listed file's total, invalid and missing (valid but not in `stored`) records, and flag `purged`."""
    # Struct equality is null-safe. Both sides are deduplicated first, so the join key is not skewed.
    row = F.struct(*TARGET_SCHEMA.names)
    record_counts_df = validated_df.groupBy(
        "file_name", F.when(validated_df.fault.isNull(), row).alias("content")
    ).count()
    existing_df = stored.select(
        row.alias("content"), F.lit(True).alias("held")
    ).distinct()
    is_invalid = F.isnull("content")
    file_counts_df = (
        record_counts_df.join(existing_df, "content", "left")
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("records"),
            sum_where(is_invalid, "count").alias("bad_records"),
            sum_where(~is_invalid & F.isnull("held"), "count").alias("missing_records"),
        )
    )
    retention_df = (
        listing_df.select("file_name")
        .join(file_counts_df, "file_name", "left")
        .fillna(0)
    )
    return retention_df.withColumn(
        "purged", (retention_df.bad_records == 0) & (retention_df.missing_records == 0)
    )


def _replay_files(
    site: Site,
    transaction: Transaction,
    lake: LakeSource,
    listing_df: DataFrame,
    report_name: str,
) -> tuple[DataFrame, Days]:
    """Replay the listed files, skipping any with invalid records, and return the resulting rows and their days."""
    file_names = collect_file_names(listing_df)
    validated_df = transaction.keep(lake.read(file_names, site.target.limits))
    file_summaries = summarize_by(validated_df, "file_name")
    lake.verify({name: file_summaries[name].rows for name in file_names})
    if skipped_files := [name for name in file_names if file_summaries[name].faults]:
        log.warning(
            "%s skips lake files with bad records: %s",
            site.target.name,
            ", ".join(skipped_files),
        )
        fault_counts_df = (
            validated_df.filter(validated_df.fault.isNotNull())
            .groupBy("file_name", "fault")
            .agg(F.count("*").alias("records"))
        )
        site.reports.write(report_name, fault_counts_df)
    valid_days = {
        day
        for summary in file_summaries.values()
        if not summary.faults
        for day in summary.days
    }
    return (
        keep_latest_file_rows(
            validated_df.filter(~validated_df.file_name.isin(skipped_files)), listing_df
        ),
        valid_days,
    )
