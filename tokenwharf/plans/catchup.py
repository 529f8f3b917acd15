"""Catch up on all source days, with the same result as one daily run per day but at the cost of a backfill."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tokenwharf.functions.days import Days, is_in_days, block_date
from tokenwharf.functions.totals import sum_where
from tokenwharf.operators.extract import extract
from tokenwharf.operators.merge import count_copies
from tokenwharf.plans.load import Outcome, summarize_by
from tokenwharf.plans.modes import replace_timestamps
from tokenwharf.plans.runs import retry_once
from tokenwharf.plans.site import Site
from tokenwharf.schemas import INT64, TEXT, build_schema
from tokenwharf.sources.storage import (
    create_empty_df,
    create_string_df,
    generate_unique_name,
)
from tokenwharf.sources.target import collect_partition_dates

OUTCOME_SCHEMA = build_schema(
    block_date=DateType(),
    batch_rows=INT64,
    outcome=TEXT,
    deleted_rows=INT64,
    target_rows=INT64,
)

_SUFFIX = "catchup"

log = logging.getLogger(__name__)


def catch_up(
    site: Site, days_per_pass: int = 92, retry_refused: bool = False
) -> DataFrame:
    """Export and load each source day that has no recorded outcome yet, and return all outcomes.

    Days are independent: a day with an invalid row is rejected while the others load. They share Spark jobs in
    passes of `days_per_pass` days, so an interruption loses at most one pass. With `retry_refused`, previously
    rejected days are reprocessed, for example after their source data has been corrected.
    """
    outcomes = read_latest_outcomes(site).select("block_date", "outcome").collect()
    completed_days = {
        day
        for day, outcome in outcomes
        if not (retry_refused and outcome == Outcome.REFUSED)
    }
    pending_days = sorted(
        collect_partition_dates(site.tables.transfers()) - completed_days - {None}
    )
    for start in range(0, len(pending_days), days_per_pass):
        _run_days(site, pending_days[start : start + days_per_pass])
    return read_latest_outcomes(site)


def read_latest_outcomes(site: Site) -> DataFrame:
    """Return the latest outcome of each completed day, considering only passes committed to the target."""
    committed_paths = [
        location.path
        for location in site.folder(_SUFFIX).children()
        if site.target.has_applied(location.name)
    ]
    if not committed_paths:
        return create_empty_df(site.spark, OUTCOME_SCHEMA)
    outcomes_df = site.spark.read.schema(OUTCOME_SCHEMA).parquet(*committed_paths)
    latest_outcome = F.max_by(F.struct(*OUTCOME_SCHEMA.names), "_metadata.file_path")
    return (
        outcomes_df.groupBy("block_date")
        .agg(latest_outcome.alias("latest"))
        .select("latest.*")
    )


def _run_days(site: Site, days: list[date]) -> None:
    transfers = site.tables.transfers(days[0], days[-1]).filter(
        is_in_days(block_date(), set(days))
    )
    batch_df = extract(transfers, site.tables.tokens())
    # Zero-pad the pass number so that outcome paths sort in pass order.
    idempotency_key = generate_unique_name(
        f"{_SUFFIX}_pass{len(site.folder(_SUFFIX).children()):06d}"
    )
    staged = retry_once(
        site, "extract", lambda: site.staging.replace(_SUFFIX, batch_df)
    )
    file_names = retry_once(site, "export", lambda: site.lake.export_days(staged))
    retry_once(
        site, "load", lambda: _load_days(site, set(days), file_names, idempotency_key)
    )


def _load_days(
    site: Site, days: Days, file_names: list[str], idempotency_key: str
) -> None:
    if site.target.has_applied(idempotency_key):
        return
    with site.target.change(idempotency_key) as transaction:
        batch_df = transaction.keep(site.lake.read(file_names, site.target.limits))
        file_summaries = summarize_by(batch_df, "file_name")
        site.lake.verify({name: file_summaries[name].rows for name in file_names})
        valid_days = {
            day
            for summary in file_summaries.values()
            if not summary.faults
            for day in summary.days
        }
        if rejected_files := sorted(
            name for name, summary in file_summaries.items() if summary.faults
        ):
            log.warning("%s refused %s", site.target.name, ", ".join(rejected_files))
            site.reports.write(
                f"refused_{idempotency_key}",
                batch_df.filter(batch_df.fault.isNotNull()),
            )
        (site.folder(_SUFFIX) / idempotency_key).write_table(
            _compute_outcomes(batch_df, site.target.read(days), days, valid_days)
        )
        replace_timestamps(
            transaction, transaction.of_days(batch_df, valid_days), valid_days
        )


def _compute_outcomes(
    batch_df: DataFrame, target_df: DataFrame, days: Days, valid_days: Days
) -> DataFrame:
    """Compute the outcome and row counts for each of `days`, given that only `valid_days` are loaded."""
    timestamp_counts_df = count_copies(
        offered=batch_df.select("block_timestamp"),
        held=target_df.select("block_timestamp"),
    )
    daily_counts_df = timestamp_counts_df.groupBy(block_date()).agg(
        F.sum("offered").alias("batch_rows"),
        F.sum("held").alias("held"),
        sum_where(F.col("offered") > 0, "held").alias("replaceable"),
    )
    calendar_df = create_string_df(
        batch_df.sparkSession, "day", list(map(str, days))
    ).select(F.to_date("day").alias("block_date"))
    is_loaded = is_in_days(F.col("block_date"), valid_days)
    batch_rows = F.col("batch_rows")
    outcome = (
        F.when(is_loaded, Outcome.LOADED)
        .when(batch_rows == 0, Outcome.EMPTY)
        .otherwise(Outcome.REFUSED)
    )
    deleted_rows = F.when(is_loaded, F.col("replaceable")).otherwise(0)
    inserted_rows = F.when(is_loaded, batch_rows).otherwise(0)
    return (
        calendar_df.join(daily_counts_df, "block_date", "left")
        .fillna(0)
        .withColumns(
            {
                "outcome": outcome,
                "deleted_rows": deleted_rows,
                "target_rows": F.col("held") - deleted_rows + inserted_rows,
            }
        )
        .select(OUTCOME_SCHEMA.names)
    )
