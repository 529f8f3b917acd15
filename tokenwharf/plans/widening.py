"""Widen the target's column types and reload the dates with rows that exceeded the old limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import is_in_days, block_date
from tokenwharf.functions.limits import NARROW_LIMITS, WIDE_LIMITS
from tokenwharf.operators.admission import to_target
from tokenwharf.operators.extract import (
    enrich,
    extract,
    token_versions,
    filter_valid_transfers,
)
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.plans.modes import replace_timestamps
from tokenwharf.plans.site import Site
from tokenwharf.schemas import METADATA_COLUMNS, TARGET_SCHEMA, TRANSFERS_SCHEMA
from tokenwharf.sources.target import Transaction, collect_partition_dates


def widen_target(site: Site) -> DataFrame:
    """Widen the target to unbounded strings and 64-bit integers, and reload each date with a row that needs them.

    The type change itself rewrites no data files. The dates are replaced by timestamp in one transaction, so an
    interrupted job can be restarted and reruns are idempotent. Returns the `widened_days` report: each reloaded
    date with its row count (`batch_rows`) and the number of rows that exceeded the old limits (`barred_rows`).
    """
    site.target.widen()
    transfers = site.tables.transfers()
    tokens = site.tables.tokens()
    with site.target.change() as txn:
        partition_dates = collect_partition_dates(
            _find_nonconforming_rows(
                txn, filter_valid_transfers(transfers), token_versions(tokens)
            )
        )
        if partition_dates:
            transfers = site.tables.transfers(
                min(partition_dates), max(partition_dates)
            )
        batch = txn.keep(
            to_target(
                extract(
                    transfers.filter(is_in_days(block_date(), partition_dates)), tokens
                ),
                WIDE_LIMITS,
            )
        )
        count_exprs = F.count("*").alias("batch_rows"), F.count(
            NARROW_LIMITS.misfit_column(TARGET_SCHEMA.names)
        ).alias("barred_rows")
        report = site.reports.write(
            "widened_days", batch.groupBy(block_date()).agg(*count_exprs)
        )
        replace_timestamps(txn, batch, partition_dates)
    return report


def _find_nonconforming_rows(
    txn: Transaction, valid_transfers: DataFrame, metadata_versions: DataFrame
) -> DataFrame:
    """Return enriched rows whose transfer or metadata columns exceed the narrow limits.

    The two cases are joined separately so that one side of each join is small.
    """
    oversized_transfers = materialize_for_stats(
        valid_transfers.filter(
            NARROW_LIMITS.misfit_column(TRANSFERS_SCHEMA.names).isNotNull()
        ),
        txn.keep,
    )
    oversized_metadata = materialize_for_stats(
        metadata_versions.filter(NARROW_LIMITS.too_long(METADATA_COLUMNS)), txn.keep
    )
    return enrich(oversized_transfers, metadata_versions).union(
        enrich(valid_transfers, oversized_metadata)
    )
