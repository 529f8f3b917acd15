"""Batch load job: validate the whole batch, then write it to the target and the site's database, once each.

A single invalid row rejects the batch for both stores.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import Days, block_date
from tokenwharf.functions.limits import NARROW_LIMITS
from tokenwharf.operators.admission import validate_staged
from tokenwharf.plans.mirror import sync_database
from tokenwharf.plans.modes import LoadMode, replace_timestamps
from tokenwharf.plans.site import Site
from tokenwharf.sources.lake import LakeSource, file_name
from tokenwharf.sources.staging import validate_suffix
from tokenwharf.sources.target import Transaction, TargetTable

log = logging.getLogger(__name__)


class Outcome(StrEnum):
    LOADED = "loaded"
    EMPTY = "empty"
    REFUSED = "refused"
    ALREADY_LOADED = "already_loaded"


@dataclass(frozen=True)
class LoadResult:
    """Result of loading the batch `label`. `faults` counts a rejected batch's invalid rows by reason."""

    label: str
    outcome: Outcome
    rows: int = 0
    faults: dict[str, int] = field(default_factory=dict)

    @property
    def refused(self) -> bool:
        return self.outcome is Outcome.REFUSED


@dataclass
class BatchSummary:
    """Row count, partition dates and validation error counts of a batch, computed before it is loaded."""

    rows: int = 0
    days: Days = field(default_factory=set)
    faults: Counter[str] = field(default_factory=Counter)


def summarize_by(
    validated_df: DataFrame, group_col: Column | str
) -> defaultdict[object, BatchSummary]:
    """Summarize validated rows by `group_col` in a single pass, collecting only a few counts per date."""
    counts_df = validated_df.groupBy(group_col, block_date(), "fault").count()
    summaries: defaultdict[object, BatchSummary] = defaultdict(BatchSummary)
    for group_key, day, fault, row_count in counts_df.collect():
        summaries[group_key].rows += row_count
        summaries[group_key].days.add(day)
        if fault is not None:
            summaries[group_key].faults[fault] += row_count
    return summaries


def summarize(validated_df: DataFrame) -> BatchSummary:
    return summarize_by(validated_df, F.lit("all"))["all"]


def load_file(
    site: Site,
    suffix: str,
    table: str | None = None,
    mode: LoadMode = replace_timestamps,
    lake: LakeSource | None = None,
    receipt: str | None = None,
) -> LoadResult:
    """Load the lake file for `suffix` into `table`. The table and the lake default to those of the site.

    The file is read once, then materialized, verified and validated before either store is modified. If the batch
    is rejected, its raw invalid records are also written to the report `bad_records_<suffix>`.
    `receipt` is an optional idempotency key: repeated calls with the same key apply the load at most once.
    """
    if table not in (None, site.table):
        site = replace(site, table=table)
        site.target.create()
    lake, filename = lake or site.lake, file_name(suffix)
    if receipt is not None and site.target.has_applied(receipt):
        _sync_database_after_load(site, mode, receipt)
        return LoadResult(suffix, Outcome.ALREADY_LOADED)

    def read_batch(change: Transaction) -> tuple[DataFrame, BatchSummary]:
        materialize = (
            change.lay_out
            if _is_likely_append_only(site.target, suffix)
            else change.keep
        )
        batch = materialize(lake.read([filename], site.target.limits))
        summary = summarize(batch)
        lake.verify({filename: summary.rows})
        if summary.faults:
            site.reports.write(
                f"bad_records_{suffix}",
                lake.bad_records([filename], site.target.limits),
            )
        return batch, summary

    return _load(site, read_batch, suffix, mode, receipt)


def load_staged(
    site: Site,
    staged_df: DataFrame,
    label: str = "staged",
    mode: LoadMode = replace_timestamps,
) -> LoadResult:
    """Load a persisted batch in the staging schema directly, bypassing the lake."""
    batch = validate_staged(staged_df, site.target.limits)
    return _load(site, lambda change: (batch, summarize(batch)), label, mode)


def load_database(
    site: Site, validated_df: DataFrame, label: str = "staged"
) -> LoadResult:
    """Load validated rows into the site's database only, replacing by timestamp in one transaction."""
    summary = summarize(validated_df)
    if summary.faults:
        return _log_result(
            reject_batch(site, validated_df, summary, label),
            f"database table {site.database.name}",
        )
    return _replace_in_database(site, validated_df, summary, label)


def reject_batch(
    site: Site, validated_df: DataFrame, summary: BatchSummary, label: str
) -> LoadResult:
    """Write the invalid rows to the report `refused_<label>` and return a `REFUSED` result."""
    site.reports.write(
        f"refused_{validate_suffix(label)}",
        validated_df.filter(validated_df.fault.isNotNull()),
    )
    return LoadResult(label, Outcome.REFUSED, summary.rows, dict(summary.faults))


def _load(
    site: Site,
    read_batch: Callable[[Transaction], tuple[DataFrame, BatchSummary]],
    label: str,
    mode: LoadMode,
    receipt: str | None = None,
) -> LoadResult:
    """Load a batch. A direct database write runs first, so the target's receipt marks the whole load as complete."""
    with site.target.change(receipt) as change:
        batch, summary = read_batch(change)
        if summary.faults:
            return _log_result(
                reject_batch(site, batch, summary, label), site.target.name
            )
        if site.connection is not None and _can_load_database_directly(site, mode):
            change.ensure_unchallenged()
            _replace_in_database(site, batch, summary, label)
        if summary.rows:
            mode(change, batch, summary.days)
    _sync_database_after_load(site, mode, change.receipt)
    return _log_result(_success_result(summary, label), site.target.name)


def _is_likely_append_only(target: TargetTable, suffix: str) -> bool:
    """Guess whether a file only appends: the first load of the table or of a date. Affects performance only."""
    existing_days = set(map(str, target.days()))
    return not existing_days or (suffix[:1].isdigit() and suffix not in existing_days)


def _can_load_database_directly(site: Site, mode: LoadMode) -> bool:
    return mode is replace_timestamps and site.target.limits is NARROW_LIMITS


def _sync_database_after_load(site: Site, mode: LoadMode, receipt: str) -> None:
    """Sync changed partitions to the database when the load mode or wider column limits rule out a direct write."""
    if site.connection is not None and not _can_load_database_directly(site, mode):
        sync_database(site, site.target.days_changed_by(receipt))


def _replace_in_database(
    site: Site, batch: DataFrame, summary: BatchSummary, label: str
) -> LoadResult:
    site.database.create()
    site.database.replace_timestamps(batch, summary.rows)
    return _log_result(
        _success_result(summary, label), f"database table {site.database.name}"
    )


def _success_result(summary: BatchSummary, label: str) -> LoadResult:
    return LoadResult(
        label, Outcome.LOADED if summary.rows else Outcome.EMPTY, summary.rows
    )


def _log_result(result: LoadResult, table: str) -> LoadResult:
    if result.refused:
        log.warning(
            "%s refused batch %s for its bad rows: %s",
            table,
            result.label,
            result.faults,
        )
    else:
        log.info("%s took %d rows from batch %s", table, result.rows, result.label)
    return result
