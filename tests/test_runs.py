"""Tests for daily catch-up runs, including restarts and retries of rejected days."""

import shutil
from dataclasses import replace
from datetime import date

import pytest

from tests.comparison import assert_same_rows, written_plans
from tests.faults import list_data_files, killed_at
from tests.rows import noon_plus, staged, stored, token, transfer, values
from tokenwharf.plans.catchup import catch_up, read_latest_outcomes
from tokenwharf.sources.lake import file_name, collect_file_names
from tokenwharf.sources.target import Transaction

DAY = "2023-05-05"
OVERSIZED_VALUE = "9" * 51


def make_rows_for_days(row_factory, *offsets, **overrides):
    return [
        row_factory(block_timestamp=noon_plus(days=offset), **overrides)
        for offset in offsets
    ]


def test_catch_up_isolates_days_and_skips_completed_days_after_crash(make_site):
    transfers = make_rows_for_days(transfer, -3, -2, 0) + make_rows_for_days(
        transfer, -2, value=OVERSIZED_VALUE
    )
    transfers += make_rows_for_days(transfer, -1, log_index=0)
    existing_rows = make_rows_for_days(stored, -3, -3, -2, -1, value="old")
    site = make_site(
        token_transfers=transfers, tokens=[token()], loaded_transfers=existing_rows
    )
    site.lake.export(DAY, site.tables.staged())
    with killed_at(Transaction, "_commit", call=2):
        catch_up(site, days_per_pass=2)
    assert read_latest_outcomes(site).count() == 2
    files_before = list_data_files(site.target.location)
    expected = [
        (date(2023, 5, 2), 1, "loaded", 2, 1),
        (date(2023, 5, 3), 2, "refused", 0, 1),
        (date(2023, 5, 4), 0, "empty", 0, 1),
        (date(2023, 5, 5), 1, "loaded", 0, 1),
    ]
    for _ in range(2):
        assert_same_rows(catch_up(site, days_per_pass=2), expected)
    assert files_before <= list_data_files(site.target.location)
    assert_same_rows(
        site.target.read(),
        values(make_rows_for_days(stored, -3, 0) + existing_rows[2:]),
    )
    assert collect_file_names(site.lake.listing()) == [
        file_name(f"2023-05-0{day}") for day in (2, 3, 5)
    ]


def test_rejected_day_is_loaded_on_explicit_retry_after_source_is_corrected(make_site):
    site = make_site(
        token_transfers=[
            *make_rows_for_days(transfer, -1),
            transfer(value=OVERSIZED_VALUE),
        ],
        tokens=[token()],
    )
    initial_outcomes = catch_up(site).collect()
    corrected_site = replace(
        site,
        tables=make_site(
            token_transfers=make_rows_for_days(transfer, -1, 0), tokens=[token()]
        ).tables,
    )
    assert_same_rows(catch_up(corrected_site), initial_outcomes)
    expected = [(noon_plus(days=days).date(), 1, "loaded", 0, 1) for days in (-1, 0)]
    assert_same_rows(catch_up(corrected_site, retry_refused=True), expected)
    assert_same_rows(site.target.read(), values(make_rows_for_days(stored, -1, 0)))


def test_rejected_day_does_not_cause_extra_write_of_other_days(make_site):
    transfers = [
        *make_rows_for_days(transfer, -1),
        transfer(),
        transfer(value=OVERSIZED_VALUE),
    ]
    existing_rows = make_rows_for_days(stored, -1, 0, value="0")
    site = make_site(
        token_transfers=transfers, tokens=[token()], loaded_transfers=existing_rows
    )
    with written_plans(site.spark) as plans:
        catch_up(site)
    assert not any(plan.startswith("Union") for plan in plans)
    assert_same_rows(
        site.target.read(), values([*make_rows_for_days(stored, -1), existing_rows[1]])
    )
