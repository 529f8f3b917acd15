"""Tests for target table setup, load modes and recovery from a crash mid-transaction."""

import logging
import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.faults import list_data_files, killed_at
from tests.odd_tables import OVERSIZED_TEXT, MAX_LENGTH_TEXT
from tests.rows import noon_plus, make_df, staged, stored, values
from tokenwharf.plans.load import Outcome, load_file, load_staged
from tokenwharf.plans.modes import LOAD_MODES
from tokenwharf.plans.site import set_up
from tokenwharf.schemas import STAGING_SCHEMA, TARGET_SCHEMA
from tokenwharf.sources.storage import Location
from tokenwharf.sources.target import (
    Transaction,
    ConcurrentModificationError,
    TargetTable,
)

SAME_LOG_ENTRY = stored(value="old")
SAME_BLOCK = stored(log_index=2)
SAME_DAY = stored(transaction_hash="0xt2", block_timestamp=noon_plus(hours=1))
MOVED_LOG_ENTRY = stored(transaction_hash="0xt3", block_timestamp=noon_plus(days=-1))
OTHER_DAY = stored(transaction_hash="0xt4", block_timestamp=noon_plus(days=-2))
NULL_TIMESTAMP_ROW = stored(transaction_hash=None, block_timestamp=None)
UNAFFECTED_ROWS = [OTHER_DAY, OTHER_DAY, NULL_TIMESTAMP_ROW]
INITIAL_ROWS = [SAME_LOG_ENTRY, SAME_BLOCK, SAME_DAY, MOVED_LOG_ENTRY, *UNAFFECTED_ROWS]

UPDATED_ROWS = [staged(eth_value="new"), staged(transaction_hash="0xt3")]
NEW_ROWS = [
    staged(transaction_hash="0xt5", block_timestamp=noon_plus(days=days))
    for days in (0, 1)
]
BATCH = UPDATED_ROWS + NEW_ROWS

EXPECTED_ROWS = {
    "timestamp": [
        SAME_DAY,
        MOVED_LOG_ENTRY,
        *UNAFFECTED_ROWS,
        *[stored(**row) for row in BATCH],
    ],
    "date": [MOVED_LOG_ENTRY, *UNAFFECTED_ROWS, *[stored(**row) for row in BATCH]],
    "upsert": [
        SAME_BLOCK,
        SAME_DAY,
        *UNAFFECTED_ROWS,
        *[stored(**row) for row in BATCH],
    ],
    "append": [*INITIAL_ROWS, *[stored(**row) for row in NEW_ROWS]],
}


def load(site, rows, mode="timestamp"):
    return load_staged(
        site, make_df(site.spark, STAGING_SCHEMA, rows), mode=LOAD_MODES[mode]
    )


def reset_catalog(site):
    """Drop the catalog entry and rerun setup to simulate a new session without a metastore."""
    site.spark.sql(f"DROP TABLE {site.target.name}")
    set_up(site)


def test_repeated_setup_preserves_rows_and_lake_files(make_site):
    site = make_site(loaded_transfers=INITIAL_ROWS)
    export_name = site.lake.export(
        "backfill", make_df(site.spark, STAGING_SCHEMA, BATCH)
    )
    files_before = list_data_files(site.target.location)
    set_up(site)
    reset_catalog(site)
    assert site.target.read().schema.simpleString() == TARGET_SCHEMA.simpleString()
    assert_same_rows(site.target.read(), values(INITIAL_ROWS))
    assert list_data_files(site.target.location) == files_before
    assert site.lake.read([export_name]).count() == len(BATCH)


def test_setup_rejects_unrelated_table_and_invalid_identifier(make_site):
    site = make_site()
    site.spark.sql(f"CREATE TABLE {site.namespace}.orders (id INT) USING parquet")
    with pytest.raises(ValueError, match="not created as a target"):
        set_up(replace(site, table="orders"))
    with pytest.raises(ValueError, match="plain identifier"):
        set_up(replace(site, table="t; DROP TABLE orders"))


@pytest.mark.parametrize("mode", LOAD_MODES)
def test_load_mode_changes_only_expected_rows_and_is_idempotent(make_site, mode):
    site = make_site(loaded_transfers=INITIAL_ROWS)
    files_before = list_data_files(site.target.location)
    for _ in range(2):
        assert load(site, BATCH, mode).outcome is Outcome.LOADED
        assert_same_rows(
            site.spark.table(site.target.name).drop("block_date"),
            values(EXPECTED_ROWS[mode]),
        )
    unchanged_files = (
        files_before
        if mode == "append"
        else {file for file in files_before if "05-03" in file or "DEFAULT" in file}
    )
    assert unchanged_files <= list_data_files(site.target.location)
    assert site.target.buffers.children() == []
    reset_catalog(site)
    assert_same_rows(site.target.read(), values(EXPECTED_ROWS[mode]))


def test_boundary_values_are_loaded(make_site):
    site = make_site()
    row = staged(
        name=MAX_LENGTH_TEXT,
        block_hash="h" * 500,
        log_index=2**31 - 1,
        block_number=-(2**31),
    )
    load(site, [row])
    assert_same_rows(site.target.read(), values([stored(**row)]))


@pytest.mark.parametrize("mode", LOAD_MODES)
def test_batch_with_invalid_rows_is_rejected_and_reported(make_site, caplog, mode):
    site = make_site(loaded_transfers=INITIAL_ROWS)
    files_before = list_data_files(site.target.location)
    result = load(
        site,
        [
            *BATCH,
            staged(symbol=OVERSIZED_TEXT),
            staged(total_supply="9" * 78),
            staged(log_index=2**31),
        ],
        mode,
    )
    assert (result.outcome, result.faults) == (
        Outcome.REFUSED,
        {"too_long": 2, "bad_integer": 1},
    )
    assert list_data_files(site.target.location) == files_before
    assert site.target.buffers.children() == []
    assert site.reports.read("refused_staged").count() == 3
    assert f"{site.target.name} refused batch staged" in caplog.text


def test_load_file_writes_all_rows_to_named_table_and_logs_count(make_site, caplog):
    site = make_site()
    rows = [staged(log_index=1), staged(log_index=2)]
    site.lake.export("20230501", make_df(site.spark, STAGING_SCHEMA, rows))
    with caplog.at_level(logging.INFO, "tokenwharf"):
        load_file(site, "20230501", "other_table")
    assert_same_rows(
        replace(site, table="other_table").target.read(),
        values(stored(**row) for row in rows),
    )
    assert site.target.read().isEmpty()
    assert f"{site.namespace}.other_table took 2 rows" in caplog.text


@pytest.mark.parametrize("mode", LOAD_MODES)
def test_crash_before_commit_leaves_target_unchanged_and_allows_retry(make_site, mode):
    site = make_site(loaded_transfers=INITIAL_ROWS)
    with killed_at(Transaction, "_commit"):
        load(site, BATCH, mode)
    assert site.target.buffers.children()
    assert_same_rows(site.target.read(), values(INITIAL_ROWS))
    load(site, BATCH, mode)
    assert_same_rows(site.target.read(), values(EXPECTED_ROWS[mode]))


@pytest.mark.parametrize("mode", ["timestamp", "date", "upsert"])
def test_crash_after_partition_delete_loses_no_rows(make_site, mode):
    site = make_site(loaded_transfers=INITIAL_ROWS)
    partition_dir = Path(site.target.location.path, "block_date=2023-05-05")
    with killed_at(
        TargetTable, "_overwrite_days", last_act=lambda *_: shutil.rmtree(partition_dir)
    ):
        load(site, BATCH, mode)
    assert_same_rows(site.target.read(), values(EXPECTED_ROWS[mode]))
    assert_same_rows(
        site.target.read({date(2023, 5, 6), None}),
        values([stored(**NEW_ROWS[1]), NULL_TIMESTAMP_ROW]),
    )
    reset_catalog(site)
    site.target.recover()
    assert_same_rows(
        site.spark.table(site.target.name).drop("block_date"),
        values(EXPECTED_ROWS[mode]),
    )


def test_crash_between_file_appends_does_not_lose_or_duplicate_rows(make_site):
    site = make_site(loaded_transfers=INITIAL_ROWS)
    # The first move publishes the commit, the second acquires the lock, and the third adds the first partition's file.
    with killed_at(Location, "move_to", call=4):
        load(site, BATCH, "append")
    assert (
        site.spark.read.parquet(site.target.location.path).count()
        == len(INITIAL_ROWS) + 1
    )
    assert_same_rows(site.target.read(), values(EXPECTED_ROWS["append"]))
    load(site, BATCH, "append")
    assert_same_rows(
        site.spark.table(site.target.name).drop("block_date"),
        values(EXPECTED_ROWS["append"]),
    )


def test_recovered_commit_is_not_reapplied_over_later_loads(make_site):
    site = make_site(loaded_transfers=[SAME_LOG_ENTRY])
    with killed_at(TargetTable, "_overwrite_days"):
        load(site, [staged(eth_value="first")])
    load(site, [staged(eth_value="second")])
    site.target.recover()
    assert_same_rows(site.target.read(), values([stored(value="second")]))


def test_conflicting_commit_is_rejected_and_can_be_retried(make_site):
    site = make_site(loaded_transfers=[SAME_DAY])
    first_row = stored()
    second_row = stored(block_timestamp=noon_plus(hours=2))
    with pytest.raises(ConcurrentModificationError), site.target.change() as slow_txn:
        snapshot_df = slow_txn.keep(site.target.read())
        load(site, [staged()])
        slow_txn.replace_days(
            {noon_plus().date()},
            snapshot_df,
            make_df(site.spark, TARGET_SCHEMA, [second_row]),
        )
    assert_same_rows(site.target.read(), values([SAME_DAY, first_row]))
    assert site.target.buffers.children() == []
    load(site, [staged(block_timestamp=noon_plus(hours=2))])
    assert_same_rows(site.target.read(), values([SAME_DAY, first_row, second_row]))


def test_in_progress_commit_does_not_overwrite_concurrent_load(make_site, monkeypatch):
    site = make_site(loaded_transfers=[SAME_DAY, SAME_LOG_ENTRY])
    original_overwrite = TargetTable._overwrite_days
    futures = []

    def slow_overwrite(target, rows):
        if not futures:
            futures.append(
                pool.submit(load, site, [staged(block_timestamp=noon_plus(hours=2))])
            )
            wait(futures, timeout=8)
        original_overwrite(target, rows)

    monkeypatch.setattr(TargetTable, "_overwrite_days", slow_overwrite)
    with ThreadPoolExecutor(1) as pool:
        assert (
            load(site, [staged()]).outcome
            is futures[0].result().outcome
            is Outcome.LOADED
        )
    assert_same_rows(
        site.target.read(),
        values([SAME_DAY, stored(), stored(block_timestamp=noon_plus(hours=2))]),
    )


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for attempt in range(10):
            location = Location(spark, tmp_path / str(attempt))
            assert sum(pool.map(location.claim, ["owner.json"] * 8, range(8))) == 1
