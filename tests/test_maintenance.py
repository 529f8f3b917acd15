"""Tests for history and incremental loads, and for target table maintenance."""

import random
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.faults import list_data_files, killed_at
from tests.odd_tables import OVERSIZED_TEXT
from tests.rows import noon_plus, make_df, staged, stored, token, transfer, values
from tokenwharf.plans import maintenance, sync
from tokenwharf.schemas import TARGET_SCHEMA
from tokenwharf.sources.target import TargetTable

EARLIER = {
    "block_timestamp": noon_plus(days=-1),
    "block_number": 5,
    "transaction_hash": "0xt0",
}


def list_day_files(site, day):
    return {file for file in list_data_files(site.target.location) if day in file}


def test_history_load_quarantines_invalid_rows_intact_and_is_idempotent(make_site):
    site = make_site(
        token_transfers=[transfer(), transfer(value=OVERSIZED_TEXT, log_index=2**31)],
        tokens=[token()],
    )
    for _ in range(2):
        sync.load_history(site)
        assert_same_rows(site.target.read(), values([stored()]))
        assert_same_rows(
            site.quarantine.read(),
            [
                (
                    *staged(eth_value=OVERSIZED_TEXT, log_index=2**31).values(),
                    "eth_value",
                )
            ],
        )


def test_incremental_load_includes_rows_at_watermark(make_site):
    watermark = {"block_timestamp": noon_plus(microseconds=1)}
    later = {"block_timestamp": noon_plus(days=1)}
    transfers = [transfer(), transfer(**watermark), transfer(**watermark, log_index=2)]
    transfers += [transfer(**later), transfer(**later, value=OVERSIZED_TEXT)]
    null_timestamp_row = stored(block_timestamp=None)
    site = make_site(
        token_transfers=transfers,
        tokens=[token()],
        loaded_transfers=[stored(**watermark), null_timestamp_row],
    )
    expected = [
        stored(**watermark),
        stored(**watermark, log_index=2),
        stored(**later),
        null_timestamp_row,
    ]
    for _ in range(2):
        sync.load_increment(site)
        assert_same_rows(site.target.read(), values(expected))
        assert site.quarantine.read().count() == 1


def test_load_missing_blocks_skips_partially_loaded_blocks(make_site):
    transfers = [
        transfer(),
        transfer(log_index=2),
        transfer(**EARLIER),
        transfer(**EARLIER, value=OVERSIZED_TEXT),
    ]
    site = make_site(
        token_transfers=transfers, tokens=[token()], loaded_transfers=[stored()]
    )
    files_before = list_day_files(site, "05-05")
    for _ in range(2):
        sync.load_missing_blocks(site)
        assert_same_rows(site.target.read(), values([stored(), stored(**EARLIER)]))
        assert site.quarantine.read().count() == 1
    assert list_day_files(site, "05-05") == files_before


def test_reload_rewrites_only_partitions_with_stale_timestamps(make_site):
    target_only_row = stored(block_timestamp=noon_plus(hours=1))
    site = make_site(
        token_transfers=[
            transfer(**EARLIER),
            transfer(),
            transfer(value=OVERSIZED_TEXT),
        ],
        tokens=[token()],
        loaded_transfers=[stored(**EARLIER), stored(), stored(), target_only_row],
    )
    files_before = list_day_files(site, "05-04")
    assert_same_rows(sync.reload_changed(site), [(noon_plus(), 2, 1)])
    assert_same_rows(
        site.target.read(), values([stored(**EARLIER), stored(), target_only_row])
    )
    assert list_day_files(site, "05-04") == files_before
    assert site.quarantine.read().count() == 1
    assert sync.reload_changed(site).isEmpty()


@pytest.mark.parametrize("stopped", [False, True])
def test_compaction_deduplicates_into_one_file_per_partition(make_site, stopped):
    rows = [stored(), stored(name=None), stored(name=""), stored(block_timestamp=None)]
    site = make_site()
    for _ in range(3):
        with site.target.change() as txn:
            txn.append(make_df(site.spark, TARGET_SCHEMA, rows))
    if stopped:
        with killed_at(
            TargetTable,
            "_overwrite_days",
            last_act=lambda target, _: target._empty_day(None),
        ):
            maintenance.compact(site)
    maintenance.compact(site)
    assert_same_rows(site.target.read(), values(rows))
    assert len(list_data_files(site.target.location)) == 2


def test_compaction_can_be_limited_to_selected_partitions(make_site):
    site = make_site(loaded_transfers=[stored(), stored(**EARLIER)] * 2)
    maintenance.compact(site, {date(2023, 5, 5)})
    assert_same_rows(
        site.target.read(), values([stored(), stored(**EARLIER), stored(**EARLIER)])
    )


def test_compaction_merges_small_files_and_skips_compacted_partitions(make_site):
    site = make_site(loaded_transfers=[stored(), stored(**EARLIER)])
    files_before = list_day_files(site, "05-04")
    with site.target.change() as txn:
        txn.append(make_df(site.spark, TARGET_SCHEMA, [stored(log_index=2)]))
    maintenance.compact(site)
    assert_same_rows(
        site.target.read(), values([stored(), stored(log_index=2), stored(**EARLIER)])
    )
    assert (len(list_day_files(site, "05-05")), list_day_files(site, "05-04")) == (
        1,
        files_before,
    )


def test_refresh_rewrites_only_partitions_with_stale_metadata_or_duplicates(make_site):
    null_timestamp_row = stored(block_timestamp=None)
    site = make_site(
        tokens=[token()],
        loaded_transfers=[
            stored(name=None),
            stored(**EARLIER),
            null_timestamp_row,
            null_timestamp_row,
        ],
    )
    files_before = list_day_files(site, "05-04")
    maintenance.refresh_metadata(site)
    assert_same_rows(
        site.target.read(), values([stored(), stored(**EARLIER), null_timestamp_row])
    )
    assert list_day_files(site, "05-04") == files_before


def test_refresh_merges_versions_and_reports_oversized_metadata(make_site):
    tokens = [token(), token(block_number=2, name=None)]
    tokens += [
        token(address="0xbb"),
        token(address="0xbb", block_number=2, name=OVERSIZED_TEXT),
    ]
    unchanged_rows = [
        stored(token_address=address, name="kept") for address in ("0xbb", "0xcc", None)
    ]
    site = make_site(
        tokens=tokens,
        loaded_transfers=[stored(), stored(name="older"), *unchanged_rows],
    )
    assert [row.address for row in maintenance.refresh_metadata(site).collect()] == [
        "0xbb"
    ]
    assert_same_rows(site.target.read(), values([stored(name=None), *unchanged_rows]))


def test_repair_requires_unique_valid_amount_and_reports_unresolved_rows(make_site):
    amounts = {
        1: ["7", "7", None],
        2: ["7", "07"],
        3: [OVERSIZED_TEXT],
        4: [None],
        5: [],
    }
    transfers = [
        transfer(log_index=index, value=value)
        for index, candidates in amounts.items()
        for value in candidates
    ]
    placeholder_rows = [stored(log_index=index, value="value") for index in amounts]
    valid_rows = [stored(value="8"), stored(**EARLIER)]
    site = make_site(
        token_transfers=transfers,
        loaded_transfers=[placeholder_rows[0], *placeholder_rows, *valid_rows],
    )
    files_before = list_day_files(site, "05-04")
    for _ in range(2):
        assert_same_rows(
            maintenance.repair_placeholders(site), values(placeholder_rows[1:])
        )
        assert_same_rows(
            site.target.read(),
            values([stored(value="7")] * 2 + placeholder_rows[1:] + valid_rows),
        )
    assert list_day_files(site, "05-04") == files_before


def test_orphan_rollback_can_empty_a_partition(make_site):
    orphaned_block = EARLIER | {"block_hash": "0xlost"}
    orphans = [
        stored(**orphaned_block),
        stored(**orphaned_block | {"transaction_hash": "0xgone"}),
    ]
    retained_rows = [
        stored(),
        stored(block_number=99),
        stored(block_number=5, block_hash=None),
    ]
    site = make_site(
        token_transfers=[transfer(), transfer(**EARLIER)],
        loaded_transfers=[orphans[0], *orphans, *retained_rows],
    )
    assert_same_rows(maintenance.roll_back_orphans(site), [(5, "0xlost", 3, 2, 1)])
    assert_same_rows(site.target.read(), values(retained_rows))
    assert site.target.days() == {date(2023, 5, 5)}
    assert not list_day_files(site, "05-04")
    assert maintenance.roll_back_orphans(site).isEmpty()


def test_full_rows_are_compared_only_when_row_counts_match(spark, monkeypatch):
    compared_counts = []
    count_copies = sync.count_copies

    def count_copies_spy(**dfs):
        compared_counts.extend(
            df.count() for df in dfs.values() if "value" in df.columns
        )
        return count_copies(**dfs)

    monkeypatch.setattr(sync, "count_copies", count_copies_spy)
    late_rows = [
        stored(block_timestamp=noon_plus(hours=1), log_index=index)
        for index in range(20)
    ]
    source_rows = [stored(), stored(**EARLIER), *late_rows]
    target_rows = [stored(), stored(**EARLIER, to_address="0X02"), late_rows[0]]
    stale_df = sync.find_stale_timestamps(
        make_df(spark, TARGET_SCHEMA, source_rows),
        make_df(spark, TARGET_SCHEMA, target_rows),
    )
    assert_same_rows(
        stale_df, [(noon_plus(days=-1), 1, 1), (noon_plus(hours=1), 1, 20)]
    )
    assert compared_counts == [2, 2]


def test_history_load_compresses_hashes_on_initial_load_and_reload(make_site):
    rng = random.Random(1)
    transfers = [
        transfer(transaction_hash=f"0x{rng.getrandbits(256):064x}") for _ in range(3000)
    ]
    site = make_site(token_transfers=transfers, tokens=[token()])
    for _ in range(2):
        sync.load_history(site)
        assert site.target.read().count() == 3000
        assert (
            sum(
                file.stat().st_size
                for file in Path(site.target.location.path).rglob("*.parquet")
            )
            < 3000 * 45
        )
