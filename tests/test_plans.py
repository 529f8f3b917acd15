"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, get_physical_plan, written_plans
from tests.rows import (
    noon_plus,
    csv_record,
    make_df,
    staged,
    stored,
    token,
    transfer,
    values,
)
from tokenwharf.analytics.queries import top_holders
from tokenwharf.audits.target_state import coverage_gaps
from tokenwharf.operators.extract import extract
from tokenwharf.plans.load import load_file
from tokenwharf.schemas import STAGING_SCHEMA, TARGET_SCHEMA
from tokenwharf.sources.tables import InputTables


def daily_extract(spark, data_dir):
    tables = InputTables(spark, data_dir)
    return extract(tables.transfers("2023-05-05", "2023-05-05"), tables.tokens())


def test_date_and_validation_filters_are_pushed_down(spark, sample_dir):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*", get_physical_plan(daily_extract(spark, sample_dir))
        )
    )
    for predicate in (
        "GreaterThanOrEqual(block_timestamp,2023-05-05T00:00)",
        "LessThanOrEqual(block_timestamp,2023-05-05T23:59:59.999999)",
        "StringStartsWith(token_address,0x)",
        "GreaterThan(log_index,0)",
        "IsNotNull(block_hash)",
    ):
        assert predicate in pushed_filters


def test_extract_shuffles_transfers_once_and_prunes_token_columns(spark, sample_dir):
    plan = get_physical_plan(daily_extract(spark, sample_dir))
    assert len(re.findall(r"\) Exchange\nInput .*transaction_hash", plan)) == 1
    assert (
        "struct<address:string,symbol:string,name:string,decimals:string,total_supply:string>"
        in plan
    )


def test_tokens_above_threshold_are_not_broadcast(spark, sample_dir, without_broadcast):
    assert "Broadcast" not in get_physical_plan(daily_extract(spark, sample_dir))


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit\nInput .*\nArguments: .*, 10, Partial",
        get_physical_plan(top_holders(spark, sample_dir)),
    )


def test_exports_are_read_without_a_shuffle(make_site):
    site = make_site()
    export_name = site.lake.export(
        "backfill", make_df(site.spark, STAGING_SCHEMA, [staged()])
    )
    assert "Exchange" not in get_physical_plan(
        site.lake.read([export_name])
    ) + get_physical_plan(site.lake.records([export_name]))


def test_new_partition_is_loaded_from_lake_in_a_single_write(make_site):
    site = make_site(loaded_transfers=[stored(block_timestamp=noon_plus(days=-1))])
    site.lake.export("2023-05-05", make_df(site.spark, STAGING_SCHEMA, [staged()]))
    with written_plans(site.spark) as plans:
        load_file(site, "2023-05-05")
    assert len(plans) == 1
    assert_same_rows(
        site.spark.read.parquet(f"{site.target.location.path}/block_date=2023-05-05"),
        values([stored()]),
    )


def test_plain_csv_shuffles_once_to_find_records_and_once_to_assemble_them(make_site):
    site = make_site()
    Path(site.lake.location.path, "token_transfers_plain.csv").write_text(
        csv_record(staged())
    )
    plan = get_physical_plan(site.lake.records(["token_transfers_plain.csv"]))
    assert len(re.findall(r"\) Exchange\nInput .*(value|buf)#", plan)) == 2


def test_target_read_prunes_partitions_and_pushes_down_timestamp_filter(make_site):
    site = make_site(
        loaded_transfers=[
            stored(block_timestamp=noon_plus(days=days)) for days in range(3)
        ]
    )
    assert [
        Path(file).parent.name
        for file in site.target.read({date(2023, 5, 6)}).inputFiles()
    ] == ["block_date=2023-05-06"]
    pruned_df = site.target.read_around(make_df(site.spark, TARGET_SCHEMA, [stored()]))
    assert len(pruned_df.inputFiles()) == 1
    assert "LessThanOrEqual(block_timestamp,2023-05-05T12:00)" in get_physical_plan(
        pruned_df
    )


def test_coverage_gaps_deduplicates_before_token_join(make_site):
    tables = make_site(
        token_transfers=[transfer()] * 2, tokens=[token(), token(symbol="BB")]
    ).tables
    with written_plans(tables.spark) as plans:
        gaps_df = coverage_gaps(tables.transfers(), tables.tokens(), tables.loaded())
    assert re.search(
        r"Join \[token_address(?s:.*)Aggregate\(keys?=.*transaction_hash", plans[0]
    )
    assert_same_rows(gaps_df, [(10, 10, 1, 1, noon_plus().date(), noon_plus().date())])


@pytest.mark.parametrize(("flood", "shuffles"), [(0, 1), (500, 2)])
def test_extract_without_broadcast_shuffles_transfers_once_unless_duplicates_cause_skew(
    make_site, without_broadcast, flood, shuffles
):
    transfers = [transfer(log_index=index) for index in range(1, 200)] * 2 + [
        transfer()
    ] * flood
    tables = make_site(
        token_transfers=transfers, tokens=[token(), token(), token(symbol=None)]
    ).tables
    batch_df = extract(tables.transfers(), tables.tokens())
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*transaction_hash", get_physical_plan(batch_df)
            )
        )
        == shuffles
    )
    expected = [
        staged(log_index=index, symbol=symbol)
        for index in range(1, 200)
        for symbol in ("AA", None)
    ]
    assert_same_rows(batch_df, values(expected))


def test_hashes_are_shuffled_as_binary_and_stored_as_strings_in_timestamp_order(
    make_site,
):
    site = make_site()
    rows = [
        stored(transaction_hash="0xabcd", block_timestamp=noon_plus(hours=hour))
        for hour in range(9)
    ]
    with written_plans(site.spark) as plans, site.target.change() as txn:
        txn.append(make_df(site.spark, TARGET_SCHEMA, rows[::-1]).localCheckpoint())
    assert re.search(r"Exchange .*block_date(?s:.*)unhex", plans[0])
    partition_df = site.spark.read.parquet(
        f"{site.target.location.path}/block_date=2023-05-05"
    )
    assert list(map(tuple, partition_df.collect())) == values(rows)
