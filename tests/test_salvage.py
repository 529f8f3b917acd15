"""Tests that transfers skipped by regular loads are recovered only when the match is unambiguous."""

from tests.comparison import assert_same_rows
from tests.rows import csv_record, make_df, staged, stored, token, transfer, values
from tokenwharf.operators.salvage import (
    LEGACY_COLUMNS,
    recover_legacy_transfers,
    recover_misspelt_transfers,
)
from tokenwharf.plans.load import load_file
from tokenwharf.plans.modes import append_new_log_keys
from tokenwharf.schemas import (
    LAKE_RECORDS_SCHEMA,
    STAGING_SCHEMA,
    TOKENS_SCHEMA,
    TRANSFERS_SCHEMA,
)
from tokenwharf.sources.lake import file_name


def legacy_record(**overrides):
    return csv_record(
        {column: transfer(**overrides)[column] for column in LEGACY_COLUMNS}
    )


def test_malformed_address_is_corrected_unless_token_match_is_ambiguous(
    spark, without_broadcast
):
    address_variants = [
        "0xaa",
        "0XAA",
        " 0xaa ",
        "aa",
        "0xAa",
        "\t0xaa",
        "0XBB",
        "cc",
        "0xdd",
        None,
    ]
    transfers = [
        transfer(token_address=address, log_index=index)
        for index, address in enumerate(address_variants, start=1)
    ]
    tokens = [
        token(address=address)
        for address in ("0xaa", "0xaa", "aa", "0xbb", "0xBB", "CC")
    ]
    recovered_df = recover_misspelt_transfers(
        make_df(spark, TRANSFERS_SCHEMA, transfers * 2),
        make_df(spark, TOKENS_SCHEMA, tokens),
    )
    assert_same_rows(
        recovered_df, values(staged(log_index=index) for index in (2, 3, 4, 5))
    )


def test_legacy_record_resolves_token_from_source(spark, without_broadcast):
    transfers = [
        transfer(),
        transfer(),
        transfer(log_index=2),
        transfer(log_index=2, token_address="0xbb"),
    ]
    unrecoverable = [
        legacy_record(log_index=2),
        legacy_record(block_hash="0xfork"),
        legacy_record(block_timestamp="noon"),
    ]
    csv_lines = [
        ",".join(LEGACY_COLUMNS),
        legacy_record(value="1,5"),
        csv_record(staged()),
        *unrecoverable,
    ] * 2
    recovered_df = recover_legacy_transfers(
        make_df(spark, LAKE_RECORDS_SCHEMA, [{"csv_text": line} for line in csv_lines]),
        make_df(spark, TRANSFERS_SCHEMA, transfers),
        make_df(spark, TOKENS_SCHEMA, [token(), token(address="0xbb")]),
    )
    assert recovered_df.schema.simpleString() == STAGING_SCHEMA.simpleString()
    assert_same_rows(recovered_df, values([staged(eth_value="1,5")]))
