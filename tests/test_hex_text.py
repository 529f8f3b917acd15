"""Test that hex packing is lossless and halves the size of addresses and hashes."""

from tests.comparison import assert_same_rows
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.rows import ZERO_ADDRESS, make_df, stored, transfer, values
from tokenwharf.functions.hex_text import (
    deduplicate_rows,
    pack_hex_columns,
    unpack_hex_columns,
)
from tokenwharf.schemas import TARGET_SCHEMA, TRANSFERS_SCHEMA

# Synthetic, deliberately malformed addresses.
HEX_EDGE_CASES = [
    None,
    "",
    "0x",
    "0xa",
    "0x0a",
    "0x0A",
    "0X0a",
    "0a",
    "0x0a\n",
    "0x0\n",
    " 0x0a",
    "0xzz",
    "\x01\n",
    "0xé",
]


def test_deduplication_preserves_similar_but_distinct_values(spark):
    rows = [
        transfer(from_address=text, block_hash=text)
        for text in {ZERO_ADDRESS, *HEX_EDGE_CASES, *EDGE_CASE_TEXTS}
    ]
    assert_same_rows(
        deduplicate_rows(make_df(spark, TRANSFERS_SCHEMA, rows * 2)), values(rows)
    )


def test_arbitrary_bytes_round_trip(spark):
    rows = [
        stored(transaction_hash=raw_bytes)
        for raw_bytes in (None, b"", b"0xab", b"\xff\xfe", b"0x\xf0\x9f", b"\x01\xab")
    ]
    unpacked_df = unpack_hex_columns(
        pack_hex_columns(make_df(spark, TARGET_SCHEMA, rows)).repartition(2),
        TARGET_SCHEMA,
    )
    assert unpacked_df.schema == TARGET_SCHEMA
    assert_same_rows(unpacked_df, values(rows))


def test_packing_halves_address_size(spark):
    assert (
        len(
            pack_hex_columns(
                make_df(spark, TRANSFERS_SCHEMA, [transfer(to_address=ZERO_ADDRESS)])
            )
            .first()
            .to_address
        )
        == 21
    )
