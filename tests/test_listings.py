"""Test token metadata history, and check the as-of join against brute force."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.rows import make_df, staged, token, transfer
from tokenwharf.operators.listings import enrich_as_of, metadata_history
from tokenwharf.schemas import METADATA_COLUMNS, TOKENS_SCHEMA, TRANSFERS_SCHEMA


@pytest.mark.parametrize(
    "few_listings", [0, 3, 1000], ids=["timeline", "both", "lists"]
)
def test_as_of_join_uses_latest_listing_at_or_before_transfer_block(
    spark, without_broadcast, few_listings
):
    rng = random.Random(8)
    blocks = [rng.randrange(1, 100_000) for _ in range(40)]
    tokens = [
        token(block_number=rng.choice(blocks), name=rng.choice("abc"))
        for _ in range(30)
    ]
    tokens += [
        token(address="0xbb", block_number=blocks[0]),
        token(address="0xcc", block_number=None),
    ]
    join_keys = {
        (address, block)
        for address in ("0xaa", "0xbb", "0xcc")
        for block in [1, *blocks]
    }

    def build_expected_row(address, block):
        candidates = [
            row
            for row in tokens
            if row["address"] == address and (row["block_number"] or block + 1) <= block
        ]
        listing = max(
            candidates, key=lambda row: (row["block_number"], row["name"]), default={}
        )
        row = staged(
            token_address=address,
            block_number=block,
            **{column: listing.get(column) for column in METADATA_COLUMNS},
        )
        return (*row.values(), listing.get("block_number"))

    transfers = [
        transfer(token_address=address, block_number=block)
        for address, block in join_keys
    ]
    result_df = enrich_as_of(
        make_df(spark, TRANSFERS_SCHEMA, transfers * 2),
        make_df(spark, TOKENS_SCHEMA, tokens * 2),
        few_listings,
    )
    assert_same_rows(result_df, [build_expected_row(*key) for key in join_keys])


def test_history_creates_version_for_each_change_including_reverts(spark):
    names_by_block = {
        1: "a",
        2: "a",
        20_000: None,
        40_000: None,
        60_000: "",
        60_001: "a",
    }
    tokens = [
        token(block_number=block, name=name) for block, name in names_by_block.items()
    ] + [token(name=None)]
    history_df = metadata_history(make_df(spark, TOKENS_SCHEMA, tokens))
    assert_same_rows(
        history_df.select("version_no", "name", "valid_from_block", "valid_to_block"),
        [
            (1, "a", 1, 20_000),
            (2, None, 20_000, 60_000),
            (3, "", 60_000, 60_001),
            (4, "a", 60_001, None),
        ],
    )
