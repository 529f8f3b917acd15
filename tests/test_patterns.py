"""Boundary tests for transfer pattern detection and holder balances."""

from datetime import timedelta

from tests.comparison import assert_same_rows
from tests.rows import ZERO_ADDRESS, noon_plus, make_df, transfer
from tokenwharf.analytics.balances import holder_counts
from tokenwharf.analytics.patterns import airdrops, round_trips
from tokenwharf.schemas import TRANSFERS_SCHEMA


def test_airdrop_spans_time_buckets_and_ends_when_max_gap_is_exceeded(
    spark, without_broadcast
):
    timestamps = [noon_plus(minutes=minutes) for minutes in (9, 19, 20, 30)] + [
        noon_plus(minutes=40, microseconds=1)
    ] * 3
    rows = [
        transfer(block_timestamp=timestamp, to_address=f"0x{index}")
        for index, timestamp in enumerate(timestamps)
    ]
    single_receiver_rows = [
        transfer(block_timestamp=noon_plus(days=1), log_index=index)
        for index in range(5)
    ]
    airdrops_df = airdrops(
        make_df(spark, TRANSFERS_SCHEMA, rows * 2 + single_receiver_rows),
        timedelta(minutes=10),
        min_receivers=3,
    )
    expected = [(timestamps[0], timestamps[3], 4), (timestamps[4], timestamps[4], 3)]
    assert_same_rows(airdrops_df.drop("token_address", "from_address"), expected)


def test_round_trip_return_must_be_strictly_later_and_within_24_hours(spark):
    return_times = {
        "1": noon_plus(),
        "2": noon_plus(hours=24),
        "3": noon_plus(hours=24, microseconds=1),
    }
    reversed_addresses = {"from_address": "0x02", "to_address": "0x01"}
    rows = [transfer(value=value) for value in return_times]
    rows += [
        transfer(value=value, block_timestamp=timestamp, **reversed_addresses)
        for value, timestamp in return_times.items()
    ]
    assert_same_rows(
        round_trips(make_df(spark, TRANSFERS_SCHEMA, rows * 2)),
        [(*transfer(value="2").values(), noon_plus(hours=24))],
    )


def test_holder_is_counted_until_balance_reaches_zero(spark):
    rows = [
        transfer(from_address=ZERO_ADDRESS, to_address="0x01", value=str(10**70)),
        transfer(value=str(10**70 - 1), block_timestamp=noon_plus(days=1)),
        transfer(to_address=ZERO_ADDRESS, value="1", block_timestamp=noon_plus(days=2)),
    ]
    counts = (
        holder_counts(make_df(spark, TRANSFERS_SCHEMA, rows))
        .orderBy("block_date")
        .collect()
    )
    assert [(row.gained, row.lost, row.holders) for row in counts] == [
        (1, 0, 1),
        (1, 0, 2),
        (0, 1, 1),
    ]
