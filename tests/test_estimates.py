"""Test the error bounds of estimates and samples, and check the similarity search against brute force."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import mean

import pytest

from tests.comparison import assert_same_rows
from tests.rows import ZERO_ADDRESS, noon_plus, make_df, transfer
from tokenwharf.analytics import estimates, queries, similarity
from tokenwharf.analytics.similarity import similar_tokens
from tokenwharf.audits.feed import daily_sample
from tokenwharf.audits.queries import audit_sample
from tokenwharf.schemas import TRANSFERS_SCHEMA
from tokenwharf.sources.tables import InputTables


@pytest.fixture(scope="module")
def transfers(spark, odd_dir):
    """Return the edge-case transfers plus a token with too many transfers for its sketches to stay exact."""
    rng = random.Random(5)
    hot_token_rows = [
        transfer(
            token_address="0xpopular",
            from_address=f"0x{int(rng.paretovariate(0.3))}",
            to_address=f"0x{rng.randrange(50_000)}",
            value=str(rng.getrandbits(rng.randrange(1, 256))),
            block_timestamp=noon_plus(days=rng.choice([0, 1, 6, 7, 14])),
        )
        for _ in range(40_000)
    ]
    return (
        InputTables(spark, odd_dir)
        .transfers()
        .union(make_df(spark, TRANSFERS_SCHEMA, hot_token_rows))
    )


def test_active_addresses_are_within_five_percent(transfers):
    daily_addresses = defaultdict(set)
    for row in transfers.dropna(subset=["token_address", "block_timestamp"]).collect():
        daily_addresses[row.token_address, row.block_timestamp.date()] |= {
            row.from_address,
            row.to_address,
        } - {None, ZERO_ADDRESS}
    result = estimates.active_addresses(transfers).collect()
    assert sorted(row[:2] for row in result) == sorted(daily_addresses)
    for token, day, daily_count, weekly_count in result:
        weekly_addresses = set().union(
            *[
                daily_addresses.get((token, day - timedelta(days=offset)), ())
                for offset in range(7)
            ]
        )
        assert (daily_count, weekly_count) == pytest.approx(
            (len(daily_addresses[token, day]), len(weekly_addresses)), rel=0.05
        )


def test_active_addresses_exclude_null_and_zero_addresses(spark):
    transfers_df = make_df(
        spark, TRANSFERS_SCHEMA, [transfer(from_address=ZERO_ADDRESS, to_address=None)]
    )
    assert_same_rows(
        estimates.active_addresses(transfers_df), [("0xaa", noon_plus().date(), 0, 0)]
    )


def test_quantile_rank_error_is_within_half_a_percent(transfers):
    amounts = defaultdict(list)
    for row in set(transfers.dropna(subset=["token_address", "value"]).collect()):
        if re.fullmatch("[0-9]{1,78}", row.value):
            amounts[row.token_address].append(float(row.value))
    result = estimates.value_quantiles(transfers).collect()
    assert dict(row[:2] for row in result) == {
        token: len(token_amounts) for token, token_amounts in amounts.items()
    }
    for token, count, *quantile_estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), quantile_estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted(amounts[token])[min_rank - 1 : max_rank]


def test_finds_heavy_hitters_in_long_tailed_data(transfers):
    rows, expected = transfers.collect(), []
    for column in estimates.ADDRESS_COLUMNS:
        counts = Counter(row[column] for row in rows if row[column] is not None)
        total = counts.total()
        expected += [
            (column, address, count)
            for address, count in counts.items()
            if 500 * count >= total
        ]
    assert_same_rows(estimates.heavy_addresses(transfers), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_tokens_match_brute_force(spark, threshold):
    rng, receivers_by_token = random.Random(6), {}
    for campaign in range(25):
        pool = [f"r{i}" for i in rng.sample(range(400), rng.randrange(5, 40))] + [
            "hub",
            "",
        ]
        for token_index in range(5):
            receivers_by_token[f"t{token_index}-{campaign}"] = set(
                rng.sample(pool, rng.randrange(len(pool) // 2, len(pool) + 1))
            )
        receivers_by_token[f"a-{campaign}"] = receivers_by_token[f"z-{campaign}"] = (
            receivers_by_token[f"t1-{campaign}"]
        )
    rows = [
        transfer(token_address=token, to_address=receiver)
        for token, receivers in receivers_by_token.items()
        for receiver in [*receivers, *receivers, ZERO_ADDRESS, None]
    ]
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(sorted(receivers_by_token.items()), 2)
        if min(len(left), len(right)) >= 5
        and len(left & right) / len(left | right) >= threshold
    ]
    assert len(expected) > 50
    assert_same_rows(
        similar_tokens(make_df(spark, TRANSFERS_SCHEMA, rows), threshold), expected
    )


def test_shared_receiver_pool_generates_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(8)
    candidate_counts = []
    original_with_similarity = similarity._with_similarity
    monkeypatch.setattr(
        similarity,
        "_with_similarity",
        lambda *args: candidate_counts.append(args[0].count())
        or original_with_similarity(*args),
    )
    receivers_by_token = {
        f"t{i:04d}": sorted(rng.sample(range(200), 6)) for i in range(4000)
    }
    rows = [
        transfer(token_address=token, to_address=str(receiver))
        for token in receivers_by_token
        for receiver in receivers_by_token[token]
    ]
    # Two sets of six receivers have Jaccard similarity >= 0.5 if and only if they share at least four.
    tokens_by_subset = defaultdict(list)
    for token, receivers in receivers_by_token.items():
        for subset in combinations(receivers, 4):
            tokens_by_subset[subset].append(token)
    expected = {
        pair for tokens in tokens_by_subset.values() for pair in combinations(tokens, 2)
    }
    actual = {
        row[:2]
        for row in similar_tokens(make_df(spark, TRANSFERS_SCHEMA, rows)).collect()
    }
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 10
    assert candidate_counts[0] < 40_000


def day_of(row):
    return row.block_timestamp and row.block_timestamp.date()


def test_sample_draws_up_to_ten_distinct_rows_per_day_without_bias(spark, sample_dir):
    rows_by_day = defaultdict(list)
    for row in set(InputTables(spark, sample_dir).transfers().collect()):
        rows_by_day[day_of(row)].append(tuple(row))
    sample = audit_sample(spark, sample_dir).collect()
    assert len(set(sample)) == len(sample)
    assert Counter(map(day_of, sample)) == {
        day: min(10, len(rows)) for day, rows in rows_by_day.items()
    }
    assert all(
        row[:-1] in rows_by_day[day_of(row)]
        and row.day_rows == len(rows_by_day[day_of(row)])
        for row in sample
    )

    def percentile_rank(row, column):
        day_values = [str(day_row[column]) for day_row in rows_by_day[day_of(row)]]
        return (
            sum(value < str(row[column]) for value in day_values)
            + day_values.count(str(row[column])) / 2
        ) / len(day_values)

    for column in range(len(TRANSFERS_SCHEMA)):
        assert 0.4 < mean(percentile_rank(row, column) for row in sample) < 0.6


def test_sample_depends_on_seed_but_not_on_order_or_duplicates(spark, odd_dir):
    transfers_df = InputTables(spark, odd_dir).transfers()
    sample = daily_sample(transfers_df).collect()
    assert_same_rows(
        daily_sample(transfers_df.union(transfers_df).repartition(5)), sample
    )
    assert set(daily_sample(transfers_df, seed=1).collect()) != set(sample)


@pytest.mark.parametrize(
    "query",
    [queries.approx_active_addresses, queries.approx_value_quantiles, audit_sample],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
