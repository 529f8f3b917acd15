"""Test the audits on small synthetic datasets against hand-computed results."""

from datetime import date

from tests.comparison import assert_same_rows
from tests.odd_tables import OVERSIZED_TEXT, MAX_LENGTH_TEXT
from tests.rows import NOON, noon_plus, make_df, staged, stored, token, transfer
from tokenwharf.audits import feed, losses, target_state
from tokenwharf.functions.rules import REQUIRED_COLUMNS
from tokenwharf.plans.lake_jobs import trace_files
from tokenwharf.schemas import (
    STAGING_SCHEMA,
    TARGET_SCHEMA,
    TOKENS_SCHEMA,
    TRANSFERS_SCHEMA,
)

DAY = NOON.date()


def make_source_dfs(spark, transfers, tokens):
    return make_df(spark, TRANSFERS_SCHEMA, transfers), make_df(
        spark, TOKENS_SCHEMA, tokens
    )


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (transfer(**{"token_address": "bad", name: None}), "missing_field")
        for name in REQUIRED_COLUMNS
    ]
    cases += [
        (transfer(token_address=address, log_index=0), "bad_prefix")
        for address in ("0Xaa", " 0xaa", "")
    ]
    cases += [
        (transfer(token_address="0xbb", **{name: 0}), "not_positive")
        for name in ("log_index", "block_number")
    ]
    cases += [(transfer(token_address="0xAA"), "unknown_token")] * 2
    valid_rows = [
        transfer(from_address=None, to_address=None, value=None, block_hash="")
    ]
    rejected = losses.rejected_transfers(
        *make_source_dfs(spark, [row for row, _ in cases] + valid_rows, [token()] * 2)
    )
    assert_same_rows(rejected, [(*row.values(), reason) for row, reason in cases])


def test_funnel_counts_rows_after_each_rule_and_join_fan_out(spark):
    invalid_overrides = [
        {"block_hash": None},
        {"token_address": "aa"},
        {"log_index": 0},
        {"token_address": "0xbb"},
    ]
    transfers = [
        transfer(**overrides)
        for overrides in [*invalid_overrides, {}, {}, {"block_timestamp": None}]
    ]
    funnel = losses.extract_funnel(
        *make_source_dfs(
            spark, transfers, [token(), token(block_number=2), token(name=None)]
        )
    )
    assert_same_rows(funnel, [(DAY, 6, 5, 4, 3, 2, 6, 2), (None, 1, 0, 0, 0, 0, 0, 0)])


def test_unknown_token_matches_smallest_address_with_same_normalized_form(spark):
    unnormalized = [
        transfer(token_address=" 0XAa ", block_timestamp=noon_plus(days=days))
        for days in (0, 0, 2)
    ]
    others = [
        transfer(token_address=address, block_timestamp=None)
        for address in ("", "\t0xaa", "0xaa", None)
    ]
    unknown = losses.unknown_tokens(
        *make_source_dfs(
            spark, unnormalized + others, [token(), token(address="0xAA"), {}]
        )
    )
    expected = [
        (" 0XAa ", 2, NOON, noon_plus(days=2), "0xAA"),
        ("", 1, None, None, None),
        ("\t0xaa", 1, None, None, None),
    ]
    assert_same_rows(unknown, expected)


def test_metadata_conflicts_list_columns_and_count_distinct_valid_transfers(spark):
    tokens = [
        token(name=""),
        token(name=""),
        token(name=None),
        token(name="", decimals="6"),
    ]
    tokens += [
        token(address="0xbb"),
        token(address="0xbb", symbol="aa"),
        token(address="0xcc"),
        token(address="0xcc"),
    ]
    transfers = [transfer(log_index=index) for index in (0, 1, 1, 2)]
    conflicts = losses.metadata_conflicts(*make_source_dfs(spark, transfers, tokens))
    assert_same_rows(
        conflicts,
        [("0xaa", 4, 3, "name,decimals", 2, 4), ("0xbb", 2, 2, "symbol", 0, 0)],
    )


def test_duplicate_log_keys_are_classified_as_repeat_fork_or_conflict(spark):
    overrides_by_index = {
        1: [{"value": None}] * 3,
        2: [{}, {"block_hash": "0xb2"}],
        3: [{"value": None}, {"value": ""}, {"block_hash": None}],
        4: [{}],
        None: [{}, {}],
    }
    rows = [
        transfer(log_index=index, **overrides)
        for index, group in overrides_by_index.items()
        for overrides in group
    ]
    expected = [
        ("0xt1", 1, 3, 1, 1, "repeat"),
        ("0xt1", 2, 2, 2, 2, "fork"),
        ("0xt1", 3, 3, 3, 1, "conflict"),
    ]
    assert_same_rows(
        feed.duplicate_log_keys(make_df(spark, TRANSFERS_SCHEMA, rows)), expected
    )


def test_detects_each_type_of_block_inconsistency(spark):
    blocks = [
        (0, 9, "a"),
        (1, 0, "a"),
        (2, 1, "a"),
        (2, 1, "A"),
        (3, 2, "a"),
        (3, 4, "a"),
        (4, 4, "a"),
    ]
    blocks += [(5, 8, "a"), (5, 9, None), (100_000, 6, "a"), (100_001, 7, "a")]
    rows = [
        transfer(
            block_number=block,
            block_timestamp=noon_plus(hours=hour),
            block_hash=block_hash,
        )
        for block, hour, block_hash in blocks
    ]
    expected = [
        (2, 2, 1, noon_plus(hours=1), False, False),
        (3, 1, 2, noon_plus(hours=2), True, False),
        (4, 1, 1, noon_plus(hours=4), True, False),
        (100_000, 1, 1, noon_plus(hours=6), False, True),
        (100_001, 1, 1, noon_plus(hours=7), False, True),
    ]
    assert_same_rows(
        feed.inconsistent_blocks(make_df(spark, TRANSFERS_SCHEMA, rows * 2)), expected
    )


def test_profile_counts_nulls_empty_strings_and_oversized_values(spark):
    rows = [
        transfer(value=value) for value in (None, "", MAX_LENGTH_TEXT, MAX_LENGTH_TEXT)
    ]
    rows += [transfer(value=OVERSIZED_TEXT, log_index=2**31, block_hash="h" * 99)]
    profile = {
        row[:2]: row[2:]
        for row in feed.source_profile(
            *make_source_dfs(spark, rows, [token(name=None)])
        ).collect()
    }
    assert len(profile) == 17
    assert profile["token_transfers", "value"] == (5, 1, 3, 1, 51, 1)
    assert profile["token_transfers", "log_index"] == (5, 0, 2, None, None, 1)
    assert profile["token_transfers", "block_hash"] == (5, 0, 2, 0, 99, 0)
    assert profile["tokens", "name"] == (1, 1, 0, 0, None, 0)


def test_volume_alerts_compare_each_day_with_trailing_week_median(spark):
    counts = [4, 4, 4, 4, 4, 4, 4, 8, 2, 9, 0, 1]
    rows = [
        transfer(block_timestamp=noon_plus(days=day), log_index=n)
        for day in range(12)
        for n in range(counts[day])
    ]
    expected_results = [(None, None)] * 7 + [
        (4, alert) for alert in ("normal", "normal", "high", "low", "low")
    ]
    expected = [
        (noon_plus(days=day).date(), counts[day], *result)
        for day, result in enumerate(expected_results)
    ]
    assert_same_rows(
        feed.volume_alerts(make_df(spark, TRANSFERS_SCHEMA, rows + rows[:9])), expected
    )


def test_change_feed_lists_net_changes_and_is_empty_for_rejected_batch(spark):
    target_rows = [
        stored(log_index=1),
        *[stored(log_index=2)] * 3,
        stored(log_index=3, name=None),
    ]
    target_rows += [stored(block_timestamp=None)]
    batch = [staged(log_index=1), staged(log_index=2), staged(log_index=3, name="")]
    changes = [
        (stored(log_index=2), -2),
        (stored(log_index=3, name=None), -1),
        (stored(log_index=3, name=""), 1),
    ]
    for rows, expected in (
        (batch, changes),
        ([*batch, staged(name=OVERSIZED_TEXT)], []),
    ):
        result = target_state.change_feed(
            make_df(spark, STAGING_SCHEMA, rows),
            make_df(spark, TARGET_SCHEMA, target_rows),
        )
        assert_same_rows(result, [(*row.values(), change) for row, change in expected])


def test_coverage_gap_ends_only_at_loaded_block_with_loadable_transfers(spark):
    blocks = [(1, 0), (1, 0), (3, 0), (3, 1), (90_000, 2), (90_001, 2), (90_005, 3)]
    rows = [
        transfer(block_number=block, block_timestamp=noon_plus(days=days))
        for block, days in blocks
    ]
    rows += [
        transfer(block_number=2, token_address="0xbb"),
        transfer(block_number=90_009, log_index=0),
    ]
    target = make_df(
        spark,
        TARGET_SCHEMA,
        [stored(block_number=block) for block in (2, 90_001, None)],
    )
    expected = [
        (1, 90_000, 3, 4, DAY, date(2023, 5, 7)),
        (90_005, 90_005, 1, 1, date(2023, 5, 8), date(2023, 5, 8)),
    ]
    assert_same_rows(
        target_state.coverage_gaps(*make_source_dfs(spark, rows, [token()]), target),
        expected,
    )


def test_lineage_counts_records_not_superseded_by_later_valid_file(make_site):
    site = make_site()
    files = {
        "old": [
            staged(),
            staged(block_timestamp=noon_plus(hours=1)),
            staged(block_timestamp=None),
        ],
        "new": [staged(), staged()],
        "bad": [
            staged(block_timestamp=noon_plus(hours=1)),
            staged(name=OVERSIZED_TEXT),
        ],
        "empty": [],
    }
    file_names = [
        site.lake.export(suffix, make_df(site.spark, STAGING_SCHEMA, rows))
        for suffix, rows in files.items()
    ]
    assert_same_rows(
        trace_files(site).drop("written_at"),
        zip(file_names, [3, 2, 2, 0], [0, 0, 1, 0], [2, 2, 0, 0]),
    )
