"""Schema widening preserves existing rows, backfills rejected rows, and relaxes the limits for later jobs."""

import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_same_rows
from tests.faults import list_data_files, killed_at
from tests.rows import noon_plus, stored, token, transfer, values
from tokenwharf.functions.limits import WIDE_LIMITS
from tokenwharf.plans.site import describe_target, set_up
from tokenwharf.plans.widening import widen_target
from tokenwharf.sources.target import Transaction, TargetTable

OVERSIZED_OVERRIDES = [
    {"log_index": 2**31},
    {"value": "9" * 78, "block_timestamp": noon_plus(days=1)},
]
RETAINED_ROWS = [
    stored(block_timestamp=noon_plus(hours=1)),
    stored(block_timestamp=None),
    *[stored(block_timestamp=noon_plus(days=-1))] * 2,
]
EXPECTED_ROWS = [
    *RETAINED_ROWS,
    stored(),
    *[stored(**overrides) for overrides in OVERSIZED_OVERRIDES],
]


@pytest.fixture
def site(make_site):
    transfers = [
        transfer(**overrides)
        for overrides in [
            *OVERSIZED_OVERRIDES,
            {},
            {"block_timestamp": noon_plus(days=-2)},
        ]
    ]
    return make_site(
        token_transfers=transfers,
        tokens=[token()],
        loaded_transfers=[stored(value="old"), *RETAINED_ROWS],
    )


def test_widening_reloads_only_rejected_days_and_is_idempotent(site):
    unaffected_files = {
        file for file in list_data_files(site.target.location) if "05-05" not in file
    }
    for _ in range(2):
        assert_same_rows(
            widen_target(site),
            [(noon_plus().date(), 2, 1), (noon_plus(days=1).date(), 1, 1)],
        )
        assert_same_rows(
            site.spark.table(site.target.name).drop("block_date"), values(EXPECTED_ROWS)
        )
    assert unaffected_files <= list_data_files(site.target.location)
    site.spark.sql(f"DROP TABLE {site.target.name}")
    set_up(site)
    assert site.target.read().schema.simpleString() == WIDE_LIMITS.schema.simpleString()
    assert site.target.read().filter(f"log_index < {2**32}").count() == len(
        EXPECTED_ROWS
    )
    assert {row.max_chars for row in describe_target(site.target).collect()} == {None}


@pytest.mark.parametrize(
    "stop",
    [
        (SparkSession, "sql", 1),
        (SparkSession, "sql", 4),
        (Transaction, "_commit"),
        (TargetTable, "_overwrite_days"),
    ],
    ids=[
        "before the new definition",
        "without any definition",
        "before the commit",
        "after the commit",
    ],
)
def test_rerun_completes_interrupted_migration(site, stop):
    with killed_at(*stop):
        widen_target(site)
    widen_target(site)
    assert_same_rows(site.target.read(), values(EXPECTED_ROWS))
