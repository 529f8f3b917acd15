"""Test the extract operator and its source readers."""

import re
from datetime import date, datetime

import pytest
from pyspark.errors import NumberFormatException, PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan
from tests.rows import noon_plus, make_df, staged, token, transfer, values
from tokenwharf.functions.days import block_date
from tokenwharf.functions.rules import REQUIRED_COLUMNS
from tokenwharf.operators.extract import extract
from tokenwharf.schemas import (
    STAGING_SCHEMA,
    TEXT,
    TOKENS_SCHEMA,
    TRANSFERS_SCHEMA,
    build_schema,
)
from tokenwharf.session import overridden
from tokenwharf.sources.tables import ExternalTable, InputTables, conform_to_schema


@pytest.fixture
def extract_of(spark):
    def run_extract(transfers, tokens=None, **options):
        return extract(
            make_df(spark, TRANSFERS_SCHEMA, transfers),
            make_df(spark, TOKENS_SCHEMA, tokens or [token()]),
            **options
        )

    return run_extract


def test_output_uses_transfer_amount_and_block(extract_of):
    result_df = extract_of([transfer(value="12345")])
    assert result_df.schema.simpleString() == STAGING_SCHEMA.simpleString()
    assert_same_rows(result_df, values([staged(eth_value="12345")]))


def test_drops_rows_that_fail_validation(extract_of):
    invalid_addresses = ["0Xaa", "aa", " 0xaa", ""]
    invalid_rows = [transfer(**{column: None}) for column in REQUIRED_COLUMNS]
    invalid_rows += [
        transfer(token_address=address)
        for address in [*invalid_addresses, "0xAA", "0xunlisted"]
    ]
    invalid_rows += [
        transfer(**{column: value})
        for column in ("log_index", "block_number")
        for value in (0, -1)
    ]
    null_addresses = {"from_address": None, "to_address": None}
    listings = [
        token(address=address) for address in ["0xaa", None, *invalid_addresses]
    ]
    result_df = extract_of(
        [*invalid_rows, transfer(value=None, **null_addresses)], listings
    )
    assert_same_rows(result_df, values([staged(eth_value=None, **null_addresses)]))


def test_deduplicates_transfers_and_emits_one_row_per_metadata_version(extract_of):
    listings = [
        token(),
        token(),
        token(block_number=7),
        token(name=None),
        token(name=""),
    ]
    result_df = extract_of([transfer(value=None)] * 3, listings)
    assert_same_rows(
        result_df,
        values(staged(eth_value=None, name=name) for name in ("Token A", None, "")),
    )


@pytest.mark.parametrize(
    ("first_day", "last_day", "kept"),
    [
        ("2023-05-05", "2023-05-05", [1, 2]),
        (date(2023, 5, 4), "2023-05-05", [0, 1, 2]),
        ("2023-05-05", None, [1, 2, 3]),
    ],
)
def test_date_range_is_inclusive_and_covers_full_days(
    extract_of, first_day, last_day, kept
):
    timestamps = [
        noon_plus(hours=-12, microseconds=-1),
        noon_plus(hours=-12),
        noon_plus(hours=12, microseconds=-1),
        noon_plus(hours=12),
    ]
    transfers = [transfer(block_timestamp=timestamp) for timestamp in timestamps]
    result_df = extract_of(transfers, first_day=first_day, last_day=last_day)
    assert sorted(row.block_timestamp for row in result_df.collect()) == [
        timestamps[index] for index in kept
    ]


def test_rejects_invalid_date(extract_of):
    with pytest.raises(ValueError):
        extract_of([transfer()], first_day="2023-05-05' OR true --")


def test_limit_returns_earliest_rows_regardless_of_input_order(extract_of):
    rows = [transfer(value=value) for value in ("2", None, "10", "10")]
    rows += [transfer(block_timestamp=noon_plus(hours=-1), value="9")]
    for input_rows in (rows, rows[::-1]):
        assert [row.eth_value for row in extract_of(input_rows, limit=3).collect()] == [
            "9",
            None,
            "10",
        ]


@pytest.mark.parametrize(("limit", "hours"), [(0, []), (2, [3, 4]), (9, [3, 4, 5])])
def test_limit_does_not_count_duplicates_or_unlisted_tokens(extract_of, limit, hours):
    unlisted_rows = [
        transfer(token_address="0xbb", block_timestamp=noon_plus(hours=hour))
        for hour in range(3)
    ]
    listed_rows = [
        transfer(block_timestamp=noon_plus(hours=hour)) for hour in (3, 4, 5)
    ]
    expected = values(staged(block_timestamp=noon_plus(hours=hour)) for hour in hours)
    assert_same_rows(extract_of(unlisted_rows + listed_rows * 3, limit=limit), expected)


def test_external_source_is_cast_to_schema_with_utc_timestamps(spark, tmp_path):
    source_df = make_df(spark, TRANSFERS_SCHEMA, [transfer()]).selectExpr(
        "* EXCEPT (value, log_index, block_number, block_timestamp)",
        "CAST(value AS DECIMAL(38, 0)) AS value",
        "STRING(log_index) AS log_index",
        "INT(block_number) AS block_number",
        "explode(array(TIMESTAMP '2023-05-05 23:30:00Z', TIMESTAMP '2023-05-04 23:30:00Z')) AS block_timestamp",
    )
    source_df.write.orc(str(tmp_path / "orc"))
    tables = InputTables(
        spark,
        "",
        {
            "token_transfers": ExternalTable(
                format="orc", options={"path": str(tmp_path / "orc")}
            )
        },
    )
    transfers_df = tables.transfers("2023-05-05", "2023-05-05")
    assert transfers_df.schema.simpleString() == TRANSFERS_SCHEMA.simpleString()
    assert_same_rows(
        transfers_df, values([transfer(block_timestamp=datetime(2023, 5, 5, 23, 30))])
    )


def test_external_source_can_be_a_catalog_table(spark):
    make_df(spark, TOKENS_SCHEMA, [token()]).createOrReplaceTempView("listed_tokens")
    assert_same_rows(
        InputTables(
            spark, "", {"tokens": ExternalTable(table="listed_tokens")}
        ).tokens(),
        values([token()]),
    )


def test_invalid_cast_raises(spark):
    strings_df = make_df(
        spark,
        build_schema(**dict.fromkeys(TRANSFERS_SCHEMA.names, TEXT)),
        [{"log_index": "seven"}],
    )
    with pytest.raises(NumberFormatException):
        conform_to_schema(strings_df, TRANSFERS_SCHEMA).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "value", ["'seven'", "'1.5'", "1.5", "9223372036854775808", "1e30D"]
)
def test_invalid_or_lossy_integer_cast_raises_regardless_of_ansi_mode(
    spark, ansi, value
):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="CAST_|no bigint"
    ):
        conform_to_schema(
            make_df(spark, TRANSFERS_SCHEMA, [transfer()]).withColumn(
                "log_index", F.expr(value)
            ),
            TRANSFERS_SCHEMA,
        ).collect()


def test_casting_parquet_source_preserves_predicate_pushdown(spark, tmp_path):
    timestamp_col = F.explode(
        F.expr(
            "array(TIMESTAMP '2023-05-05 23:30:00Z', TIMESTAMP '2023-05-04 23:30:00Z')"
        )
    )
    source_df = make_df(spark, TRANSFERS_SCHEMA, [transfer()]).withColumns(
        {"log_index": F.lit("01"), "block_timestamp": timestamp_col}
    )
    source_df.write.parquet(str(tmp_path / "token_transfers.parquet"))
    make_df(spark, TOKENS_SCHEMA, [token()]).withColumn(
        "decimals", F.lit(18)
    ).write.parquet(str(tmp_path / "tokens.parquet"))
    tables = InputTables(spark, str(tmp_path))
    batch_df = extract(tables.transfers("2023-05-05", "2023-05-05"), tables.tokens())
    assert batch_df.schema.simpleString() == STAGING_SCHEMA.simpleString()
    assert_same_rows(
        batch_df, values([staged(block_timestamp=datetime(2023, 5, 5, 23, 30))])
    )
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", get_physical_plan(batch_df))
    )
    assert (
        "GreaterThanOrEqual(block_timestamp" in pushed_filters
        and "StringStartsWith(token_address,0x)" in pushed_filters
    )


def test_date_filter_prunes_source_partitions(spark, tmp_path):
    source_path = tmp_path / "token_transfers.parquet"
    transfers_df = make_df(spark, TRANSFERS_SCHEMA, [transfer()]).select(
        "*", block_date()
    )
    transfers_df.write.partitionBy("block_date").parquet(str(source_path))
    # Add a deliberately corrupt test file so the read fails unless its partition is pruned.
    (source_path / "block_date=2023-05-04").mkdir()
    (source_path / "block_date=2023-05-04" / "part-0.parquet").write_text("not Parquet")
    assert_same_rows(
        InputTables(spark, str(tmp_path)).transfers("2023-05-05", "2023-05-05"),
        values([transfer()]),
    )
