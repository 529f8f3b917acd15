"""Tests for JDBC loads against a Derby database embedded in the test session."""

from dataclasses import replace
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_same_rows
from tests.faults import killed_at
from tests.odd_tables import OVERSIZED_TEXT, MAX_LENGTH_TEXT
from tests.rows import noon_plus, make_df, staged, stored, token, transfer, values
from tokenwharf.operators.admission import validate_staged
from tokenwharf.plans.load import load_database, load_file
from tokenwharf.plans.modes import upsert_log_keys
from tokenwharf.plans.site import set_up
from tokenwharf.schemas import STAGING_SCHEMA, TARGET_SCHEMA
from tokenwharf.session import overridden
from tokenwharf.sources.database import (
    SETTINGS_PREFIX,
    ConnectionConfig,
    DatabaseTarget,
)

RETAINED_ROWS = [
    stored(block_timestamp=noon_plus(microseconds=1)),
    stored(block_timestamp=None),
    dict.fromkeys(TARGET_SCHEMA.names),
]
INITIAL_ROWS = [stored(value="old"), *RETAINED_ROWS]


@pytest.fixture
def site(make_site):
    site = make_site(token_transfers=[transfer()], tokens=[token()])
    site = replace(site, connection=ConnectionConfig.embedded(site.folder("database")))
    set_up(site)
    site.database.replace_timestamps(
        make_df(site.spark, TARGET_SCHEMA, INITIAL_ROWS), len(INITIAL_ROWS)
    )
    return site


def load(site, rows):
    return load_database(
        site, validate_staged(make_df(site.spark, STAGING_SCHEMA, rows))
    )


def assert_table_rows(site, expected_rows):
    assert_same_rows(site.database.read(), values(expected_rows))
    assert site.database.tables() == {site.table}


def test_load_replaces_by_timestamp_and_is_idempotent(site):
    batch = [staged(name=MAX_LENGTH_TEXT), staged(name="", symbol=None, decimals="1 ")]
    for _ in range(2):
        load(site, batch)
        assert_table_rows(site, RETAINED_ROWS + [stored(**row) for row in batch])


def test_load_with_oversized_value_is_rejected(site):
    assert load(site, [staged(), staged(name=OVERSIZED_TEXT)]).refused
    assert_table_rows(site, INITIAL_ROWS)


def test_failed_insert_rolls_back_delete_and_drops_staging_table(site):
    site.database._transaction(
        f"ALTER TABLE {site.database.name} ADD CHECK (log_index < 100)"
    )
    with pytest.raises(Py4JJavaError, match="check constraint"):
        load(site, [staged(log_index=100)])
    assert_table_rows(site, INITIAL_ROWS)


def test_detects_duplicate_rows_from_task_retry(site):
    with pytest.raises(RuntimeError, match="2 rows instead of 1"):
        site.database.replace_timestamps(
            make_df(site.spark, TARGET_SCHEMA, [stored()] * 2), 1
        )
    assert_table_rows(site, INITIAL_ROWS)


def test_staging_table_is_reloaded_after_duplicate_write(site, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer)

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    load(site, [staged()])
    assert_table_rows(site, [*RETAINED_ROWS, stored()])


def test_lake_file_is_loaded_into_both_stores_or_neither(site):
    for suffix, rows in {
        "good": [staged()],
        "bad": [staged(eth_value="1"), staged(name=OVERSIZED_TEXT)],
    }.items():
        site.lake.export(suffix, make_df(site.spark, STAGING_SCHEMA, rows))
        assert load_file(site, suffix).refused == (suffix == "bad")
        assert_table_rows(site, [*RETAINED_ROWS, stored()])
        assert_same_rows(site.target.read(), values([stored()]))


def test_upsert_syncs_to_database_when_retried_after_crash(site):
    with site.target.change() as change:
        change.append(make_df(site.spark, TARGET_SCHEMA, INITIAL_ROWS))
    site.lake.export(
        "moved",
        make_df(
            site.spark, STAGING_SCHEMA, [staged(block_timestamp=noon_plus(days=1))]
        ),
    )
    with killed_at(DatabaseTarget, "replace_days"):
        load_file(site, "moved", mode=upsert_log_keys, receipt="once")
    load_file(site, "moved", mode=upsert_log_keys, receipt="once")
    assert_table_rows(
        site,
        [dict.fromkeys(TARGET_SCHEMA.names), stored(block_timestamp=noon_plus(days=1))],
    )


def test_widened_target_rows_that_overflow_database_are_reported(site):
    site.target.widen()
    rows = [
        staged(block_timestamp=noon_plus(days=1), log_index=index)
        for index in (1, 2**40)
    ]
    site.lake.export("wide", make_df(site.spark, STAGING_SCHEMA, rows))
    assert load_file(site, "wide").rows == site.target.read().count() == 2
    assert_table_rows(site, [*INITIAL_ROWS, stored(block_timestamp=noon_plus(days=1))])
    assert [
        row.misfit_column for row in site.reports.read("left_out_of_database").collect()
    ] == ["log_index"]


def test_direct_load_requires_empty_table(site):
    with pytest.raises(ValueError, match="already holds rows"):
        site.database.fill(make_df(site.spark, TARGET_SCHEMA, [stored()]), 1)
    assert_table_rows(site, INITIAL_ROWS)


def test_connection_reads_session_config_and_hides_password_in_repr(spark):
    # The URL and credentials are fake.
    settings = {
        "url": "jdbc:postgresql://db.invalid/chain",
        "user": "loader",
        "password": "not-a-real-password",
    }
    assert ConnectionConfig.from_session(spark) is None
    with overridden(
        spark, {SETTINGS_PREFIX + key: value for key, value in settings.items()}
    ):
        connection = ConnectionConfig.from_session(spark)
    assert settings.items() <= connection.options.items()
    assert (connection.dialect.limited_text, connection.dialect.bytes) == (
        "VARCHAR(50)",
        "BYTEA",
    )
    assert settings["password"] not in repr(connection)
