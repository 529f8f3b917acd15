"""Tests for the CLI and its configuration file."""

import inspect

import pytest

from tests.comparison import assert_same_rows
from tests.odd_tables import OVERSIZED_TEXT
from tests.rows import noon_plus, write_input_tables, stored, token, transfer, values
from tokenwharf import cli
from tokenwharf.config import PASSWORD_VARIABLE, read_site
from tokenwharf.sources.storage import generate_unique_name


@pytest.fixture
def config(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    transfers = [
        transfer(),
        transfer(block_timestamp=noon_plus(days=1), value=OVERSIZED_TEXT),
    ]
    source_dir = write_input_tables(
        tmp_path / "sources", token_transfers=transfers, tokens=[token()]
    )
    config_path = tmp_path / "site.toml"
    config_path.write_text(f"""
        root = "{tmp_path}"
        sources = "{source_dir}"
        namespace = "{generate_unique_name("cli")}"
        retry_delay_seconds = 0
    """)
    return config_path


def run_cli(config_path, command):
    return cli.main(["--site", str(config_path), *command.split()])


def test_exit_code_distinguishes_successful_and_rejected_loads(spark, config):
    assert run_cli(config, "daily --ds 2023-05-05") == 0
    assert run_cli(config, "daily --ds 2023-05-06") == cli.EXIT_REFUSED
    assert_same_rows(read_site(spark, config).target.read(), values([stored()]))


def test_steps_run_individually_with_intermediate_report(spark, config):
    commands = [
        "stage --last-day 2023-05-05",
        "report replace_dry_run",
        "export",
        "load --mode upsert",
        "stream tokens",
    ]
    for command in commands:
        assert run_cli(config, command) == 0
    site = read_site(spark, config)
    assert_same_rows(
        site.reports.read("replace_dry_run"), [(noon_plus().date(), 1, 1, 0, 0, 0)]
    )
    assert_same_rows(site.target.read(), values([stored()]))


def test_report_can_be_filtered_by_date_range(spark, config):
    site = read_site(spark, config)
    run_cli(config, "load-history")
    run_cli(config, "report reconcile_source_target --last-day 2023-05-05")
    assert_same_rows(
        site.reports.read("reconcile_source_target"),
        [(noon_plus().date(), 1, 1, 1, 0, 0, 0)],
    )
    run_cli(config, "report reconcile_source_target --first-day 2023-05-06")
    assert_same_rows(
        site.reports.read("reconcile_source_target"),
        [(noon_plus(days=1).date(), 1, 0, 0, 1, 0, 0)],
    )


def test_date_filtered_cumulative_report_aggregates_full_history(spark, config):
    site = read_site(spark, config)
    write_input_tables(
        site.tables.folder,
        token_transfers=[
            transfer(block_timestamp=noon_plus(days=2), value="1", from_address=None)
        ],
    )
    run_cli(config, "report daily_balance_history --first-day 2023-05-06")
    assert_same_rows(
        site.reports.read("daily_balance_history"),
        [("0xaa", "0x02", noon_plus(days=2).date(), "1", "101")],
    )
    with pytest.raises(SystemExit):
        run_cli(config, "report top_holders --first-day 2023-05-06")


@pytest.mark.parametrize(
    "line",
    [
        *"setup resume catchup load-history load-increment reload-changed rebuild validate-lake lake-retention".split(),
        *"refresh-metadata repair-placeholders roll-back-orphans train-spam score-spam".split(),
        *"stage-salvage load-missing-blocks lake-lineage sync-database widen".split(),
        "catchup --retry-refused",
        "announce --suffix 2023-05-05",
        "backfill --ds 2023-05-05",
        "bootstrap --start-date 2023-05-01 --ds 2023-05-05 --query-limit 10",
        "compact --days 2023-05-04,2023-05-05",
    ],
)
def test_parsed_options_match_job_signature(line):
    options = vars(
        cli.build_parser().parse_args(["--site", "site.toml", *line.split()])
    )
    inspect.signature(options.pop("job")).bind(**options)


def test_report_parameters_match_registered_input_tables():
    for report, *input_tables in cli.REPORTS.values():
        required = [
            name
            for name, param in inspect.signature(report).parameters.items()
            if param.default is param.empty
        ]
        assert required == [
            "stored" if table == "target" else table for table in input_tables
        ]


def test_config_defines_external_sources_and_database(spark, tmp_path, monkeypatch):
    # The URL and credentials are fake.
    monkeypatch.setenv(PASSWORD_VARIABLE, "not-a-real-password")
    config_path = tmp_path / "site.toml"
    config_path.write_text("""
        root = "/data"
        lake_path = "/lake"
        [external.tokens]
        table = "raw.tokens"
        [database]
        url = "jdbc:postgresql://db.invalid/chain"
        credentials = { user = "loader" }
    """)
    site = read_site(spark, config_path)
    assert (site.lake.location.path, site.target.name) == (
        "/lake",
        "chain.token_transfers",
    )
    assert site.tables.external["tokens"].table == "raw.tokens"
    assert site.connection.credentials == {
        "user": "loader",
        "password": "not-a-real-password",
    }
