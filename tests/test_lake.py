"""Test the data lake file format and lake-wide jobs."""

import random
import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.faults import list_data_files
from tests.odd_tables import (
    MALFORMED_RECORDS,
    EDGE_CASE_TEXTS,
    OVERSIZED_TEXT,
    VALID_EDGE_CASE_RECORDS,
)
from tests.rows import noon_plus, csv_record, make_df, staged, stored, values
from tokenwharf.operators.admission import check_records
from tokenwharf.plans import lake_jobs
from tokenwharf.plans.load import load_file
from tokenwharf.schemas import LAKE_RECORDS_SCHEMA, STAGING_SCHEMA
from tokenwharf.session import overridden
from tokenwharf.sources.csv_files import read_delivered_records
from tokenwharf.sources.lake import IncompleteExportError, file_name, collect_file_names
from tokenwharf.streaming.loaders import start_lake_loader


def export(site, suffix, rows):
    return site.lake.export(suffix, make_df(site.spark, STAGING_SCHEMA, rows))


def write_lake_file(site, suffix, records, line_end="\n"):
    name = file_name(suffix)
    Path(site.lake.location.path, name).write_bytes(
        "".join(record + line_end for record in records).encode()
    )
    site.lake.announce([name])
    return name


def pieces(site, name):
    return sorted(
        part_file
        for part_file in Path(site.lake.location.path, name).glob("part-*")
        if part_file.stat().st_size
    )


def make_csv_edge_case_rows(count):
    """Generate synthetic rows containing characters that commonly break CSV parsers."""
    rng = random.Random(1)

    def random_text():
        return rng.choice(
            [
                None,
                *EDGE_CASE_TEXTS,
                *["".join(rng.choices('a ,"\n\r\\\t#\0\x1a\x85🪙', k=5))] * 20,
            ]
        )

    string_columns = ["symbol", "name", "eth_value", "transaction_hash", "block_hash"]
    rows = [
        staged(
            log_index=i,
            block_timestamp=noon_plus(microseconds=i * 1000),
            **{column: random_text() for column in string_columns},
        )
        for i in range(count)
    ]
    return [*rows, staged(name="\n,,,,,,,,,,,,\n"), dict.fromkeys(STAGING_SCHEMA.names)]


def test_export_round_trip_is_lossless(make_site):
    site = make_site()
    rows = make_csv_edge_case_rows(1500)
    name = export(site, "backfill", rows)
    assert_same_rows(
        site.lake.read([name]), [(name, *stored(**row).values(), None) for row in rows]
    )
    assert_same_rows(
        site.lake.records().select("csv_text"), [(csv_record(row),) for row in rows]
    )


def test_export_is_plain_headerless_csv(make_site):
    site = make_site()
    row = staged(
        symbol=None,
        name='a "b", c',
        decimals="",
        eth_value=" 7\\",
        block_timestamp=noon_plus(seconds=0.25),
    )
    (part_file,) = pieces(site, export(site, "2023-05-05", [row]))
    assert part_file.parent.name == "token_transfers_2023-05-05.csv"
    expected = b'0xaa,,"a ""b"", c","",1000,0x01,0x02, 7\\,0xt1,1,2023-05-05 12:00:00.250000 UTC,10,0xb1\n'
    assert part_file.read_bytes() == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_delivered_file_round_trips_when_records_span_input_splits(
    spark, make_site, line_end
):
    site = make_site()
    rows = make_csv_edge_case_rows(300)
    name = write_lake_file(site, "delivered", map(csv_record, rows), line_end)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_same_rows(
            site.lake.read([name]),
            [(name, *stored(**row).values(), None) for row in rows],
        )


def test_unclosed_quote_does_not_concatenate_remaining_lines(make_site):
    site = make_site()
    # A synthetic, deliberately corrupt file.
    lines = ["first", '"never closed', *map(str, range(9))]
    path = (site.lake.location / write_lake_file(site, "torn", lines)).path
    records_df = read_delivered_records(site.spark, [path]).drop("file_name")
    assert_same_rows(records_df, [(1, "first", 1), (2, '"never closed', 11)])
    assert load_file(site, "torn").faults == {"field_count": 1, "quoting": 1}


def test_loads_record_spanning_twenty_thousand_lines(make_site):
    site = make_site()
    rows = [staged(block_hash='a "line",\n' * 20_000), staged(log_index=2)]
    write_lake_file(site, "long", map(csv_record, rows))
    load_file(site, "long")
    assert_same_rows(site.target.read(), values(stored(**row) for row in rows))


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_unescaped_quote_invalidates_only_its_record_and_all_errors_are_reported(
    spark, make_site, split_bytes
):
    site = make_site()
    records = [csv_record(staged(log_index=i)) for i in range(100)]
    # Deliberately corrupt three of the synthetic records.
    records[1], records[40], records[70] = (
        records[1].replace("Token A", '5" disk'),
        "too,few",
        records[70] + ",",
    )
    write_lake_file(site, "stray", records)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        result = load_file(site, "stray")
    assert (result.rows, result.faults) == (100, {"quoting": 1, "field_count": 2})
    errors_by_line = {2: "quoting", 41: "field_count", 71: "field_count"}
    expected = [
        (line, records[line - 1], line, reason)
        for line, reason in errors_by_line.items()
    ]
    assert_same_rows(site.reports.read("bad_records_stray").drop("file_name"), expected)


def record_spans(text):
    """Yield the first and last line number of each CSV record, parsing one character at a time."""
    transitions = {
        "start": {'"': "quoted"},
        "plain": {'"': "plain"},
        "quoted": {'"': "closed"},
        "closed": {'"': "quoted"},
    }
    state, start_line, line = "start", 1, 0
    for char in text:
        state = transitions[state].get(
            char,
            "quoted" if state == "quoted" else "start" if char in ",\n" else "plain",
        )
        line += char == "\n"
        if char == "\n" and state == "start":
            yield start_line, line
            start_line = line + 1
    if start_line <= line:
        yield start_line, line


def test_record_boundaries_match_sequential_parser_on_random_input(spark, make_site):
    site, rng = make_site(), random.Random(5)
    texts = ["".join(rng.choices('"",,\n\na', k=20_000)) for _ in range(4)]
    names = [write_lake_file(site, f"noise{i}", [text]) for i, text in enumerate(texts)]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        records_df = read_delivered_records(
            spark, [(site.lake.location / name).path for name in names]
        ).drop("csv_text")
    expected = [
        (start_line, name, end_line)
        for name, text in zip(names, texts)
        for start_line, end_line in record_spans(text + "\n")
    ]
    assert_same_rows(records_df, expected)


def test_reads_exported_and_delivered_files_together(make_site):
    site = make_site()
    rows = [staged(name="two\nlines"), staged(name="")]
    names = [
        export(site, "own", rows),
        write_lake_file(site, "foreign", map(csv_record, rows)),
    ]
    assert_same_rows(
        site.lake.read(names),
        [(name, *stored(**row).values(), None) for name in names for row in rows],
    )
    assert_same_rows(
        site.lake.records().drop("record_id"),
        [(name, csv_record(row)) for name in names for row in rows],
    )


def test_file_name_ignores_parent_directory_matching_lake_file_pattern(
    make_site, tmp_path
):
    site = replace(
        make_site(), lake_path=str(tmp_path / "token_transfers_old.csv" / "my lake")
    )
    name = export(site, "backfill", [staged()])
    assert [row.file_name for row in site.lake.read([name]).collect()] == [name]


def test_reports_first_error_for_each_malformed_record(spark):
    oversized_record = '"' + 'a""' * 100_000 + '"' + "," * 12
    expected = (
        MALFORMED_RECORDS
        | dict.fromkeys(VALID_EDGE_CASE_RECORDS)
        | {oversized_record: "too_long"}
    )
    checked_df = check_records(
        make_df(spark, LAKE_RECORDS_SCHEMA, [{"csv_text": text} for text in expected])
    )
    assert dict(checked_df.select("csv_text", "fault").collect()) == expected


def test_parses_quoted_and_signed_fields(spark):
    (row,) = check_records(
        make_df(spark, LAKE_RECORDS_SCHEMA, [{"csv_text": VALID_EDGE_CASE_RECORDS[1]}])
    ).collect()
    assert (row.token_address, row.symbol, row.log_index, row.block_number) == (
        "",
        None,
        7,
        -(2**31),
    )
    assert (row.block_timestamp, row.block_hash) == (datetime(2023, 5, 5), "a\nb")


def test_export_overwrites_only_the_file_with_the_same_suffix(make_site):
    site = make_site()
    other_name = export(site, "2023-05-05", [staged(log_index=1)])
    name = export(site, "backfill", [staged(log_index=2), staged(log_index=3)])
    other_part_files = pieces(site, other_name)
    export(site, "backfill", [])
    assert site.lake.read([name]).isEmpty()
    assert pieces(site, other_name) == other_part_files
    assert [
        row.file_name for row in site.lake.listing().orderBy("written_at").collect()
    ] == [other_name, name]


def test_load_rejects_export_with_missing_part_file_or_manifest(make_site):
    site = make_site()
    name = export(site, "backfill", [staged(log_index=index) for index in range(1, 9)])
    pieces(site, name)[0].unlink()
    with pytest.raises(IncompleteExportError, match="written with 8 records"):
        load_file(site, "backfill")
    Path(site.lake.location.path, name, "_seal.json").unlink()
    for suffix in ("backfill", "absent"):
        with pytest.raises(IncompleteExportError, match="no complete"):
            load_file(site, suffix)
    assert site.target.read().isEmpty()
    assert site.target.buffers.children() == []


@pytest.mark.parametrize("suffix", ["", "../up", "a/b", "*", "a.b"])
def test_file_name_rejects_unsafe_suffix(suffix):
    with pytest.raises(ValueError):
        file_name(suffix)


def test_rebuild_matches_incremental_loads(make_site):
    null_timestamp_row = staged(block_timestamp=None)
    files = {
        "b": [
            staged(eth_value="old"),
            staged(block_timestamp=noon_plus(days=-1)),
            null_timestamp_row,
        ],
        "a": [staged(eth_value="new"), staged(eth_value="new"), null_timestamp_row],
        "c": [staged(eth_value="newest"), staged(name=OVERSIZED_TEXT)],
    }
    incremental_site = make_site()
    for suffix, rows in files.items():
        export(incremental_site, suffix, rows)
        load_file(incremental_site, suffix)
    site = make_site(loaded_transfers=[stored(block_timestamp=noon_plus(days=-30))])
    for _ in range(2):
        lake_jobs.rebuild_target(site, incremental_site.lake)
        assert_same_rows(site.target.read(), incremental_site.target.read())
    assert site.target.read().count() == 5
    assert_same_rows(
        site.reports.read("skipped_files"), [(file_name("c"), "too_long", 1)]
    )


def test_expired_file_is_excluded_from_listing_and_does_not_fail_jobs(make_site):
    site = make_site()
    expired_name, retained_name = [
        export(site, str(days), [staged(block_timestamp=noon_plus(days=days))])
        for days in (1, 0)
    ]
    shutil.rmtree(Path(site.lake.location.path, expired_name))
    assert collect_file_names(site.lake.listing()) == [retained_name]
    start_lake_loader(site, site.lake).awaitTermination()
    assert_same_rows(site.target.read(), values([stored()]))
    lake_jobs.rebuild_target(site)
    assert_same_rows(site.target.read(), values([stored()]))


def test_bad_records_are_quarantined_with_their_raw_text(make_site):
    site = make_site()
    # A synthetic file in a legacy eight-column layout, with a header and a blank line.
    bad_records = [
        "sender,receiver,amount,tx,position,time,height,hash",
        "0x1,0x2,9,0xt,1,2023-05-01 00:00:00,1,0xb",
        "",
    ]
    write_lake_file(site, "old", [*bad_records, csv_record(staged())])
    lake_jobs.validate_records(site)
    report_df = site.reports.read("bad_lake_records").select("csv_text", "reason")
    assert_same_rows(report_df, [(text, "field_count") for text in bad_records])


def test_retention_purges_its_copy_without_modifying_lake_or_target(make_site):
    site = make_site(loaded_transfers=[stored(name=None)])
    files = {
        "loaded": [staged(name=None)] * 2,
        "partly": [staged(name=None), staged(name="")],
        "empty": [],
    }
    names = [export(site, suffix, rows) for suffix, rows in files.items()]
    files_before = [pieces(site, name) for name in names], list_data_files(
        site.target.location
    )
    retention = lake_jobs.purge_loaded_files(site)
    assert_same_rows(
        retention.verdicts,
        zip(names, [2, 2, 0], [0, 0, 0], [0, 1, 0], [True, False, True]),
    )
    expected_retained = [(names[1], csv_record(row)) for row in files["partly"]]
    assert_same_rows(retention.kept_records().drop("record_id"), expected_retained)
    assert (
        [pieces(site, name) for name in names],
        list_data_files(site.target.location),
    ) == files_before
    assert_same_rows(site.target.read(), values([stored(name=None)]))
