"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import random
import re
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, written_plans
from tests.odd_tables import OVERSIZED_TEXT, make_edge_case_tables
from tests.rows import (
    noon_plus,
    write_input_tables,
    make_df,
    staged,
    stored,
    token,
    transfer,
    values,
)
from tokenwharf.plans.sql import EXTRACT, TARGET_AND_QUARANTINE
from tokenwharf.schemas import (
    INT64,
    STAGING_SCHEMA,
    TARGET_SCHEMA,
    TOKENS_SCHEMA,
    TRANSFERS_SCHEMA,
    build_schema,
)
from tokenwharf.session import overridden
from tokenwharf.sources.lake import LakeArchive, file_name
from tokenwharf.sources.storage import Location, ScratchSpace
from tokenwharf.sources.tables import ExternalTable, InputTables
from tokenwharf.streaming import sql
from tokenwharf.streaming.batch_table import MicroBatchTable
from tokenwharf.streaming.late_match import LateMetadataJoin
from tokenwharf.streaming.live_tables import (
    Balances,
    CurrentTokens,
    ForkDetector,
    QualityCounts,
    TokenWindows,
)
from tokenwharf.streaming.loaders import start_ingest, start_lake_loader
from tokenwharf.streaming.runner import StreamConfig
from tokenwharf.streaming.seen_rows import DeduplicationStore

TABLES = make_edge_case_tables(seed=1)
STREAM_SETTINGS = StreamConfig(state_partitions=2)


def split_into_three_batches(*table_names):
    """Randomly split the rows of the named tables into three input batches."""
    shuffled = {
        name: random.Random(2).sample(TABLES[name], len(TABLES[name]))
        for name in table_names
    }
    return [
        {name: rows[offset::3] for name, rows in shuffled.items()}
        for offset in range(3)
    ]


def delete_last_commit(site):
    """Delete the last checkpoint commit to simulate a crash just after the batch's writes."""
    (commits_dir,) = Path(site.root).glob("streams/*/checkpoint/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_stream_with_replay(site, start_query, batches):
    """Restart the stream for each input batch and force a replay of the second."""
    for index, tables in enumerate(batches):
        write_input_tables(site.tables.folder, **tables)
        start_query().awaitTermination()
        if index == 1:
            delete_last_commit(site)
            start_query().awaitTermination()


def test_ingest(make_site):
    site = make_site(tokens=TABLES["tokens"])
    run_stream_with_replay(
        site,
        lambda: start_ingest(site, site.tables.stream("token_transfers")),
        split_into_three_batches("token_transfers"),
    )
    assert_matches_sql(site.target.read(), site.tables.folder, sql.INGESTED_TARGET)
    quarantine_sql = f"SELECT * EXCLUDE (destination) FROM ({TARGET_AND_QUARANTINE}) WHERE destination = 'quarantine'"
    assert not site.quarantine.read().isEmpty()
    assert_matches_sql(site.quarantine.read(), site.tables.folder, quarantine_sql)


def test_ingest_deduplicates_against_target_using_binary_encoding(make_site):
    site = make_site(
        token_transfers=[transfer(), transfer(block_hash="0xB1")], tokens=[token()]
    )
    with site.target.change() as txn:
        txn.append(make_df(site.spark, TARGET_SCHEMA, [stored()]))
    with written_plans(site.spark) as plans:
        start_ingest(site, site.tables.stream("token_transfers")).awaitTermination()
    assert re.search(r"Union(?s:.*)unhex", plans[-1])
    assert_same_rows(site.target.read(), values([stored(), stored(block_hash="0xB1")]))


def test_lake_loader_reads_from_archive(make_site):
    site = make_site(
        lake_records=TABLES["lake_records"], loaded_transfers=TABLES["loaded_transfers"]
    )
    files = sorted(
        TABLES["lake_files"], key=lambda file: (file["written_at"], file["file_name"])
    )
    batches = [
        {"lake_files": batch_files}
        for batch_files in (files[:1], files[1:5], files[5:])
    ]
    run_stream_with_replay(
        site, lambda: start_lake_loader(site, LakeArchive(site.tables)), batches
    )
    assert_matches_sql(
        site.target.read(), site.tables.folder, sql.TARGET_AFTER_ARRIVALS
    )


def test_lake_loader_processes_exports_exactly_once_and_reports_skipped_files(
    make_site,
):
    site = make_site()
    site.lake.export(
        "a",
        make_df(
            site.spark,
            STAGING_SCHEMA,
            [staged(eth_value="1"), staged(block_timestamp=None)],
        ),
    )
    start_lake_loader(site, site.lake).awaitTermination()
    delete_last_commit(site)
    site.lake.export("b", make_df(site.spark, STAGING_SCHEMA, [staged(eth_value="2")]))
    site.lake.export(
        "c", make_df(site.spark, STAGING_SCHEMA, [staged(eth_value=OVERSIZED_TEXT)])
    )
    start_lake_loader(site, site.lake).awaitTermination()
    assert_same_rows(
        site.target.read(), values([stored(value="2"), stored(block_timestamp=None)])
    )
    (report,) = site.reports.location.children()
    assert_same_rows(site.reports.read(report.name), [(file_name("c"), "too_long", 1)])


def test_external_source_stream_is_cast_to_declared_schema(make_site, tmp_path):
    site = make_site()
    path = str(tmp_path / "listings")
    tokens_df = make_df(site.spark, TOKENS_SCHEMA, [token()])
    tokens_df.withColumn("decimals", tokens_df.decimals.cast("int")).write.orc(path)
    tables = InputTables(
        site.spark, "", {"tokens": ExternalTable(format="orc", options={"path": path})}
    )
    current_tokens = CurrentTokens(site.folder("streams/tokens"))
    current_tokens.start(tables.stream("tokens")).awaitTermination()
    assert_same_rows(
        current_tokens.read(), [("0xaa", "AA", "Token A", "18", "1000", 1)]
    )


def test_current_tokens(make_site):
    site = make_site()
    current_tokens = CurrentTokens(site.folder("streams/tokens"))
    run_stream_with_replay(
        site,
        lambda: current_tokens.start(site.tables.stream("tokens")),
        split_into_three_batches("tokens"),
    )
    assert_matches_sql(current_tokens.read(), site.tables.folder, sql.CURRENT_TOKENS)


def test_quality_counts(make_site):
    site = make_site(tokens=TABLES["tokens"])
    counts = QualityCounts(site.folder("streams/quality"))
    transfers_df = site.tables.stream("token_transfers")
    run_stream_with_replay(
        site,
        lambda: counts.start(transfers_df, site.tables.tokens),
        split_into_three_batches("token_transfers"),
    )
    assert_matches_sql(counts.read(), site.tables.folder, sql.QUALITY_COUNTS)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (TokenWindows, sql.TOKEN_WINDOWS),
        (Balances, sql.BALANCES),
        (ForkDetector, sql.FORKED_HEIGHTS),
    ],
    ids=["windows", "balances", "forks"],
)
def test_stateful_tables(make_site, kind, statement):
    site = make_site()
    table = kind(site.folder("streams/table"))
    run_stream_with_replay(
        site,
        lambda: table.start(site.tables.stream("token_transfers"), STREAM_SETTINGS),
        split_into_three_batches("token_transfers"),
    )
    assert_matches_sql(table.read(), site.tables.folder, statement)
    assert site.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_zero_balance_is_removed_while_stream_is_running(make_site):
    site = make_site(token_transfers=[transfer()])
    balances = Balances(site.folder("streams/balances"))
    query = balances.start(
        site.tables.stream("token_transfers"),
        StreamConfig("100 milliseconds", state_partitions=1),
    )
    try:
        query.processAllAvailable()
        assert_same_rows(
            balances.read(), [("0xaa", "0x01", "-100"), ("0xaa", "0x02", "100")]
        )
        write_input_tables(
            site.tables.folder,
            token_transfers=[
                transfer(),
                transfer(from_address="0x02", to_address="0x03"),
            ],
        )
        query.processAllAvailable()
        assert_same_rows(
            balances.read(), [("0xaa", "0x01", "-100"), ("0xaa", "0x03", "100")]
        )
    finally:
        query.stop()


def test_deduplication_store_drops_duplicates_and_reads_only_matching_partitions(
    spark, tmp_path
):
    dedup_store = DeduplicationStore(Location(spark, tmp_path / "seen"))
    scratch = ScratchSpace(spark, "batch", Location(spark, tmp_path))
    rows = [
        transfer(),
        transfer(value=None),
        transfer(value=""),
        dict.fromkeys(TRANSFERS_SCHEMA.names),
    ]
    history = rows + [
        transfer(block_timestamp=noon_plus(days=days)) for days in (1, 2, 400)
    ]
    assert_same_rows(
        dedup_store.admit(make_df(spark, TRANSFERS_SCHEMA, history * 1000), 0, scratch),
        values(history),
    )
    late_df = make_df(spark, TRANSFERS_SCHEMA, [*rows, transfer(log_index=2)])
    for batch_id, expected in [
        (1, [transfer(log_index=2)]),
        (1, [transfer(log_index=2)]),
        (2, []),
    ]:
        assert_same_rows(
            dedup_store.admit(late_df, batch_id, scratch), values(expected)
        )
    scanned_partitions = {
        Path(file).parents[1].name
        for file in dedup_store.earlier(late_df, 3).inputFiles()
    }
    assert scanned_partitions == {"day=2023-05-05", "day=undated"}


def start_match(metadata_join, site):
    return metadata_join.start(
        site.tables.stream("token_transfers"),
        site.tables.stream("tokens"),
        STREAM_SETTINGS,
    )


@pytest.mark.parametrize("snapshot_every", [2, 50])
def test_late_metadata_join(make_site, snapshot_every):
    site = make_site()
    metadata_join = LateMetadataJoin(site.folder("streams/match"), snapshot_every)
    run_stream_with_replay(
        site,
        lambda: start_match(metadata_join, site),
        split_into_three_batches("token_transfers", "tokens"),
    )
    assert_matches_sql(metadata_join.released(), site.tables.folder, EXTRACT)
    assert_matches_sql(
        metadata_join.status(), site.tables.folder, sql.LATE_MATCH_STATUS
    )


def test_pending_transfer_survives_restart_and_is_emitted_when_metadata_arrives(
    make_site,
):
    site = make_site(token_transfers=[transfer()])
    metadata_join = LateMetadataJoin(site.folder("streams/match"))
    start_match(metadata_join, site).awaitTermination()
    assert_same_rows(metadata_join.pending(), values([transfer()]))
    assert metadata_join.released().isEmpty()
    write_input_tables(site.tables.folder, tokens=[token()])
    start_match(metadata_join, site).awaitTermination()
    assert metadata_join.pending().isEmpty()
    assert_same_rows(metadata_join.released(), values([staged()]))


def test_pending_transfers_are_selected_without_shuffle_for_large_token_table(
    make_site,
):
    rng = random.Random(6)
    unmatched_transfer = transfer(token_address="0xbb")
    tokens = [
        token(),
        *[token(address=f"0x{rng.getrandbits(160):040x}") for _ in range(5000)],
    ]
    matched_transfers = [
        transfer(transaction_hash=f"0x{rng.getrandbits(256):064x}") for _ in range(500)
    ]
    site = make_site(
        token_transfers=[*matched_transfers, unmatched_transfer], tokens=tokens
    )
    metadata_join = LateMetadataJoin(site.folder("streams/match"))
    low_threshold_conf = {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    with overridden(site.spark, low_threshold_conf), written_plans(site.spark) as plans:
        start_match(metadata_join, site).awaitTermination()
    assert (
        sum("SortMergeJoin" in plan and "transaction_hash" in plan for plan in plans)
        == 1
    )
    assert_same_rows(
        metadata_join.status(), [("0xaa", 500, 1, 500, 0), ("0xbb", 1, 0, 0, 1)]
    )


def test_batch_table_reads_from_latest_snapshot_and_ignores_incomplete_batches(
    spark, tmp_path
):
    schema = build_schema(total=INT64)
    table = MicroBatchTable(
        Location(spark, tmp_path),
        schema,
        lambda df: df.selectExpr("sum(total) AS total"),
        3,
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.add(make_df(spark, schema, [{"total": 10**batch_id}]), batch_id)
    make_df(spark, schema, [{"total": 5}]).write.parquet(
        str(tmp_path / "batch-000000000004")
    )
    assert_same_rows(table.read(), [(1111,)])
    assert_same_rows(table.read(before=2), [(11,)])
    assert {Path(file).parent.name[-1] for file in table.read().inputFiles()} == {
        "2",
        "3",
    }


def test_append_only_table_is_read_from_a_few_snapshots(spark, tmp_path):
    table = MicroBatchTable(
        Location(spark, tmp_path), build_schema(id=INT64), snapshot_every=2
    )
    for batch_id in range(11):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_same_rows(table.read(), spark.range(11))
    assert {Path(file).parent.name[-2:] for file in table.read().inputFiles()} == {
        "07",
        "09",
        "10",
    }
