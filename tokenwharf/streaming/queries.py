"""Run each stream over a folder of tables until all available files are processed.

Every function takes a session and that folder, runs in a sandbox, and returns the stream's output.
"""

from pyspark.sql import DataFrame, SparkSession

from tokenwharf.plans.sandbox import (
    create_empty_sandbox,
    create_loaded_sandbox,
    create_sandbox,
)
from tokenwharf.sources.lake import LakeArchive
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


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transfers into a new target and return its rows."""
    site = create_empty_sandbox(spark, data_dir)
    start_ingest(site, site.tables.stream("token_transfers")).awaitTermination()
    return site.target.read()


def stream_lake_loader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived lake's files as a stream of arrivals and return the target's rows."""
    site = create_loaded_sandbox(spark, data_dir)
    start_lake_loader(site, LakeArchive(site.tables)).awaitTermination()
    return site.target.read()


def stream_token_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of listings and return each token's current metadata."""
    site = create_sandbox(spark, data_dir)
    tokens = CurrentTokens(site.folder("streams/tokens"))
    tokens.start(site.tables.stream("tokens")).awaitTermination()
    return tokens.read()


def stream_late_token_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transfer and listing streams and return the emitted and pending counts per token."""
    site = create_sandbox(spark, data_dir)
    metadata_join = LateMetadataJoin(site.folder("streams/late_match"))
    metadata_join.start(
        site.tables.stream("token_transfers"), site.tables.stream("tokens")
    ).awaitTermination()
    return metadata_join.status()


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of the streamed rows that pass the extract's rules and of those that fail each rule."""
    site = create_sandbox(spark, data_dir)
    counts = QualityCounts(site.folder("streams/quality"))
    counts.start(
        site.tables.stream("token_transfers"), site.tables.tokens
    ).awaitTermination()
    return counts.read()


def stream_fork_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block heights that appear in the stream with more than one hash."""
    site = create_sandbox(spark, data_dir)
    detector = ForkDetector(site.folder("streams/forks"))
    detector.start(
        site.tables.stream("token_transfers"), _build_stream_config(spark)
    ).awaitTermination()
    return detector.read()


def stream_token_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's streamed activity in one-hour windows that slide every 15 minutes."""
    site = create_sandbox(spark, data_dir)
    windows = TokenWindows(site.folder("streams/windows"))
    windows.start(site.tables.stream("token_transfers")).awaitTermination()
    return windows.read()


def stream_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact non-zero balances computed from a stream of transfers."""
    site = create_sandbox(spark, data_dir)
    balances = Balances(site.folder("streams/balances"))
    balances.start(site.tables.stream("token_transfers")).awaitTermination()
    return balances.read()


def _build_stream_config(spark: SparkSession) -> StreamConfig:
    """Use one state partition per core: each has a fixed overhead per batch, and Spark cannot coalesce small ones."""
    return StreamConfig(state_partitions=spark.sparkContext.defaultParallelism)
