"""Tables maintained incrementally by a stream. Each is stored with its checkpoint in its own folder, `home`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenwharf.analytics.balances import HOLDING_KEY, to_postings, with_amounts
from tokenwharf.audits.losses import with_outcome
from tokenwharf.functions.amounts import AMOUNT_SCHEMA, format_amount, sum_amounts
from tokenwharf.functions.days import hour_start
from tokenwharf.functions.rules import first_failed_rule
from tokenwharf.operators.listings import latest_listings
from tokenwharf.schemas import INT64, METADATA_COLUMNS, TEXT, TIMESTAMP, build_schema
from tokenwharf.sources.storage import Location
from tokenwharf.streaming.batch_table import MicroBatchTable
from tokenwharf.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    start,
    start_deduplicated_stream,
)


class CurrentTokens:
    """The latest listing for each token. A late-arriving older listing does not overwrite a newer one."""

    def __init__(self, home: Location):
        self.home = home
        schema = build_schema(
            address=TEXT, **dict.fromkeys(METADATA_COLUMNS, TEXT), block_number=INT64
        )
        self._table = MicroBatchTable(home / "tokens", schema, fold=latest_listings)

    def start(
        self, listings: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start(
            listings,
            self.home,
            lambda batch_df, batch_id: self._table.add(
                latest_listings(batch_df), batch_id
            ),
            config,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class QualityCounts:
    """Hourly counts of the source rows that pass the extract's validation and of those that fail each rule."""

    def __init__(self, home: Location):
        self.home = home
        schema = build_schema(hour_start=TIMESTAMP, outcome=TEXT, row_count=INT64)
        self._table = MicroBatchTable(home / "counts", schema, fold=self._summed)

    def start(
        self,
        transfers: DataFrame,
        read_tokens: Callable[[], DataFrame],
        config: StreamConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start the stream. `read_tokens` is called for every micro-batch to pick up new listings."""

        def count_outcomes(batch_df: DataFrame, batch_id: int) -> None:
            # Pre-aggregate so that the join sees only a few rows per token and hour, even for hot tokens.
            counts = batch_df.groupBy(batch_df.columns).agg(
                F.count("*").alias("row_count")
            )
            self._table.add(self._summed(with_outcome(counts, read_tokens())), batch_id)

        checked_df = transfers.select(
            "token_address", hour_start(), first_failed_rule().alias("broken_rule")
        )
        return start(checked_df, self.home, count_outcomes, config)

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start", "outcome").agg(
            F.sum("row_count").alias("row_count")
        )


class ForkDetector:
    """Detects block heights received with more than one hash, which may require a rollback.

    The state holds only the minimum and maximum hash per height, which differ whenever any two hashes do.
    """

    def __init__(self, home: Location):
        self.home = home
        schema = build_schema(block_number=INT64, least_hash=TEXT, greatest_hash=TEXT)
        self._table = MicroBatchTable(home / "forks", schema, fold=self._extremes)

    def start(
        self, transfers: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        valid_df = transfers.filter(
            (transfers.block_number > 0) & transfers.block_hash.isNotNull()
        )
        hash_bounds = self._extremes(
            valid_df.withColumns(
                dict.fromkeys(["least_hash", "greatest_hash"], valid_df.block_hash)
            )
        )
        forks = hash_bounds.filter(hash_bounds.least_hash != hash_bounds.greatest_hash)
        return start(forks, self.home, self._table.add, config, "update")

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _extremes(block_hashes: DataFrame) -> DataFrame:
        return block_hashes.groupBy("block_number").agg(
            F.min("least_hash").alias("least_hash"),
            F.max("greatest_hash").alias("greatest_hash"),
        )


class TokenWindows:
    """The distinct transfer count and highest block number per token and sliding time window."""

    def __init__(
        self, home: Location, length: str = "1 hour", slide: str = "15 minutes"
    ):
        self.home = home
        self.length = length
        self.slide = slide
        schema = build_schema(
            token_address=TEXT,
            window_start=TIMESTAMP,
            transfers=INT64,
            last_block=INT64,
        )
        self._table = MicroBatchTable(home / "windows", schema, fold=self._summed)

    def start(
        self, transfers: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        valid_df = transfers.dropna(subset=["token_address", "block_timestamp"])
        return start_deduplicated_stream(valid_df, self.home, self._count, config)

    def read(self) -> DataFrame:
        return self._table.read()

    def _count(self, transfers: DataFrame, batch_id: int) -> None:
        windowed_df = transfers.select(
            "token_address",
            F.window("block_timestamp", self.length, self.slide)["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("transfers"),
            F.col("block_number").alias("last_block"),
        )
        self._table.add(self._summed(windowed_df), batch_id)

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("token_address", "window_start").agg(
            F.sum("transfers").alias("transfers"),
            F.max("last_block").alias("last_block"),
        )


class Balances:
    """The exact net balance per token and address. Each batch writes its net deltas, which snapshots sum."""

    def __init__(self, home: Location):
        self.home = home
        schema = build_schema(token_address=TEXT, address=TEXT, amount=AMOUNT_SCHEMA)
        self._table = MicroBatchTable(home / "balances", schema, fold=self._summed)

    def start(
        self, transfers: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_deduplicated_stream(
            with_amounts(transfers), self.home, self._post, config
        )

    def read(self) -> DataFrame:
        """Return the non-zero balances."""
        balances = self._table.read().select(
            *HOLDING_KEY, format_amount(F.col("amount")).alias("balance")
        )
        return balances.filter(balances.balance != "0")

    def _post(self, transfers: DataFrame, batch_id: int) -> None:
        self._table.add(self._summed(to_postings(transfers)), batch_id)

    @staticmethod
    def _summed(postings: DataFrame) -> DataFrame:
        return postings.groupBy(HOLDING_KEY).agg(
            sum_amounts(postings.amount).alias("amount")
        )
