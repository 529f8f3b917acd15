"""Join the transfer stream with the token listing stream, regardless of arrival order or delay."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenwharf.operators.extract import enrich, token_metadata, filter_valid_transfers
from tokenwharf.operators.merge import (
    find_missing_rows,
    distinct_keys,
    count_copies,
    filter_by_keys,
    unmatched_rows,
)
from tokenwharf.schemas import (
    METADATA_COLUMNS,
    STAGING_SCHEMA,
    TEXT,
    TRANSFERS_SCHEMA,
    build_schema,
)
from tokenwharf.sources.storage import HIGH_COMPRESSION_CODEC, Location, ScratchSpace
from tokenwharf.streaming.batch_table import MicroBatchTable
from tokenwharf.streaming.runner import AVAILABLE_NOW, StreamConfig, start
from tokenwharf.streaming.seen_rows import DeduplicationStore

_TOKEN_KEY = ["token_address"]
_VERSIONS_SCHEMA = build_schema(
    token_address=TEXT, **dict.fromkeys(METADATA_COLUMNS, TEXT)
)
_MAX_PUSHDOWN_TOKENS = 1000


class LateMetadataJoin:
    """Emits each distinct valid transfer once per version of its token's metadata.

    A stream-stream join would keep all transfers of a hot token in a single state partition indefinitely.
    They are stored in Parquet instead, sorted by token. A token's first listing is joined only with the few pending
    transfers; the history is read only when a known token gets new metadata.
    """

    def __init__(
        self, home: Location, snapshot_every: int = MicroBatchTable.snapshot_every
    ):
        self.home = home
        self._seen = DeduplicationStore(home / "seen")
        self._arrivals = MicroBatchTable(
            home / "arrivals", TRANSFERS_SCHEMA, snapshot_every=snapshot_every
        )
        self._versions = MicroBatchTable(
            home / "versions", _VERSIONS_SCHEMA, snapshot_every=snapshot_every
        )
        self._held = MicroBatchTable(
            home / "held", TRANSFERS_SCHEMA, snapshot_every=snapshot_every
        )
        self._released = MicroBatchTable(
            home / "released", STAGING_SCHEMA, snapshot_every=snapshot_every
        )

    def start(
        self,
        transfers: DataFrame,
        listings: DataFrame,
        config: StreamConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        transfer_events = filter_valid_transfers(transfers).withColumn(
            "is_version", F.lit(False)
        )
        metadata_events = token_metadata(listings).withColumn("is_version", F.lit(True))
        return start(
            transfer_events.unionByName(metadata_events, allowMissingColumns=True),
            self.home,
            self._take,
            config,
        )

    def released(self) -> DataFrame:
        """Return all rows emitted so far, in the staging schema."""
        return self._released.read()

    def pending(self) -> DataFrame:
        """Return the transfers still waiting for their token's first listing."""
        return unmatched_rows(
            self._held.read(), distinct_keys(self._versions.read(), _TOKEN_KEY)
        )

    def status(self) -> DataFrame:
        """Count transfers, metadata versions, emitted rows and pending transfers for each token that has transfers."""
        counts = count_copies(
            transfers=self._arrivals.read().select(_TOKEN_KEY),
            versions=self._versions.read().select(_TOKEN_KEY),
            released_rows=self.released().select(_TOKEN_KEY),
            pending_transfers=self.pending().select(_TOKEN_KEY),
        )
        return counts.filter(counts.transfers > 0)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(
            self.home.spark, "batch", codec=HIGH_COMPRESSION_CODEC
        ) as scratch:
            transfers = self._seen.admit(
                batch_df.filter(~batch_df.is_version).select(TRANSFERS_SCHEMA.names),
                batch_id,
                scratch,
            )
            batch_versions = batch_df.filter(batch_df.is_version).select(
                _VERSIONS_SCHEMA.names
            )
            new_versions = scratch.keep(
                find_missing_rows(batch_versions, self._versions.read(before=batch_id))
            )
            self._release(transfers, new_versions, batch_id, scratch)

    def _release(
        self,
        transfers: DataFrame,
        new_versions: DataFrame,
        batch_id: int,
        scratch: ScratchSpace,
    ) -> None:
        """Emit each (transfer, metadata version) pair in the batch where the later of the two arrives."""
        self._arrivals.add(transfers, batch_id)
        self._versions.add(new_versions, batch_id)
        versions = self._versions.read(before=batch_id + 1)
        filter_unlisted = partial(
            unmatched_rows, keys=distinct_keys(versions, _TOKEN_KEY)
        )
        # Few tokens are unlisted, so finding their keys first avoids shuffling the transfers.
        unlisted_tokens = scratch.keep(
            distinct_keys(transfers, _TOKEN_KEY).exceptAll(
                distinct_keys(versions, _TOKEN_KEY)
            )
        )
        self._held.add(
            filter_by_keys(transfers, unlisted_tokens),
            batch_id,
            thin_out=filter_unlisted,
        )

        known_tokens = distinct_keys(self._versions.read(before=batch_id), _TOKEN_KEY)
        first_listings = unmatched_rows(new_versions, known_tokens)
        metadata_updates = filter_by_keys(new_versions, known_tokens)
        enriched_df = enrich(transfers, versions).union(
            enrich(self._held.read(before=batch_id), first_listings)
        )
        if not metadata_updates.isEmpty():
            enriched_df = enriched_df.union(
                enrich(self._history(metadata_updates, batch_id), metadata_updates)
            )
        self._released.add(enriched_df, batch_id)

    def _history(self, metadata_updates: DataFrame, batch_id: int) -> DataFrame:
        """Read a superset of the updated tokens' earlier transfers, pushing down a filter if there are few tokens."""
        history = self._arrivals.read(before=batch_id)
        tokens = [
            row.token_address
            for row in distinct_keys(metadata_updates, _TOKEN_KEY).take(
                _MAX_PUSHDOWN_TOKENS + 1
            )
        ]
        return (
            history
            if len(tokens) > _MAX_PUSHDOWN_TOKENS
            else history.filter(history.token_address.isin(tokens))
        )
