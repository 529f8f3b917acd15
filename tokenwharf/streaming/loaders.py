"""Streaming queries that load the target table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tokenwharf.functions.hex_text import pack_hex_columns, unpack_hex_columns
from tokenwharf.operators.extract import filter_valid_transfers
from tokenwharf.operators.merge import find_missing_rows, distinct_keys, filter_by_keys
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.plans.lake_jobs import load_files
from tokenwharf.plans.site import Site
from tokenwharf.plans.sync import extract_conforming_rows
from tokenwharf.sources.lake import LakeSource, get_latest_arrivals
from tokenwharf.streaming.runner import AVAILABLE_NOW, StreamConfig, start


def start_ingest(
    site: Site, transfers: DataFrame, pace: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Extract streamed transfers and append each row to the target once, quarantining nonconforming rows.

    The target itself serves as the deduplication state: each batch is compared with the existing rows that share its
    timestamps. This removes duplicates however late they arrive, and makes batch replays idempotent.
    """

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        with site.target.change() as txn:
            df = extract_conforming_rows(site, txn, batch_df)
            if site.target.days():
                timestamps = materialize_for_stats(distinct_keys(df), txn.keep)
                existing_df = filter_by_keys(
                    pack_hex_columns(site.target.read_around(df)), timestamps
                )
                df = unpack_hex_columns(
                    find_missing_rows(pack_hex_columns(df), existing_df), df.schema
                )
            txn.append(df)

    return start(
        filter_valid_transfers(transfers),
        site.folder("streams/ingest"),
        append_new_rows,
        pace,
    )


def start_lake_loader(
    site: Site, lake: LakeSource, pace: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Load each lake file as it lands, replacing by timestamp; a file with a bad record is skipped and reported.

    The stream consists of file listing entries rather than records, since a file is accepted or skipped as a whole.
    A replay would duplicate rows with a null timestamp, so each batch records a transaction ID with the target.
    """
    home = site.folder("streams/lake_loader")

    def load_arrivals(file_events: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so the transaction ID also includes the checkpoint ID.
        checkpoint_id = (home / "checkpoint/metadata").read_json()["id"]
        existing_files = filter_by_keys(
            get_latest_arrivals(file_events), lake.listing().select("file_name")
        )
        load_files(
            site, lake, existing_files, receipt=f"stream_{checkpoint_id}_{batch_id}"
        )

    return start(lake.arrivals(), home, load_arrivals, pace)
