"""Store pre-shuffled sequences so that training can read sequentially and resume at any slot.

The output folder contains `manifest.json` and two fixed-stride files per shard: `shard-<n>.bin` with one padded window
of little-endian token IDs per slot, and `shard-<n>.idx` with each slot's sequence ID and length as 64-bit integers.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tokenwharf.llm.feistel import FeistelPermutation
from tokenwharf.llm.packing import Packing
from tokenwharf.llm.ranges import MAX_RANGES
from tokenwharf.llm.sharding import assign_shards
from tokenwharf.llm.tasks import shuffle_cleanup
from tokenwharf.sources.storage import Location, ScratchSpace

MANIFEST = "manifest.json"

_RECORD_BATCH_SIZE = 1024
_RECORD_SCHEMA = "slot bigint, shard bigint, byte_offset bigint, sequence_id bigint, length bigint, token_ids binary"
_INDEX_DTYPE = np.dtype([("sequence_id", "<i8"), ("length", "<i8")])


@dataclass(frozen=True)
class Manifest:
    """Metadata a reader needs to locate a slot. `digest` is a fingerprint of the input."""

    slots: int
    shard_slots: int
    window: int
    token_bytes: int
    pad_id: int
    key: str
    digest: int

    @property
    def stride(self) -> int:
        return self.window * self.token_bytes

    @property
    def shards(self) -> int:
        return -(-self.slots // self.shard_slots)


def write_training_order(
    sequences: DataFrame,
    folder: str,
    key: str,
    packing: Packing = Packing(),
    pad_id: int = 0,
    shard_slots: int = 4096,
    waves: int = 4,
) -> Manifest:
    """Shuffle `sequences`, packed with `packing`, into slots determined by `key` and write the shards.

    Each task streams a range of slots to files. Writes are atomic and deterministic across retries. Shards are
    written in `waves`, which limits shuffle files to one wave's tokens at a time and lets a restarted job skip
    completed waves. Raises FileExistsError if the folder contains other data.

    Packed sequences are used as is. Any other input is first numbered in `sequence_id` order: duplicate rows each
    get a slot, sequences longer than a window are split across slots, null `token_ids` become all padding, and a
    null ID is stored as -1. Other columns are ignored. Empty input produces a manifest with no shards.
    """
    spark = sequences.sparkSession
    stride = packing.window * packing.token_bytes
    records = sequences.select(
        F.coalesce(F.col("sequence_id").cast("bigint"), F.lit(-1)).alias("sequence_id"),
        F.coalesce("token_ids", F.lit(b"")).alias("token_ids"),
    )
    with ScratchSpace(spark, "numbered") as scratch, shuffle_cleanup(spark):
        stats = _compute_record_stats(records)
        if (
            stats.slots == stats.ids == stats.end
            and stats.least >= 0
            and stats.longest <= stride
        ):
            numbered_df = records.withColumn("number", F.col("sequence_id"))
        else:
            numbered_df = scratch.keep(_with_row_numbers(records, stride))
            stats = _compute_record_stats(numbered_df)
        manifest = Manifest(
            stats.slots,
            shard_slots,
            packing.window,
            packing.token_bytes,
            pad_id,
            key,
            stats.digest,
        )

        output_dir = Location(spark, folder)
        _claim_output_folder(output_dir, manifest)
        shards_per_wave = max(1, -(-manifest.shards // waves))
        for first_shard in range(0, manifest.shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, manifest.shards)
            )
            marker = output_dir / f"_written-{shards.start}-{shards.stop}.json"
            if not marker.exists():
                marker.write_json(
                    {
                        "slots": _write_wave(
                            numbered_df, output_dir.uri, manifest, shards
                        )
                    }
                )
    if not (output_dir / MANIFEST).exists():
        (output_dir / MANIFEST).write_json(asdict(manifest))
    return manifest


def read_training_order(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read records from `first_slot` onward using `read_slots`, distributing the shards across tasks."""
    uri = Location(spark, folder).uri
    manifest = read_manifest(uri)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                yield from read_slots(
                    uri, max(start, first_slot), start + manifest.shard_slots
                )

    num_tasks = min(max(manifest.shards, 1), MAX_RANGES)
    starts = spark.range(
        first_slot - first_slot % manifest.shard_slots,
        manifest.slots,
        manifest.shard_slots,
        num_tasks,
    )
    # Without the hint, Spark estimates one row per shard and would broadcast the records in a join.
    return starts.mapInArrow(read_shards, _RECORD_SCHEMA).hint("merge")


def read_manifest(uri: str) -> Manifest:
    """Read a folder's manifest, which exists only after a completed write."""
    fs, path = _open_folder(uri)
    with fs.open_input_stream(f"{path}/{MANIFEST}") as stream:
        return Manifest(**json.loads(stream.read()))


def read_slots(
    uri: str, first_slot: int = 0, end_slot: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield the records in [`first_slot`, `end_slot`) in training order. A data loader resumes from `first_slot` alone.

    Each record has `slot`, `shard`, `byte_offset`, `sequence_id`, unpadded `length` and padded `token_ids`.
    """
    manifest, (fs, path) = read_manifest(uri), _open_folder(uri)
    slot = first_slot
    end = manifest.slots if end_slot is None else min(end_slot, manifest.slots)
    while slot < end:
        shard, slot_offset = divmod(slot, manifest.shard_slots)
        shard_end = min(end, (shard + 1) * manifest.shard_slots)
        prefix = _shard_path(path, shard)
        with fs.open_input_file(f"{prefix}.bin") as bin_file, fs.open_input_file(
            f"{prefix}.idx"
        ) as idx_file:
            bin_file.seek(slot_offset * manifest.stride)
            idx_file.seek(slot_offset * _INDEX_DTYPE.itemsize)
            for slots in map(
                np.array, batched(range(slot, shard_end), _RECORD_BATCH_SIZE)
            ):
                entries = np.frombuffer(
                    idx_file.read(len(slots) * _INDEX_DTYPE.itemsize),
                    _INDEX_DTYPE,
                    len(slots),
                )
                windows = np.frombuffer(
                    bin_file.read(len(slots) * manifest.stride),
                    f"V{manifest.stride}",
                    len(slots),
                )
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": np.full(len(slots), shard),
                        "byte_offset": slots % manifest.shard_slots * manifest.stride,
                        "sequence_id": entries["sequence_id"],
                        "length": entries["length"],
                        "token_ids": pa.array(windows.tolist(), pa.binary()),
                    }
                )
        slot = shard_end


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for PyArrow. Hadoop leaves paths unescaped and uses its own S3 schemes."""
    if uri.startswith("file:"):
        return "/" + uri.removeprefix("file:").lstrip("/")
    return quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@") if "://" in uri else uri


def _compute_record_stats(records: DataFrame) -> Row:
    digest = (
        F.sum(F.xxhash64("sequence_id", "token_ids").cast("decimal(38, 0)")) % 2**62
    )
    stats_df = records.agg(
        F.count("*").alias("slots"),
        F.count_distinct("sequence_id").alias("ids"),
        F.min("sequence_id").alias("least"),
        F.try_add(F.max("sequence_id"), F.lit(1)).alias("end"),
        F.max(F.octet_length("token_ids")).alias("longest"),
        digest.cast("bigint").alias("digest"),
    )
    return stats_df.fillna(0).first()


def _with_row_numbers(records: DataFrame, stride: int) -> DataFrame:
    """Split records into chunks of at most one window and assign each a contiguous zero-based `number`."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.octet_length("token_ids"), F.lit(1)), F.lit(stride)
    )
    windows = F.transform(starts, lambda start: F.substring("token_ids", start, stride))
    chunks = records.select(
        "sequence_id", F.posexplode(windows).alias("part", "token_ids")
    )
    ranked_df = assign_shards(
        chunks,
        1,
        key=F.col("sequence_id"),
        tie=F.xxhash64("part", "token_ids"),
        size=F.lit(stride),
    )
    return ranked_df.select("sequence_id", "token_ids", F.col("slot").alias("number"))


def _claim_output_folder(output_dir: Location, manifest: Manifest) -> None:
    plan_file = output_dir / "_plan.json"
    if not plan_file.exists() and not output_dir.children():
        plan_file.write_json(asdict(manifest))
    if plan_file.read_json() != asdict(manifest):
        raise FileExistsError(
            f"{output_dir.path} holds something other than these sequences in this order"
        )


def _write_wave(
    numbered_df: DataFrame, uri: str, manifest: Manifest, shards: range
) -> int:
    """Write a contiguous range of shards and return the number of slots written."""
    permutation = FeistelPermutation(manifest.slots, manifest.key)

    @F.arrow_udf("bigint")
    def assign_slot(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    shard = F.call_function("div", F.col("slot"), F.lit(manifest.shard_slots))
    # Mark the UDF as nondeterministic so Spark does not inline it into the filter and evaluate it twice.
    assigned_df = numbered_df.select(
        assign_slot.asNondeterministic()("number").alias("slot"),
        "sequence_id",
        "token_ids",
    )
    wave_df = assigned_df.select(shard.alias("shard"), "*").filter(
        F.col("shard").between(shards[0], shards[-1])
    )
    num_tasks = min(len(shards), MAX_RANGES)
    partitioned_df = wave_df.repartitionById(
        num_tasks,
        F.floor((F.col("shard") - shards[0]) * num_tasks / len(shards)).cast("int"),
    )
    sorted_df = partitioned_df.sortWithinPartitions("slot")
    slot_counts = sorted_df.mapInArrow(
        lambda batches: _write_shards(batches, uri, manifest), "slots bigint"
    )
    return slot_counts.agg(F.sum("slots")).collect()[0][0]


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    fs, path = _open_folder(uri)
    padding = np.full(
        manifest.window, manifest.pad_id, f"<u{manifest.token_bytes}"
    ).tobytes()
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for shard, records in groupby(rows, key=itemgetter(0)):
        prefix, entries = _shard_path(path, shard), []
        with _atomic_write(fs, f"{prefix}.idx") as idx_file, _atomic_write(
            fs, f"{prefix}.bin"
        ) as bin_file:
            for _, _, sequence_id, token_ids in records:
                bin_file.write(token_ids + padding[len(token_ids) :])
                entries.append((sequence_id, len(token_ids) // manifest.token_bytes))
            if len(entries) != min(
                manifest.shard_slots, manifest.slots - shard * manifest.shard_slots
            ):
                raise RuntimeError(
                    f"shard {shard} has {len(entries)} records; the sequences changed meanwhile"
                )
            idx_file.write(np.array(entries, _INDEX_DTYPE).tobytes())
        yield pa.record_batch({"slots": [len(entries)]})


@contextmanager
def _atomic_write(files: FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it on success."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with files.open_output_stream(temp_path, buffer_size=2**20) as stream:
        yield stream
    files.move(temp_path, path)


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(uri))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}"
