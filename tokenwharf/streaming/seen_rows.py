"""Deduplicate a stream across micro-batches, however late the duplicates arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import block_date, timestamp_literal
from tokenwharf.functions.hex_text import deduplicate_rows
from tokenwharf.functions.rows import digest
from tokenwharf.schemas import BYTES, INT64, TEXT, TIMESTAMP, build_schema
from tokenwharf.sources.storage import Location, ScratchSpace

_DIGESTS_SCHEMA = build_schema(
    digest=BYTES, block_timestamp=TIMESTAMP, day=TEXT, batch_id=INT64
)
_UNDATED = "undated"


@dataclass(frozen=True)
class DeduplicationStore:
    """Stores the digests of all rows seen so far in Parquet, partitioned by day and micro-batch.

    A duplicate has the same timestamp as its original, so a batch reads only its own day partitions and timestamp
    range. Unlike a state store, this adds no overhead for old days and is not tied to a fixed partition count.
    """

    location: Location

    def admit(self, df: DataFrame, batch_id: int, scratch: ScratchSpace) -> DataFrame:
        """Record and return distinct rows not seen in earlier batches, materialized in `scratch`. Idempotent on replay."""
        new_df = scratch.keep(
            deduplicate_rows(df).withColumn("digest", F.unhex(digest(df.schema)))
        )
        if (seen_digests := self.earlier(new_df, batch_id)) is not None:
            new_df = scratch.supersede(
                new_df, new_df.join(seen_digests, "digest", "left_anti")
            )
        digests = (
            _with_day(new_df)
            .withColumn("batch_id", F.lit(batch_id))
            .select(_DIGESTS_SCHEMA.names)
        )
        writer = digests.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.location.path, mode="overwrite", partitionBy=["day", "batch_id"]
        )
        return new_df.select(df.columns)

    def earlier(self, df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the digests from earlier batches that could match `df`, or None if none of its days has a partition."""
        if not self.location.exists():
            return None
        timestamp = F.col("block_timestamp")
        day_ranges = (
            _with_day(df)
            .groupBy("day")
            .agg(F.min(timestamp), F.max(timestamp))
            .collect()
        )
        partition_paths = [
            folder.path
            for day, _, _ in day_ranges
            if (folder := self.location / f"day={day}").exists()
        ]
        if not partition_paths:
            return None
        time_filter = timestamp.isNull()
        if bounds := [
            bound
            for _, *day_bounds in day_ranges
            for bound in day_bounds
            if bound is not None
        ]:
            time_filter |= timestamp.between(
                timestamp_literal(min(bounds)), timestamp_literal(max(bounds))
            )
        digests = (
            df.sparkSession.read.schema(_DIGESTS_SCHEMA)
            .option("basePath", self.location.path)
            .parquet(*partition_paths)
        )
        return digests.filter((F.col("batch_id") < batch_id) & time_filter).select(
            "digest"
        )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "day", F.coalesce(block_date().cast("string"), F.lit(_UNDATED))
    )
