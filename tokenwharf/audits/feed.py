"""Source data quality checks: duplicates, block consistency, column profiles, volume anomalies and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import block_date
from tokenwharf.functions.limits import NARROW_LIMITS
from tokenwharf.functions.rows import seeded_hash
from tokenwharf.functions.totals import sum_where
from tokenwharf.operators.merge import frequent_keys, filter_by_keys
from tokenwharf.operators.ranking import top_per_group
from tokenwharf.operators.running import RunningAggregate, with_running_aggregates
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.operators.skew import lookup
from tokenwharf.schemas import LOG_KEY, TEXT
from tokenwharf.sources.storage import materialize, create_string_df

_BASELINE_DAYS = 7


def duplicate_log_keys(transfers: DataFrame) -> DataFrame:
    """Find duplicate log keys and classify each as a harmless `repeat`, a `fork` or a `conflict`.

    Duplicates are rare, so rows are prefiltered by key hash counts before being compared in full.
    """
    hashed = transfers.dropna(subset=LOG_KEY).withColumn("entry", F.xxhash64(*LOG_KEY))
    duplicate_hashes = materialize_for_stats(frequent_keys(hashed, ["entry"]))
    variants = (
        filter_by_keys(hashed, duplicate_hashes).groupBy(transfers.columns).count()
    )
    key_stats = variants.groupBy(LOG_KEY).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
        F.count_distinct("block_hash").alias("block_hashes"),
    )
    kind = (
        F.when(key_stats.variants == 1, "repeat")
        .when(key_stats.block_hashes > 1, "fork")
        .otherwise("conflict")
    )
    return key_stats.filter(key_stats.copies > 1).withColumn("kind", kind)


def inconsistent_blocks(transfers: DataFrame) -> DataFrame:
    """Find blocks that violate the assumptions of a replace-by-timestamp load.

    Each block should have one hash and one timestamp, unique to it and not earlier than any lower block's.
    """
    block_rows = transfers.select(
        "block_number", "block_timestamp", "block_hash"
    ).dropna()
    block_versions = materialize(
        block_rows.filter(block_rows.block_number > 0).distinct()
    )
    is_shared = F.min("block_number") < F.max("block_number")
    shared_timestamps = (
        block_versions.groupBy("block_timestamp")
        .agg(is_shared.alias("shared"))
        .filter("shared")
    )
    blocks = (
        lookup(block_versions, shared_timestamps, "block_timestamp", "left")
        .groupBy("block_number")
        .agg(
            F.count_distinct("block_hash").alias("hashes"),
            F.count_distinct("block_timestamp").alias("timestamps"),
            F.min("block_timestamp").alias("first_timestamp"),
            (F.count("shared") > 0).alias("shares_timestamp"),
        )
    )
    first_ts = F.col("first_timestamp")
    return (
        with_running_aggregates(
            blocks,
            [],
            "block_number",
            latest_below=RunningAggregate("max", first_ts, "before"),
        )
        .withColumn("runs_backwards", first_ts < F.coalesce("latest_below", first_ts))
        .filter(
            (F.greatest("hashes", "timestamps") > 1)
            | F.col("shares_timestamp")
            | F.col("runs_backwards")
        )
        .drop("latest_below")
    )


def source_profile(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Profile the completeness, cardinality and length of every column in both source tables."""
    return column_profile(transfers, "token_transfers").unionByName(
        column_profile(tokens, "tokens")
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its completeness, cardinality, max length and rows over the target's limit."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("value"),
            NARROW_LIMITS.is_oversize(name).alias("oversize"),
        )
        for name in df.columns
    ]
    value_counts = (
        df.select(F.inline(F.array(column_structs)))
        .groupBy("column_name", "value", "oversize")
        .count()
    )
    # Add a zero count per column so that the columns of an empty table still appear in the profile.
    zero_counts = create_string_df(
        df.sparkSession, "column_name", df.columns
    ).withColumn("count", F.lit(0))

    value = F.col("value")
    is_text = F.col("column_name").isin(
        [field.name for field in df.schema if field.dataType == TEXT]
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            sum_where(value.isNull(), "count").alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.when(is_text, sum_where(value == "", "count")).alias("empty_rows"),
            F.when(is_text, F.max(F.length(value))).alias("max_chars"),
            sum_where(F.col("oversize"), "count").alias("oversize_rows"),
        )
    )


def volume_alerts(transfers: DataFrame, factor: float = 2) -> DataFrame:
    """Count distinct transfers per calendar day and flag days `factor` times above or below the prior week's median."""
    # Explode each count over its own day and the following week to avoid an unpartitioned window.
    exploded = _daily_volumes(transfers).withColumn(
        "age", F.explode(F.lit(list(range(_BASELINE_DAYS + 1))))
    )
    day_count = F.when(F.col("age") == 0, F.col("count"))
    prior_count = F.when(F.col("age") > 0, F.col("count"))
    days = exploded.groupBy(F.date_add("block_date", "age").alias("block_date")).agg(
        F.max(day_count).alias("transfers"),
        F.when(
            F.count(prior_count) == _BASELINE_DAYS, F.median(prior_count).cast("bigint")
        ).alias("baseline"),
    )
    alert = (
        F.when(days.transfers > factor * days.baseline, "high")
        .when(factor * days.transfers < days.baseline, "low")
        .when(days.baseline.isNotNull(), "normal")
    )
    return days.filter(days.transfers.isNotNull()).withColumn("alert", alert)


def daily_sample(
    transfers: DataFrame, per_day: int = 10, seed: int = 20230505
) -> DataFrame:
    """Uniformly sample `per_day` distinct transfers per day, adding the day's distinct row count as `day_rows`.

    Rows are selected by a seeded content hash, so the sample is independent of row order and storage layout.
    """
    hashed = transfers.distinct().withColumns(
        {"day": block_date(), "draw": seeded_hash(transfers.schema, seed)}
    )
    sampled = top_per_group(hashed, "day", ["draw", *transfers.columns], per_day)
    day_counts = hashed.groupBy(F.col("day").alias("sized_day")).agg(
        F.count("*").alias("day_rows")
    )
    return sampled.join(day_counts, F.col("day").eqNullSafe(F.col("sized_day"))).select(
        *transfers.columns, "day_rows"
    )


def _daily_volumes(transfers: DataFrame) -> DataFrame:
    """Return the `count` of distinct transfers for every day in the data's date range, filling gaps with 0."""
    dated = transfers.dropna(subset=["block_timestamp"])
    date_range = dated.agg(
        F.sequence(F.min(block_date()), F.max(block_date())).alias("days")
    )
    calendar = date_range.select(
        F.explode("days").alias("block_date"), F.lit(0).alias("count")
    )
    day_counts = dated.distinct().groupBy(block_date()).count()
    return (
        day_counts.unionByName(calendar)
        .groupBy("block_date")
        .agg(F.sum("count").alias("count"))
    )
