"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, group_column: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `place`.

    For limits below 1,000, Spark recognises this pattern and applies the group limit before the shuffle, so a
    group's task receives at most `limit` rows from each input partition, however large the group is.
    """
    rank = F.row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)
