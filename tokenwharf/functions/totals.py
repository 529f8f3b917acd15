"""Conditional aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(condition: Column, name: str) -> Column:
    """Sum a column over the rows in a group that match the condition, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(name)).otherwise(0))
