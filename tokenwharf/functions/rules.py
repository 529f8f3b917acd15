"""Validation rules that a source row must pass to be extracted."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# All of these columns are needed to locate a transfer on the blockchain.
REQUIRED_COLUMNS = [
    "token_address",
    "transaction_hash",
    "log_index",
    "block_timestamp",
    "block_number",
    "block_hash",
]


def is_complete() -> Column:
    return reduce(and_, map(F.isnotnull, REQUIRED_COLUMNS))


def has_hex_prefix() -> Column:
    return F.col("token_address").startswith("0x")


def is_positive() -> Column:
    """Check that `block_number` and `log_index` are strictly positive. This excludes every block's first log entry."""
    return (F.col("block_number") > 0) & (F.col("log_index") > 0)


def is_valid() -> Column:
    return is_complete() & has_hex_prefix() & is_positive()


def first_failed_rule() -> Column:
    """Return the name of the first rule that a row fails, or null if it is valid."""
    return (
        F.when(~is_complete(), "missing_field")
        .when(~has_hex_prefix(), "bad_prefix")
        .when(~is_positive(), "not_positive")
    )
