"""Column expressions for account and token addresses. Each takes the name of an address column."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sender of every mint and receiver of every burn; it has no owner.
ZERO_ADDRESS = "0x" + "0" * 40


def is_zero_address(name: str) -> Column:
    return F.col(name) == ZERO_ADDRESS


def is_account(name: str) -> Column:
    """Return true for any address except the zero address, or null for null input."""
    return F.col(name) != ZERO_ADDRESS


def normalize_address(name: str) -> Column:
    """Trim spaces, lowercase ASCII letters and strip the `0x` prefix so that formatting variants compare equal."""
    return F.regexp_replace(
        F.translate(F.trim(name), ascii_uppercase, ascii_lowercase), "^0x", ""
    )
