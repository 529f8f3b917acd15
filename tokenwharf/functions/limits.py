"""String length and integer range limits of the target table's columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tokenwharf.schemas import INT32, INT64, STAGING_SCHEMA, TARGET_SCHEMA, build_schema

MAX_CHARS = 50
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

INTEGER_COLUMNS = ["log_index", "block_number"]
UNLIMITED_COLUMNS = ["transaction_hash", "block_timestamp", "block_hash"]


@dataclass(frozen=True)
class ColumnLimits:
    """A target table's maximum string length (None for unlimited; hashes are exempt) and integer type."""

    max_chars: int | None
    integer: DataType

    @staticmethod
    def of(target_schema: StructType) -> ColumnLimits:
        """Infer the limits from a target table's schema."""
        return (
            WIDE_LIMITS
            if target_schema["log_index"].dataType == WIDE_LIMITS.integer
            else NARROW_LIMITS
        )

    @property
    def schema(self) -> StructType:
        return build_schema(
            **{field.name: field.dataType for field in TARGET_SCHEMA}
            | dict.fromkeys(INTEGER_COLUMNS, self.integer)
        )

    def too_long(self, columns: Iterable[str]) -> Column:
        """Return true if any length-limited column exceeds `max_chars` code points, else false. Nulls are ignored."""
        if self.max_chars is None:
            return F.lit(False)
        return (
            F.greatest(F.lit(0), *map(F.length, get_length_limited_columns(columns)))
            > self.max_chars
        )

    def is_oversize(self, name: str) -> Column:
        """Return true where the column's value exceeds the target's length or range limit."""
        if name in INTEGER_COLUMNS and self.integer == INT32:
            return ~F.col(name).between(INT32_MIN, INT32_MAX)
        return (
            self.too_long([name])
            if get_length_limited_columns([name])
            else F.lit(False)
        )

    def misfit_column(
        self, columns: Iterable[str] = tuple(STAGING_SCHEMA.names)
    ) -> Column:
        """Return the name of the first column whose value exceeds the target's limits, or null if none does."""
        return F.coalesce(*[F.when(self.is_oversize(name), name) for name in columns])


# New target tables and their database mirrors use the narrow limits. A widened target accepts any source value.
NARROW_LIMITS = ColumnLimits(MAX_CHARS, INT32)
WIDE_LIMITS = ColumnLimits(None, INT64)


def get_length_limited_columns(columns: Iterable[str]) -> list[str]:
    """Return the subset of `columns` that have a length limit in a narrow target."""
    return [name for name in columns if name not in INTEGER_COLUMNS + UNLIMITED_COLUMNS]
