"""Date and time expressions for `timestamp_ntz` columns. All are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Day = date | str
# In a set of days, None represents rows with a null timestamp.
Days = set[date | None]

EPOCH = datetime(1970, 1, 1)


def as_date(day: Day) -> date:
    """Convert a date or ISO date string to a `date`, rejecting any other input."""
    return date.fromisoformat(str(day))


def date_literal(day: Day) -> Column:
    return F.lit(as_date(day).isoformat()).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Unlike `lit`, this does not interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def block_date() -> Column:
    """Return the date of `block_timestamp`."""
    return F.col("block_timestamp").cast("date").alias("block_date")


def block_micros() -> Column:
    """Return `block_timestamp` as epoch microseconds. `timestamp_diff` would shift times that fall in a DST gap."""
    elapsed = F.col("block_timestamp") - timestamp_literal(EPOCH)
    return F.call_function("div", elapsed, F.lit(timedelta(microseconds=1)))


def hour_start() -> Column:
    """Truncate `block_timestamp` to the hour. `date_trunc` would shift times in the session time zone's DST gap."""
    midnight = block_date().cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour("block_timestamp"), midnight).alias(
        "hour_start"
    )


def in_date_range(
    first_day: Day | None, last_day: Day | None, zoned: bool = False
) -> Column:
    """Return true for timestamps from `first_day` through `last_day` inclusive; None leaves that end unbounded.

    The predicates compare `block_timestamp` directly so they are pushed down to the scan. Set `zoned` for
    sources that use `timestamp_ltz` rather than `timestamp_ntz`.
    """
    timestamp_type, zone_suffix = (
        ("timestamp_ltz", "Z") if zoned else ("timestamp_ntz", "")
    )
    timestamp = F.col("block_timestamp")
    condition = F.lit(True)
    if first_day is not None:
        condition &= timestamp >= F.lit(
            f"{as_date(first_day)} 00:00:00{zone_suffix}"
        ).cast(timestamp_type)
    if last_day is not None:
        condition &= timestamp <= F.lit(
            f"{as_date(last_day)} 23:59:59.999999{zone_suffix}"
        ).cast(timestamp_type)
    return condition


def is_in_days(date_col: Column, days: Days) -> Column:
    """Return true where `date_col` is in `days`."""
    condition = date_col.isin(sorted(day.isoformat() for day in days - {None}))
    return condition | date_col.isNull() if None in days else condition
