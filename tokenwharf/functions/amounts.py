"""Exact arithmetic on token amounts of up to 78 digits.

Spark decimals are limited to 38 digits, so an amount is a struct of three 26-digit limbs, each stored as
`DECIMAL(38, 0)`. Limbs are summed independently with the built-in `sum`, which supports map-side
aggregation and window functions; the 12 digits of headroom allow 10^12 values per group.
Carries are propagated once, when the result is formatted as a string.
"""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tokenwharf.schemas import build_schema

MAX_DIGITS = 78
MAX_DECIMALS = 255

_LIMBS = ("high", "middle", "low")
_LIMB_DIGITS = 26
_BASE = Decimal(10**_LIMB_DIGITS)

AMOUNT_SCHEMA = build_schema(**dict.fromkeys(_LIMBS, DecimalType(38, 0)))


def is_amount(text: Column) -> Column:
    """Return true for a string of 1 to 78 ASCII digits with no other characters, including a trailing newline."""
    return text.rlike(rf"\A[0-9]{{1,{MAX_DIGITS}}}\z")


def to_amount(digits: Column) -> Column:
    """Split a string validated by `is_amount` into limbs. Unused limbs are null, so `sum` skips them at no cost."""

    def extract_limb(offset: int) -> Column:
        text = F.substring(digits, -offset - _LIMB_DIGITS, _LIMB_DIGITS)
        return F.when(F.octet_length(digits) > offset, text.cast("decimal(38, 0)"))

    return _from_limbs(extract_limb(position * _LIMB_DIGITS) for position in (2, 1, 0))


def negate_amount(amount: Column) -> Column:
    # Spark's unary minus rounds a decimal to 34 digits; subtraction is exact.
    return _from_limbs(F.lit(0) - amount[limb] for limb in _LIMBS)


def subtract_amounts(left: Column, right: Column) -> Column:
    return _from_limbs(
        left_limb - right_limb
        for left_limb, right_limb in zip(_get_limbs(left), _get_limbs(right))
    )


def sum_amounts(amount: Column, window: WindowSpec | None = None) -> Column:
    """Return the exact sum of the amounts in a group, or over `window` if given."""
    sums = [F.sum(amount[limb]) for limb in _LIMBS]
    return _from_limbs(
        sums if window is None else [total.over(window) for total in sums]
    )


def format_amount(amount: Column) -> Column:
    """Format the amount as a decimal string without leading zeros, with `-` if negative. An empty sum gives `0`."""
    high, middle, low = _get_limbs(amount)
    normalized = _propagate_carries(high, middle, low)
    # Fast path: most real amounts take the first branch, which avoids slow decimal division.
    return (
        F.when((high == 0) & (middle == 0), low.cast("string"))
        .when(normalized[0] >= 0, _format_limbs(*normalized))
        .otherwise(
            F.concat(
                F.lit("-"),
                _format_limbs(*_propagate_carries(*_get_limbs(negate_amount(amount)))),
            )
        )
    )


def is_above_zero(amount: Column) -> Column:
    high, middle, low = _get_limbs(amount)
    normalized = _propagate_carries(high, middle, low)
    return F.when((high == 0) & (middle == 0), low > 0).otherwise(
        (normalized[0] >= 0) & (F.greatest(*normalized) > 0)
    )


def scale_amount(value: Column, decimals: Column) -> Column:
    """Return `value / 10**decimals` as an exact fixed-point string, or null if either input is invalid."""
    zero, point = F.lit("0"), F.lit(".")
    scale = decimals.try_cast("int")
    is_valid = (
        is_amount(value) & decimals.rlike(r"\A[0-9]{1,3}\z") & (scale <= MAX_DECIMALS)
    )
    padded = F.concat(F.repeat(zero, scale), value)
    integer_part = _strip_leading_zeros(F.left(padded, F.length(value)))
    fractional_part = F.rtrim(F.substr(padded, F.length(value) + 1), zero)
    return F.when(
        is_valid, F.rtrim(F.concat(integer_part, point, fractional_part), point)
    )


def _from_limbs(limbs: Iterable[Column]) -> Column:
    return F.struct(*[limb.alias(name) for name, limb in zip(_LIMBS, limbs)])


def _get_limbs(amount: Column) -> list[Column]:
    return [F.coalesce(amount[limb], F.lit(0)) for limb in _LIMBS]


def _propagate_carries(
    high: Column, middle: Column, low: Column
) -> tuple[Column, Column, Column]:
    """Normalize the limbs so that the lower two are in `[0, _BASE)` and only the high limb is signed."""
    carry, low = _divmod_base(low)
    carry, middle = _divmod_base(middle + carry)
    return high + carry, middle, low


def _divmod_base(limb: Column) -> tuple[Column, Column]:
    """Return the floor quotient and remainder of dividing the limb by `_BASE`."""
    base = F.lit(_BASE)
    remainder = F.pmod(limb, base)
    return F.call_function("div", limb - remainder, base), remainder


def _format_limbs(high: Column, middle: Column, low: Column) -> Column:
    padded_limbs = [
        F.lpad(limb.cast("string"), _LIMB_DIGITS, "0") for limb in (middle, low)
    ]
    return _strip_leading_zeros(F.concat(high.cast("string"), *padded_limbs))


def _strip_leading_zeros(digits: Column) -> Column:
    # Only zero trims to an empty string, the only result that sorts before '0', so `greatest` restores it.
    return F.greatest(F.ltrim(digits, F.lit("0")), F.lit("0"))
