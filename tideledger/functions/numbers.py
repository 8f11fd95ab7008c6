"""Strict number parsing and exact rounding.

Spark's casts accept more than decimal numbers ('4d', 'NaN'), so strings are validated by regex before casting.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tideledger.functions.text import null_if_empty, extract_full_match

MONEY = DecimalType(38, 2)

_MANTISSA_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d++)?"
# Rescaling a value like 1e-999999999 would stall a task, so long exponents are never cast to decimal.
_SHORT_EXPONENT_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*\d{1,4})?"


def parse_double(text: Column | str) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding whitespace; null if invalid."""
    value = null_if_empty(extract_full_match(text, _NUMBER_PATTERN)).cast("double")
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def parse_integer(text: Column | str) -> Column:
    """Parse an integer as a bigint; null if invalid or out of range."""
    return null_if_empty(extract_full_match(text, r"[+-]?\d++")).try_cast("bigint")


def parse_decimal(text: Column | str, decimal_type: DecimalType) -> Column:
    """Parse a number as ``decimal_type``, rounding half away from zero; null if invalid or out of range."""
    parsed = null_if_empty(
        extract_full_match(text, _SHORT_EXPONENT_NUMBER_PATTERN)
    ).try_cast(decimal_type)
    rounds_to_zero = (
        null_if_empty(extract_full_match(text, _NUMBER_PATTERN)).cast("double") == 0
    )
    return F.coalesce(parsed, F.when(rounds_to_zero, F.lit(0).cast(decimal_type)))


def parse_currency(text: Column | str) -> Column:
    """Parse a dollar amount like '$1,234.50', rounded to cents; null if invalid."""
    amount = parse_decimal(F.regexp_replace(text, "[$,]", ""), DecimalType(31, 2))
    return amount.cast(DecimalType(38, 9))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact quotient of integers or decimals, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def split_decimal(value: Column) -> tuple[Column, Column, Column]:
    """Split a double's decimal representation into integer and fractional parts that sum exactly over ten billion rows.

    Summing values with more than 22 integer digits could overflow any decimal type. Both parts are 0
    for such a value, as for null, and it is returned as the third element, still a double.
    """
    decimal_value = value.try_cast(DecimalType(38, 22))
    integer_part = F.coalesce(
        integer_divide(decimal_value, 1), value.try_cast(DecimalType(22, 0))
    )
    # High-precision decimal division is slow, so small values with up to three decimal places use integer arithmetic.
    thousandths = F.rint(value * 1_000)
    use_fast_path = (F.abs(value) < 1e6) & (thousandths / 1_000 == value)
    fast_fraction = (thousandths.try_cast("int") % 1_000).cast(
        DecimalType(3, 0)
    ) * F.lit(Decimal("0.001"))
    integer_part = F.when(use_fast_path, value.try_cast("int")).otherwise(integer_part)
    fraction = F.when(use_fast_path, fast_fraction.cast(DecimalType(23, 22))).otherwise(
        decimal_value % 1
    )
    zero = F.lit(Decimal(0)).cast(DecimalType(1, 0))
    return (
        F.coalesce(integer_part, zero),
        F.coalesce(fraction, zero),
        F.when(integer_part.isNull(), value),
    )


def rounded_ratio(
    integer_part: Column, count: Column, fraction: Column | int = 0
) -> Column:
    """Round ``(integer_part + fraction) / count`` to 2 decimal places, half away from zero; null if count is 0.

    The dividend is truncated to three decimal places, which never changes the rounded result. It is
    then adjusted to a multiple of the divisor, because Spark's own decimal division would round.
    """
    scaled_integer = integer_part.cast(DecimalType(32, 0)) * 1_000
    scaled_fraction = F.lit(fraction) * 1_000
    floored = scaled_integer + F.floor(scaled_fraction)
    is_negative = floored < 0
    abs_thousandths = F.when(
        is_negative, -scaled_integer - F.ceil(scaled_fraction)
    ).otherwise(floored)
    count = F.nullif(count, F.lit(0))
    half_adjusted = abs_thousandths + count * 5
    magnitude = (half_adjusted - half_adjusted % (count * 10)) / (count * 1_000)
    return F.when(is_negative, -magnitude).otherwise(magnitude).cast("double")


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def money_sum(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum; null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)
