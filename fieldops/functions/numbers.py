"""Column expressions for lenient number parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: sign, integer digits, fractional digits, exponent. In Java, \s and \d match ASCII only.
_NUMBER_PATTERN = r"\A\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
_INTEGER_PATTERN = r"\A-?\d++\z"
_MAX_LONG_DIGITS = 19


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, decimals or intervals using exact arithmetic, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def _extract_integer_part(text: Column) -> Column:
    """Extract the integer part of a valid numeric string, using string operations to avoid rounding."""
    sign, int_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(int_part, fraction), F.lit("0"))
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0)) - F.length(fraction)
    width = F.least(
        F.greatest(F.length(digits) + shift, F.lit(0)), F.lit(_MAX_LONG_DIGITS + 1)
    )
    return F.concat(sign, F.lit("0"), F.rpad(digits, width.cast("int"), "0"))


def to_int_or(text: Column, default: int | None = 0) -> Column:
    """Parse manually entered text such as ``' 7 '``, ``'12.7'`` or ``'1e3'`` as a bigint, truncating toward zero.

    Return ``default`` for nulls, unparseable text and values that overflow 64 bits.
    """
    int_part = F.when(text.rlike(_INTEGER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), _extract_integer_part(text)
    )
    return F.coalesce(int_part.try_cast("bigint"), F.lit(default))


def leading_number(text: Column, separator: str = "-") -> Column:
    """Parse the integer before the first ``separator``, returning 0 if it is missing or invalid."""
    return to_int_or(F.substring_index(text, separator, 1))


def round_to_int(value: Column, missing: int = -1) -> Column:
    """Round half to even and cast to bigint, replacing nulls with ``missing``."""
    return F.coalesce(F.rint(value).cast("bigint"), F.lit(missing))


def fixed_decimals(value: Column, scale: int = 2) -> Column:
    """Format with exactly ``scale`` decimal places, rounding half to even, with no exponent or signed zero."""
    return F.bround(value, scale).cast(f"decimal(38, {scale})").cast("string")
