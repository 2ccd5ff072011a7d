"""Parsing and arithmetic for local timestamps. Results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldops.functions.numbers import int_div

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
MICROS_PER_MINUTE = MINUTE // MICROSECOND

# Epoch for Excel serial dates. Serials 2 and 2958466 are the first days of the years 1900 and 10000.
_SERIAL_EPOCH = "1899-12-30 00:00:00"
_FIRST_SERIAL, _END_SERIAL = 2, 2958466
_SECONDS_PER_DAY = 86400


class TimeLayout(NamedTuple):
    """A timestamp format: a full-match regex and an optional replacement template that converts it to ISO."""

    pattern: str
    iso: str | None = None


ISO_SECONDS = TimeLayout(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
ISO = TimeLayout(r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?")
DAY_FIRST = TimeLayout(r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d(?::\d\d)?)", "$3-$2-$1 $4")


def timestamp_ntz_literal(value: object) -> Column:
    """Convert a date, datetime or ISO string to a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def to_timestamp_or_null(
    text: Column, layouts: Sequence[TimeLayout] = (ISO, DAY_FIRST)
) -> Column:
    """Parse each value with the first matching layout. Other formats and invalid dates or times become null."""
    candidates = []
    for layout in layouts:
        anchored_pattern = rf"\A{layout.pattern}\z"
        iso_text = (
            F.regexp_replace(text, anchored_pattern, layout.iso) if layout.iso else text
        )
        candidates.append(
            F.when(
                text.rlike(anchored_pattern) & ~iso_text.startswith("0000"), iso_text
            )
        )
    return F.coalesce(*candidates).try_cast("timestamp_ntz")


def from_day_serial(days: Column) -> Column:
    """Convert an Excel serial date to a timestamp rounded to the second, or null outside the years 1900-9999."""
    seconds = F.rint(days * _SECONDS_PER_DAY)
    in_range = (seconds >= _FIRST_SERIAL * _SECONDS_PER_DAY) & (
        seconds < _END_SERIAL * _SECONDS_PER_DAY
    )
    return add_duration(
        timestamp_ntz_literal(_SERIAL_EPOCH),
        F.when(in_range, seconds).cast("bigint") * 1_000_000,
    )


def period_key(time: Column, unit: Literal["day", "month", "quarter"]) -> Column:
    """Truncate ``time`` to the start date of its day, month or quarter."""
    date = time.cast("date")
    return date if unit == "day" else F.trunc(date, unit)


def period_label(time: Column, unit: Literal["day", "month"]) -> Column:
    """Format ``time`` as ``yyyy-MM-dd`` (day) or ``yyyy-MM`` (month)."""
    return F.date_format(
        time.cast("date"), {"day": "yyyy-MM-dd", "month": "yyyy-MM"}[unit]
    )


def add_duration(time: Column, micros: Column) -> Column:
    return time + F.lit(MICROSECOND) * micros


def micros_between(start: Column, end: Column) -> Column:
    return int_div(end - start, F.lit(MICROSECOND))


def whole_minutes(start: Column, end: Column) -> Column:
    """Return signed elapsed minutes truncated toward zero, or 0 if either timestamp is null."""
    return F.coalesce(int_div(end - start, F.lit(MINUTE)), F.lit(0))


def fractional_minutes(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_MINUTE


def decimal_minutes(start: Column, end: Column) -> Column:
    """Return elapsed minutes as a decimal with microsecond precision, to avoid false ties when rounding."""
    return micros_between(start, end).cast("decimal(20, 0)") / MICROS_PER_MINUTE


def calendar_parts(time: Column, prefix: str) -> dict[str, Column]:
    """Return the ``<prefix>_weekday`` (Monday is 0) and ``<prefix>_month`` (1-12) columns."""
    return {f"{prefix}_weekday": F.weekday(time), f"{prefix}_month": F.month(time)}


def shift_months(time: Column, months: int) -> Column:
    """Add calendar months, preserving the time of day and clamping to the last day of the month."""
    return time + F.make_ym_interval(F.lit(0), F.lit(months))


def quarter_ordinal(time: Column) -> Column:
    """Return the number of quarters since Q1 1970."""
    return (F.year(time) - 1970) * 4 + F.quarter(time) - 1


def offset_month_number(month: Column, offset: int, wrap: bool = False) -> Column:
    """Add ``offset`` to a month number. The result can exceed 12 unless ``wrap`` is set."""
    return F.pmod(month + (offset - 1), F.lit(12)) + 1 if wrap else month + offset
