"""Timestamp, date and month functions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideledger.functions.numbers import integer_divide
from tideledger.functions.text import null_if_empty, extract_full_match

MINUTE_MICROS = 60_000_000
DAY_MICROS = 86_400_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z| UTC|[+-]\d\d:\d\d)"


def parse_instant(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd' with an optional time, fractional seconds and time zone (default: UTC).

    Any other format gives null, including partial values that Spark's cast accepts ('2025', '12:30').
    """
    candidates = (
        F.concat(extract_full_match(text, _DATE_PATTERN + _TIME_PATTERN), F.lit("Z")),
        extract_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN),
        F.concat(
            null_if_empty(extract_full_match(text, _DATE_PATTERN)), F.lit("T00:00:00Z")
        ),
    )
    has_min_length = F.octet_length(text) >= len("yyyy-MM-dd")
    return F.when(
        has_min_length,
        F.coalesce(*(F.try_to_timestamp(candidate) for candidate in candidates)),
    )


def epoch_day(instant: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(instant) / 86_400).cast("int")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(instant))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(instant), "month")


def epoch_month(instant: Column | str) -> Column:
    """Return the number of UTC months since January 1970."""
    day = utc_day(instant)
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_start(months_since_epoch: Column | str) -> Column:
    """Return the first day of the month for an ``epoch_month`` value."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), months_since_epoch)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed minutes, truncated toward zero: 119 seconds give 1 and -61 seconds give -1."""
    return integer_divide(micros_between(start, end), MINUTE_MICROS)
