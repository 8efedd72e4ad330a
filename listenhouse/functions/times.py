"""Strict parsing of source dates and timestamps, and arithmetic on `timestamp_ntz` values.

Nothing here depends on the session time zone. That rules out `date_trunc`, `unix_micros` and
similar functions, which convert to that zone first and so shift times in a daylight-saving gap.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    element_at,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    rpad,
    size,
    split,
    substring,
    trunc,
    unix_micros,
    when,
    year,
)

# Source formats: 2024-03-04T17:05:09.120Z for a play; 2024, 2024-03 or 2024-03-04 for a release.
# Spark's casts are far more lenient, so a regex validates the format first and the cast only
# checks that the date and time exist.
_YEAR = r"(?!0000)[0-9]{4}"
_FIELD = r"[0-9]{1,2}"
PLAY_TIME = (
    rf"\A{_YEAR}-{_FIELD}-{_FIELD}[Tt]{_FIELD}:{_FIELD}:{_FIELD}\.[0-9]{{1,6}}[Zz]\z"
)
RELEASE_DATE = rf"\A{_YEAR}(-{_FIELD}){{0,2}}\z"
# Nonstandard but unambiguous formats. The groups capture the date, time and optional UTC offset.
LOOSE_PLAY_TIME = (
    rf"\A\s*({_YEAR}-{_FIELD}-{_FIELD})[Tt ]({_FIELD}:{_FIELD}:{_FIELD}(?:\.[0-9]+)?)"
    r"(?:[Zz]|([+-][01][0-9]:[0-5][0-9]))\s*\z"
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def play_time(text: Column) -> Column:
    """Parse a `played_at` string as `timestamp_ntz`, returning null if malformed or out of range."""
    wall_time = replace(left(text, length(text) - 1), lit("t"), lit("T"))
    return when(text.rlike(PLAY_TIME), wall_time.try_cast("timestamp_ntz"))


def format_source_timestamp(time: Column) -> Column:
    """Format a timestamp in the source's usual format, with millisecond precision."""
    text = time.cast("string")
    date_part, time_part, fraction = (
        substring(text, *span) for span in ((1, 10), (12, 8), (21, 3))
    )
    return concat(
        date_part, lit("T"), time_part, lit("."), rpad(fraction, 3, "0"), lit("Z")
    )


def loose_play_time(text: Column) -> Column:
    """Parse a `played_at` string more leniently than `play_time`.

    Accepts optional fractional seconds of any length, a space in place of the T, and surrounding
    whitespace. A timestamp with an offset in place of the Z is converted to UTC.
    """
    date_part, time_part, offset = (
        regexp_extract(text, LOOSE_PLAY_TIME, group) for group in (1, 2, 3)
    )
    offset_interval = (
        when(offset != "", offset).otherwise("00:00").cast("interval hour to minute")
    )
    utc_time = (
        concat(date_part, lit("T"), time_part).try_cast("timestamp_ntz")
        - offset_interval
    )
    return when(year(utc_time).between(date.min.year, date.max.year), utc_time)


def release_date(text: Column) -> Column:
    """Parse a release date, defaulting a missing month or day to 1. Return null if invalid."""
    return when(text.rlike(RELEASE_DATE), text.try_cast("date"))


def release_precision(text: Column) -> Column:
    """Return `year`, `month` or `day` for a valid release date, otherwise `missing` or `bad`."""
    num_fields = size(split(text, "-"))
    return (
        when(text.isNull(), "missing")
        .when(release_date(text).isNull(), "bad")
        .otherwise(element_at(lit(["year", "month", "day"]), num_fields))
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to `timestamp_ntz` in UTC."""
    return lit("1970-01-01").cast("timestamp_ntz") + unix_micros(timestamp) * lit(
        MICROSECOND
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def period_index(time: Column, period: timedelta = MICROSECOND) -> Column:
    """Return the number of whole periods between the start of year 1 and `time`."""
    return call_function("div", time - _epoch_start(), lit(period))


def hour_start(time: Column) -> Column:
    """Truncate `time` to the start of the hour."""
    return _epoch_start() + period_index(time, HOUR) * lit(HOUR)


def month_start(time: Column) -> Column:
    """Truncate `time` to the first day of the month."""
    return trunc(time.cast("date"), "month")


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Check whether `date_col` is in `dates`, passed as SQL literals to stay exact in any year."""
    return date_col.isin([expr(f"DATE '{day.isoformat()}'") for day in dates])


def _epoch_start() -> Column:
    return lit("0001-01-01").cast("timestamp_ntz")
