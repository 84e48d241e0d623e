"""Column expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    trim,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?\z"
)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` would apply the system time zone."""
    if timestamp is None:
        return lit(None).cast("timestamp_ntz")
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the start of year 1.

    Uses subtraction because ``unix_seconds`` and ``timestamp_diff`` convert through the session
    time zone, which shifts timestamps that fall in a daylight-saving gap.
    """
    return _since_year_one(timestamp).cast("long")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the start of year 1."""
    return (_since_year_one(timestamp).cast("decimal(18, 6)") * 1_000_000).cast("long")


def time_bucket(timestamp: Column, seconds: Column) -> Column:
    """Return the index of the ``seconds``-wide bucket that contains ``timestamp``.

    Buckets that span whole days are computed from the date, which is several times cheaper.
    """
    epoch_day = unix_date(timestamp.cast("date")).cast("long")
    elapsed = when(
        seconds % SECONDS_PER_DAY == 0, epoch_day * SECONDS_PER_DAY
    ).otherwise(to_seconds(timestamp))
    return floor(elapsed / seconds)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time, ignoring surrounding spaces; null if invalid."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz")
    )


def compose_timestamp(date: Column, time: Column) -> Column:
    """Build a timestamp from numeric ``yyyymmdd`` and ``hhmmss.fff``; null if either is invalid.

    The time is rounded to whole seconds (half away from zero), and 60 seconds roll over into
    the next minute.
    """
    yyyymmdd = date.try_cast("long")
    yyyymmdd = when(yyyymmdd.between(1000_01_01, 9999_12_31), yyyymmdd)
    hhmmss = F.round(time.try_cast("double"))
    hhmmss = when(hhmmss.between(0, 23_59_60), hhmmss.cast("long"))
    return try_make_timestamp_ntz(
        *_split_digit_groups(yyyymmdd), *_split_digit_groups(hhmmss)
    )


def _since_year_one(timestamp: Column) -> Column:
    return timestamp.cast("timestamp_ntz") - timestamp_literal(datetime.min)


def _split_digit_groups(number: Column) -> list[Column]:
    """Split off the last two pairs of digits: 21500102 gives 2150, 1 and 2."""
    return [
        group.cast("int")
        for group in (number / 10_000, number % 10_000 / 100, number % 100)
    ]
