"""Score and timestamp formatting. Timestamps use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    day,
    floor,
    format_string,
    lit,
    month,
    pmod,
    replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_score(raw_score: Column) -> Column:
    """Parse a finite decimal as a double; return null otherwise, e.g. for ``NaN`` or ``0.5f``."""
    number = raw_score.try_cast("double")
    return when(
        raw_score.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number
    )


def four_decimals(score: Column) -> Column:
    """Format a double's exact value to four decimal places, rounding half to even.

    ``bround`` and ``%.4f`` round the shortest decimal representation, which creates false ties.
    """
    # The one value that Java's formatter gets wrong: as a double, 0.00005 is just above the tie.
    score = when(F.abs(score) == 0.00005, score * 2).otherwise(score)
    return call_function("format_number", score, lit("0.0000"))


def floor_time(instant: Column, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros`` since the Unix epoch."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(interval_micros)))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (unix_seconds(floor_time(instant, DAY)) / 86_400).cast("int")
    )


def _format_utc(instant: Column, template: str) -> Column:
    """Fill a template with year, month, day, hour, minute, second and microsecond."""
    date = utc_date(instant)
    micros_of_day = pmod(unix_micros(instant), lit(DAY))
    return format_string(
        template,
        year(date),
        month(date),
        day(date),
        floor(micros_of_day / HOUR),
        floor(micros_of_day / (60 * SECOND)) % 60,
        floor(micros_of_day / SECOND) % 60,
        micros_of_day % SECOND,
    )


def name_stamp(instant: Column) -> Column:
    """Format a timestamp for generated filenames, e.g. ``20260209_041500_000250``."""
    return _format_utc(instant, "%04d%02d%02d_%02d%02d%02d_%06d")


def iso_stamp(instant: Column) -> Column:
    """Format a timestamp as ISO 8601 without a time zone, omitting fractional seconds if zero."""
    formatted = _format_utc(instant, "%04d-%02d-%02dT%02d:%02d:%02d.%06d")
    return replace(formatted, lit(".000000"), lit(""))
