"""Time rules, all independent of the session time zone.

Days are UTC days computed from epoch microseconds, so a job gives the same
answer in a New York session as in a UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down (also before 1970)."""
    return _floor_div(F.unix_micros(ts), MICROS_PER_SECOND)


def receipt_millis(ts: Column) -> Column:
    """Receipt time cut to whole seconds, as epoch milliseconds."""
    return epoch_seconds(ts) * F.lit(1000)


def whole_second(ts: Column) -> Column:
    """The instant cut down to its whole second."""
    return F.timestamp_seconds(epoch_seconds(ts))


def reading_time(epoch_ms: Column) -> Column:
    """Epoch milliseconds to an instant, keeping the milliseconds."""
    return F.timestamp_millis(epoch_ms)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC day holding ``ts``."""
    return _floor_div(F.unix_micros(ts), MICROS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def window_start(ts: Column) -> Column:
    """Start of the one-day window holding ``ts``: the latest UTC midnight at or before it."""
    return F.timestamp_micros(utc_day_number(ts) * F.lit(MICROS_PER_DAY))


def window_end(ts: Column) -> Column:
    """End of the one-day window holding ``ts`` (exclusive): the next UTC midnight."""
    return F.timestamp_micros((utc_day_number(ts) + F.lit(1)) * F.lit(MICROS_PER_DAY))


def date_to_time(date: Column) -> Column:
    """Midnight UTC of a date, the instant at which its chart point is drawn."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY))


def day_end(date: Column) -> Column:
    """The UTC midnight that ends ``date``."""
    return date_to_time(F.date_add(date, 1))
