"""Trip features derived from the parsed times and the meter distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(pickup_ts: str | Column, dropoff_ts: str | Column) -> Column:
    """Fractional minutes from pickup to drop-off; zero or negative when the meter clock is off."""
    return (F.unix_seconds(_col(dropoff_ts)) - F.unix_seconds(_col(pickup_ts))) / F.lit(60.0)


def speed_mph(distance: str | Column, minutes: str | Column) -> Column:
    """Miles per hour; null for a zero duration instead of a division error."""
    return F.try_divide(_col(distance), _col(minutes) / F.lit(60.0))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, for example ``Monday``."""
    return F.date_format(_col(ts), "EEEE")


def duration_seconds_of_day(pickup_ts: str | Column, dropoff_ts: str | Column) -> Column:
    """Whole seconds of the duration modulo one day, never negative."""
    secs = F.unix_seconds(_col(dropoff_ts)) - F.unix_seconds(_col(pickup_ts))
    return F.pmod(secs, F.lit(86400)).cast("int")


def round_cents_half_even(x: str | Column) -> Column:
    """Round to cents: x*100 to the nearest integer, halves to even, divided by 100."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)
