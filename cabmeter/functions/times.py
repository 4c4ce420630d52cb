"""Strict parsing of the trip time texts.

A time text is valid only when it is exactly ``yyyy-MM-dd HH:mm:ss`` with no
surrounding white space and names a real calendar time.  The shape check is a
regular expression; the calendar check is Spark's cast, which returns null
(via ``try_cast``) for days such as 2016-06-31.  It takes a small part of the time of a
parser with a format, which matters as cleaning parses every trip's times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(text: str | Column) -> Column:
    """Parsed wall-clock time, or null when the text is null or not valid."""
    t = _col(text)
    # The length excludes a line break at the end, which "$" and the cast both pass over.
    return F.when((F.length(t) == 19) & t.rlike(TIME_SHAPE), t.try_cast("timestamp"))


def time_text(ts: str | Column) -> Column:
    """Write a parsed time back in the delivered text form."""
    return F.date_format(_col(ts), TIME_FORMAT)


def month_text(ts: str | Column) -> Column:
    """Calendar month of a time as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")
