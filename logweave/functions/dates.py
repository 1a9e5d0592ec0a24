"""Date and time text formats of the message payloads.

All parsing is strict: a calendar date that does not exist gives null
instead of rolling over. The session time zone must be UTC (see
``session``) so wall-clock text is kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audit ``lastModified``: only the first 19 characters are read; a trailing
# fraction or offset is ignored and the wall clock is kept.
WALL_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Tweet ``created_at`` after its weekday name, e.g. ``Aug 27 13:08:45 +0200 2008``.
TWEET_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# ISO-8601 instant with a zone designator, e.g. ``2019-09-04T18:06:22Z``.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def wall_clock(text: Column) -> Column:
    """The first 19 characters as a date-time, read as UTC; null unless a real date-time."""
    return F.try_to_timestamp(F.substring(text, 1, 19), F.lit(WALL_CLOCK_FORMAT))


def date_key(ts: Column) -> Column:
    """``yyyyMMdd`` text of a timestamp."""
    return F.date_format(ts, "yyyyMMdd")


def time_key(ts: Column) -> Column:
    """``HHmmss`` text of a timestamp."""
    return F.date_format(ts, "HHmmss")


def tweet_timestamp(text: Column) -> Column:
    """Instant of ``Wed Aug 27 13:08:45 +0200 2008``-style text, null when not in that form.

    The weekday name is required but not checked against the date.
    """
    rest = F.regexp_extract(text, r"^[A-Za-z]+ (.+)$", 1)
    return F.when(rest != F.lit(""), F.try_to_timestamp(rest, F.lit(TWEET_TIME_FORMAT)))


def iso_instant(text: Column) -> Column:
    """Instant of ISO-8601 text with a zone designator; null when absent or malformed."""
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT))
