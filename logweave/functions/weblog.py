"""Combined-format web-log lines.

Layout: ``ip ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD path PROTO" status bytes "referer" "agent"``,
fields separated by single spaces. Only the agent may hold spaces.

Validation is one anchored regular expression. Because it guarantees that
the first eleven fields hold no white space, the fields are then cut out by
a single ``split`` with a limit instead of one regex pass per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as written in the log timestamp.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

LINE_PATTERN = (
    r"(?s)^\S+ \S+ \S+ \[\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "
    r'"\S+ \S+ \S+" \d{3} (?:\d+|-) "\S*" ".*"\z'
)

TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Columns of a parsed line, in output order.
PARSED_COLUMNS = ["ip", "user_id", "event_time", "method", "path", "protocol",
                  "status", "bytes", "referer", "agent"]


def _inner(c: Column) -> Column:
    """Text between the first and the last character (quotes or brackets removed)."""
    return c.substr(F.lit(2), F.length(c) - 2)


def _without_first(c: Column) -> Column:
    return c.substr(F.lit(2), F.length(c) - 1)


def _without_last(c: Column) -> Column:
    return c.substr(F.lit(1), F.length(c) - 1)


def _dash_is_null(c: Column) -> Column:
    return F.when(c == F.lit("-"), F.lit(None).cast("string")).otherwise(c)


def parse_line(value: Column) -> dict[str, Column]:
    """Expressions for the parsed fields plus ``_shape_ok``.

    Fields are meaningful only where ``_shape_ok`` is true. ``event_time`` is
    the logged local time minus its offset, null when that calendar date or
    time does not exist.
    """
    parts = F.split(value, " ", 12)

    def t(i: int) -> Column:
        return F.get(parts, i)  # null, not an error, on a line with fewer fields
    stamp = F.concat(_without_first(t(3)), F.lit(" "), _without_last(t(4)))
    return {
        "_shape_ok": value.rlike(LINE_PATTERN),
        "ip": t(0),
        "user_id": _dash_is_null(t(2)),
        "event_time": F.try_to_timestamp(stamp, F.lit(TIME_FORMAT)),
        "method": _without_first(t(5)),
        "path": t(6),
        "protocol": _without_last(t(7)),
        "status": t(8).try_cast("int"),
        "bytes": F.when(t(9) == F.lit("-"), F.lit(None).cast("bigint")).otherwise(t(9).try_cast("bigint")),
        "referer": _dash_is_null(_inner(t(10))),
        "agent": _inner(t(11)),
    }
