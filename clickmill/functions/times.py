"""Time parsing and UTC calendar arithmetic that do not depend on the session zone.

Event times arrive as ``M/d/yyyy H:m`` text.  Their shape is checked with one
regular expression and they are parsed with ``try_to_timestamp`` against an
explicit UTC offset, so a malformed or impossible value becomes NULL instead of
raising under ANSI mode, and the result is the same whatever
``spark.sql.session.timeZone`` is.  Dates and hours are taken from epoch
seconds for the same reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK_TIME_FORMAT = "M/d/yyyy H:m"
# Shapes that the text must have besides parsing: one or two digits except the four-digit year.
TIME_PATTERNS = {
    CLICK_TIME_FORMAT: r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$",
    "M/d/yyyy H:m:s": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$",
    "yyyy-M-d H:m": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$",
}

_SECONDS_PER_DAY = 86400
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def parse_click_time(c: Column | str, time_format: str = CLICK_TIME_FORMAT) -> Column:
    """Parse time text without a zone to a UTC timestamp; anything else gives NULL.

    ``time_format`` is a Spark datetime pattern.  The text is parsed with an
    explicit ``+0000`` offset appended, so the instant does not depend on the
    session time zone, and impossible dates or times give NULL instead of
    raising.  In the formats of ``TIME_PATTERNS`` the text must also have that shape.
    """
    text = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{time_format} Z"))
    return F.when(text.rlike(TIME_PATTERNS[time_format]), parsed) if time_format in TIME_PATTERNS else parsed


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / _SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0-23, of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.pmod(F.unix_seconds(t), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def _as_utc(value: dt.datetime) -> dt.datetime:
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value


def whole_seconds(value: dt.datetime) -> dt.datetime:
    """Drop fractions of a second; a naive value is taken as UTC."""
    return _as_utc(value).replace(microsecond=0)


def timestamp_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an instant; a naive value is taken as UTC wall time."""
    micros = (_as_utc(value) - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
