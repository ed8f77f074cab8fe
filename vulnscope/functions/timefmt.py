"""Timestamps: the feed's minute-precision UTC text and whole-day bounds.

The feed writes times as ``yyyy-MM-ddTHH:mmZ`` (UTC). Spark's cast does not
accept the trailing ``Z`` without seconds, so the text is checked against the
exact shape first and then cast with ``:00`` seconds appended. Anything else,
including impossible dates such as February 30, becomes null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a feed time.
FEED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mmZ`` into TIMESTAMP_NTZ (UTC); null when it does not parse."""
    t = _col(text)
    return F.when(
        t.rlike(FEED_TIME_PATTERN),
        F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 5), F.lit(":00")).try_cast("timestamp_ntz"),
    )


def feed_time_text(ts: Column | str) -> Column:
    """Write a TIMESTAMP_NTZ back in the feed's ``yyyy-MM-ddTHH:mmZ`` form.

    Built from the string cast rather than ``date_format`` so that no session
    time zone can shift the wall-clock value.
    """
    s = _col(ts).cast("string")
    return F.when(s.isNotNull(), F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 5), F.lit("Z")))


def ntz(value: str | _dt.date | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal from text (``yyyy-MM-dd[ HH:mm[:ss]]``), a date or a datetime."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def _as_date(value: str | _dt.date | _dt.datetime) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def day_start(value: str | _dt.date | _dt.datetime) -> Column:
    """Midnight at the start of the given day, as a TIMESTAMP_NTZ literal."""
    return ntz(_as_date(value))


def next_day_start(value: str | _dt.date | _dt.datetime) -> Column:
    """Midnight at the start of the day after the given day (exclusive end bound)."""
    return ntz(_as_date(value) + _dt.timedelta(days=1))


def day_start_col(d: Column | str) -> Column:
    """Midnight of a DATE column as TIMESTAMP_NTZ."""
    return _col(d).cast("timestamp_ntz")


def next_day_start_col(d: Column | str) -> Column:
    """Midnight after a DATE column as TIMESTAMP_NTZ."""
    return F.date_add(_col(d), 1).cast("timestamp_ntz")
