"""Calendar expressions over instants.

Days are computed from the instant's epoch value, so they do not depend on the
session time zone: ``utc_date`` is the UTC calendar date and ``local_date`` the
calendar date in a named IANA zone (daylight rules included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_of_epoch_seconds(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return _date_of_epoch_seconds(F.unix_seconds(_col(ts)))


def local_date(ts: Column | str, tz: Column | str) -> Column:
    """The calendar date of an instant in time zone ``tz``: a zone-name column, or a zone name."""
    zone = F.lit(tz) if isinstance(tz, str) else tz
    shifted = F.from_utc_timestamp(_col(ts), zone)
    return _date_of_epoch_seconds(F.unix_seconds(shifted))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date, as a date."""
    return F.trunc(_col(d), "week")


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from ``start`` to ``end`` as a double."""
    return ((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)).cast("double")


def days_since_epoch(d: Column | str) -> Column:
    return F.unix_date(_col(d))


def lookback_start(as_of: str, days: int) -> Column:
    """The first date of a lookback of ``days`` days ending at ``as_of`` (``days + 1`` dates)."""
    return F.date_sub(F.lit(as_of).cast("date"), days)
