"""Epoch-millisecond and time-zone expressions.

Tick times are epoch milliseconds in UTC.  Local wall-clock times are built as
``TIMESTAMP_NTZ`` values and converted with ``convert_timezone`` by zone name,
so results never depend on the session time zone and follow summer time.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zone of the daily cutoff.
NEW_YORK = "America/New_York"
#: Local hour of the daily cutoff.
CUTOFF_HOUR = 17


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ`` (fraction kept)."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch_ntz())


def ntz_to_millis(ts: Column | str) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` as epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), _col(ts))


def local_time(ms: Column | str, tz: str = NEW_YORK) -> Column:
    """Epoch milliseconds as local wall-clock time in ``tz``, without zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz(ms))


def local_date(ms: Column | str, tz: str = NEW_YORK) -> Column:
    """Calendar date in ``tz`` of an epoch-millisecond instant."""
    return F.to_date(local_time(ms, tz))


def local_clock_millis(date: Column | str, hour: int = CUTOFF_HOUR, tz: str = NEW_YORK) -> Column:
    """Epoch milliseconds of ``hour``:00 local time in ``tz`` on ``date``."""
    d = _col(date)
    wall = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour), F.lit(0), F.lit(0))
    return ntz_to_millis(F.convert_timezone(F.lit(tz), F.lit("UTC"), wall))


def previous_cutoff(anchor_ms: Column | str, tz: str = NEW_YORK, hour: int = CUTOFF_HOUR) -> Column:
    """The cutoff a report measures from: ``hour``:00 in ``tz`` on the local date before the anchor's."""
    return local_clock_millis(F.date_sub(local_date(anchor_ms, tz), 1), hour, tz)


def event_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a ``TIMESTAMP``, keeping the millisecond fraction."""
    return F.timestamp_millis(_col(ms))


# Driver-side helpers for scalar parameters (one value, never a column).


def local_datetime(ms: int, tz: str = NEW_YORK) -> _dt.datetime:
    """Local wall-clock time of an epoch-millisecond instant, without zone."""
    utc = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(milliseconds=ms)
    return utc.astimezone(ZoneInfo(tz)).replace(tzinfo=None)


def local_millis(wall: _dt.datetime, tz: str = NEW_YORK) -> int:
    """Epoch milliseconds of a naive local wall-clock time in ``tz``; raises when it is ambiguous or skipped."""
    zone = ZoneInfo(tz)
    first, second = wall.replace(tzinfo=zone, fold=0), wall.replace(tzinfo=zone, fold=1)
    if first.utcoffset() != second.utcoffset():
        raise ValueError(f"{wall} is ambiguous or skipped in {tz}")
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (first - epoch) // _dt.timedelta(milliseconds=1)


def clock_millis(day: _dt.date, hour: int = CUTOFF_HOUR, tz: str = NEW_YORK) -> int:
    """Epoch milliseconds of ``hour``:00 local time in ``tz`` on ``day``.

    Raises when that wall-clock time is skipped or repeated by a clock change,
    since the cutoff would then be ambiguous.
    """
    zone = ZoneInfo(tz)
    wall = _dt.datetime(day.year, day.month, day.day, hour)
    first, second = wall.replace(tzinfo=zone, fold=0), wall.replace(tzinfo=zone, fold=1)
    if first.utcoffset() != second.utcoffset():
        raise ValueError(f"{wall} is ambiguous or skipped in {tz}")
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (first - epoch) // _dt.timedelta(milliseconds=1)


def utc_times_of_day(hour: int = CUTOFF_HOUR, tz: str = NEW_YORK) -> list[int]:
    """Every UTC time of day (ms after midnight) at which ``hour``:00 local time in ``tz`` has fallen.

    Sampled twice a month from 1970 to 2100; New York's 17:00 gives 21:00 and 22:00 UTC.
    """
    zone = ZoneInfo(tz)
    seen: set[int] = set()
    for year in range(1970, 2101):
        for month in range(1, 13):
            for day in (1, 15):
                local = _dt.datetime(year, month, day, hour, tzinfo=zone)
                utc = local.astimezone(_dt.timezone.utc)
                seen.add((utc.hour * 3600 + utc.minute * 60 + utc.second) * 1000)
    return sorted(seen)


def near_clock(ms: Column | str, before_ms: int, hour: int = CUTOFF_HOUR, tz: str = NEW_YORK) -> Column:
    """Cheap test that an instant lies within ``before_ms`` before some ``hour``:00 in ``tz``.

    Pure arithmetic on the epoch value; use it to guard exact time-zone
    conversions so they run only on rows that can match.
    """
    day = 86_400_000
    tests = [F.pmod(F.lit(u) - _col(ms), F.lit(day)) <= F.lit(before_ms) for u in utc_times_of_day(hour, tz)]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
