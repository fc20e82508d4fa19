"""Time functions over epoch-millisecond columns.

All results are UTC wall-clock ``timestamp_ntz`` or ``date`` values computed by
integer arithmetic, so they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a millisecond-precision UTC wall-clock timestamp."""
    ms = _col(ms)
    rem = F.pmod(ms, F.lit(MS_PER_DAY))
    days = ((ms - rem) / MS_PER_DAY).cast("int")
    secs = (rem / F.lit(1000)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(days=days, secs=secs)


def ms_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp of whole seconds: epoch plus floor(ms / 1000) seconds."""
    ms = _col(ms)
    whole = ms - F.pmod(ms, F.lit(1000))
    return ms_to_timestamp(whole)


def utc_date(ms: Column | str) -> Column:
    """Calendar date (UTC) of epoch milliseconds."""
    return F.to_date(ms_to_timestamp(ms))


def utc_hour_start(ms: Column | str) -> Column:
    """Start of the UTC clock hour holding epoch milliseconds."""
    ms = _col(ms)
    return ms_to_timestamp(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number (paired with the calendar year by callers)."""
    return F.weekofyear(_col(ts))


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(ts)) - 1


def date_label(ts: Column | str) -> Column:
    """Year, month and day joined by hyphens without leading zeros, e.g. ``2024-1-5``."""
    ts = _col(ts)
    return F.concat_ws("-", F.year(ts).cast("string"), F.month(ts).cast("string"),
                       F.dayofmonth(ts).cast("string"))


def calendar_parts(ts: Column | str, cast: str = "smallint") -> dict[str, Column]:
    """Hour, day, ISO week, month, calendar year and Sunday-0 weekday of a timestamp."""
    ts = _col(ts)
    return {
        "hour": F.hour(ts).cast(cast),
        "day": F.dayofmonth(ts).cast(cast),
        "week": iso_week(ts).cast(cast),
        "month": F.month(ts).cast(cast),
        "year": F.year(ts).cast(cast),
        "weekday": weekday_sunday0(ts).cast(cast),
    }


def monday_of(d: Column | str) -> Column:
    """The Monday starting the ISO week of a date."""
    d = _col(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def file_date(log_file: Column | str) -> Column:
    """The ``YYYY-MM-DD`` date in a daily log file name; null when it has none."""
    return F.try_to_date(F.regexp_extract(_col(log_file), r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")
