"""Calendar flags of an event time, computed in UTC from epoch seconds.

Integer arithmetic on epoch seconds keeps the flags independent of the session
time zone.  Day of week runs from 1 (Sunday) to 7 (Saturday).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp (fraction dropped)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(ts)


def hour_of_day(ts: str | Column) -> Column:
    return (F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_of_week(ts: str | Column) -> Column:
    """1 = Sunday ... 7 = Saturday; 1970-01-01 was a Thursday (5)."""
    days = F.floor(epoch_seconds(ts) / SECONDS_PER_DAY)
    return (F.pmod(days + 4, F.lit(7)) + 1).cast("int")


def flag(cond: Column) -> Column:
    """Boolean -> INT 0/1 with NULL mapped to 0."""
    return F.when(cond, 1).otherwise(0).cast("int")


def is_weekend(dow: Column) -> Column:
    return flag(dow.isin(1, 7))


def is_night(hour: Column, start: int = 22, end: int = 6, wrap: bool = True) -> Column:
    """Night hours.  With ``wrap`` the range runs past midnight (22:00-06:59).

    ``wrap=False`` keeps the literal ``between(start, end)``, which is empty
    when start > end and so never flags a row.
    """
    if wrap and start > end:
        return flag((hour >= start) | (hour <= end))
    return flag(hour.between(start, end))


def is_business_hours(hour: Column, start: int = 9, end: int = 17) -> Column:
    """09:00:00 to 17:59:59, weekends included."""
    return flag(hour.between(start, end))


def calendar_columns(ts: str | Column, wrap_night: bool = True) -> dict[str, Column]:
    """hour_of_day, day_of_week, is_weekend, is_night, is_business_hours, unusual_time."""
    hour = hour_of_day(ts)
    dow = day_of_week(ts)
    night = is_night(hour, wrap=wrap_night)
    weekend = is_weekend(dow)
    return {
        "hour_of_day": hour,
        "day_of_week": dow,
        "is_weekend": weekend,
        "is_night": night,
        "is_business_hours": is_business_hours(hour),
        "unusual_time": flag((night == 1) & (weekend == 0)),
    }
