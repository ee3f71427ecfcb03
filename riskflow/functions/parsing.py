"""Parsing of raw device text into typed columns.

Raw records carry every reading as text.  Event times are accepted only as an
ISO-8601 date and time: 'T' or a space between date and time, an optional
fraction of a second and an optional 'Z' or +hh:mm / -hh:mm offset; text
without an offset is UTC.  Anything else (epoch digits, other layouts, invalid
calendar values, empty text) becomes NULL.  Parsing is zone-explicit, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*\z"
NUMBER_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """ISO-8601 text -> TIMESTAMP (UTC instant); other text -> NULL."""
    s = _col(c)
    zoned = F.when(s.rlike(HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_EVENT_TIME), F.try_to_timestamp(zoned)).cast("timestamp")


def parse_double(c: str | Column) -> Column:
    """Number text -> DOUBLE ('NaN' stays NaN); other text -> NULL."""
    s = _col(c)
    return F.when(s.rlike(NUMBER_TEXT), s.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """Integer text -> INT; decimals, words and out-of-range text -> NULL."""
    s = _col(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))


def utc_instant(value) -> Column:
    """A clock value as a TIMESTAMP literal; text without an offset is read as UTC.

    Accepts ISO-8601 text or a ``datetime`` (naive ones are taken as UTC), so
    results never depend on the session time zone.
    """
    import datetime as _dt
    import re

    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(value)
    text = str(value)
    if not re.search(HAS_ZONE, text):
        text += "Z"
    return F.lit(text).cast("timestamp")
