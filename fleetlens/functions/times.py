"""Time helpers that do not depend on the session time zone.

All fleet times are UTC instants; day boundaries and stamps are computed
from epoch microseconds so a session in another zone gives the same days.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc(text: str) -> datetime:
    """'2025-03-31' or '2025-03-31 06:00[:00]' as an aware UTC datetime."""
    text = text.strip().replace("T", " ").rstrip("Z")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not a UTC time: {text!r}")


def ts_lit(value: datetime | str) -> Column:
    if isinstance(value, str):
        value = utc(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_midnight(ts: Column) -> Column:
    """The UTC midnight at or before a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_DAY) * MICROS_PER_DAY)


def utc_wall_clock(spark: SparkSession, ts: Column) -> Column:
    """A timestamp as its UTC wall-clock time (TIMESTAMP_NTZ), for formatting."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts.cast("timestamp_ntz"))


_WINDOW = re.compile(r"^(.*?)([a-z]?)$")


def parse_window(window: str | None) -> timedelta:
    """Trailing window text: 'Nd' days, 'Nh' hours; bare 'd' is 7 days, bare 'h'
    24 hours, any other suffix 7 days. A non-integer N raises ValueError."""
    text = (window or "7d").strip().lower()
    if text.endswith("d"):
        n = text[:-1]
        return timedelta(days=int(n) if n else 7)
    if text.endswith("h"):
        n = text[:-1]
        return timedelta(hours=int(n) if n else 24)
    return timedelta(days=7)
