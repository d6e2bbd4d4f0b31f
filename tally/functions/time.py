"""Event-time expressions: windows, local-time bounds and formatting."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Milliseconds in the largest instant a Spark timestamp can hold.
_MAX_MILLIS = 9_223_372_036_854_775


def timestamp_from_millis(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when out of Spark's range."""
    return F.when(ms.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(ms))


_UNIT_MICROS = {"microsecond": 1, "millisecond": 1000, "second": 1_000_000,
                "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_micros(duration: str) -> int:
    """Microseconds in a fixed duration such as ``"1 hour"`` or
    ``"30 minutes"``."""
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    return int(float(amount) * _UNIT_MICROS[unit])


def window_start(ts: Column, duration: str) -> Column:
    """Start of the tumbling window ``[start, start + duration)`` holding ts,
    aligned to the Unix epoch.  Plain arithmetic on the microsecond value, so
    it fuses into the surrounding generated code."""
    size = duration_micros(duration)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def window_end(ts: Column, duration: str) -> Column:
    """End (exclusive) of the tumbling window holding ts."""
    size = duration_micros(duration)
    return F.timestamp_micros(F.unix_micros(window_start(ts, duration)) + F.lit(size))


def local_minute_millis(value: str, zone: str) -> int:
    """Epoch milliseconds of a ``yyyy-MM-dd-HH-mm`` local minute in ``zone``.

    An ambiguous minute (clocks going back) means its earlier instant.  This is
    a job parameter, so it is folded to a constant before the plan is built.
    """
    naive = datetime.strptime(value, "%Y-%m-%d-%H-%M")
    aware = naive.replace(tzinfo=ZoneInfo(zone), fold=0)
    return int(aware.timestamp() * 1000)


def _session_zone(spark: SparkSession | None) -> str:
    spark = spark or SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def format_local(ts: Column, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss.SSS",
                 spark: SparkSession | None = None) -> Column:
    """Print an instant as wall-clock time in ``zone``, whatever the session
    time zone is."""
    wall = F.convert_timezone(F.lit(_session_zone(spark)), F.lit(zone),
                              ts.cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in ``zone`` (daylight saving applies)."""
    shifted = F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(
        F.floor(F.unix_micros(shifted) / F.lit(86_400_000_000)).cast("int"))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds (floored)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("long")
