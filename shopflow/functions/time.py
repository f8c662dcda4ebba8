"""Event-day and hour parts of epoch-millisecond times.

Days and hours are formatted in an explicit zone (UTC by default) rather than in
the machine's zone, so that every executor files an event under the same day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DAY_MILLIS, HOUR_MILLIS = 86_400_000, 3_600_000
#: First and last epoch ms of the years 1 to 9999.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _local_millis(ts_millis: Column, tz: str) -> Column:
    """Milliseconds that the clocks of zone ``tz`` show, counted as if they were UTC."""
    if tz == "UTC":
        return ts_millis
    known = F.when(ts_millis.between(*MILLIS_RANGE), ts_millis)
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(known), tz))


def day_of_millis(ts_millis: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` day of an epoch-ms time in zone ``tz``, whatever the session's zone."""
    days = F.floor(_local_millis(ts_millis, tz) / DAY_MILLIS).try_cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def hour_of_millis(ts_millis: Column, tz: str = "UTC") -> Column:
    """Two-digit hour of an epoch-ms time in zone ``tz``."""
    hours = F.floor(F.pmod(_local_millis(ts_millis, tz), F.lit(DAY_MILLIS)) / HOUR_MILLIS)
    return F.lpad(hours.cast("string"), 2, "0")


def hour_start(instant: Column) -> Column:
    """The full UTC hour in which a time lies."""
    return F.timestamp_millis((F.floor(F.unix_millis(instant) / HOUR_MILLIS) * HOUR_MILLIS).cast("long"))


def day_of(ts: Column) -> Column:
    """``yyyy-MM-dd`` day of a timestamp column, in the session zone."""
    return F.date_format(ts, "yyyy-MM-dd")


def processing_day(clock: Column | None = None) -> Column:
    """Wall-clock day as ``yyyyMMdd``; ``clock`` defaults to the current time."""
    return F.date_format(clock if clock is not None else F.current_timestamp(), "yyyyMMdd")
