"""Calendar fields derived from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.expressions import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def local_date(ts: Column | str, time_zone: str = "UTC") -> Column:
    """Return the date of ``ts`` in ``time_zone``."""
    seconds = as_column(ts)
    if time_zone != "UTC":
        seconds = F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone)
        )
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def local_year(ts: Column | str, time_zone: str = "UTC") -> Column:
    """Return the calendar year of ``ts`` in ``time_zone``."""
    return F.year(local_date(ts, time_zone))


def local_day_of_week(ts: Column | str, time_zone: str = "UTC") -> Column:
    """Return the day of the week of ``ts`` in ``time_zone``, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(local_date(ts, time_zone))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return F.floor(F.pmod(ts, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")
