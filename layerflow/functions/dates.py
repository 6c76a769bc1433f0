"""Calendar dates from instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Brasília time: UTC-3, without daylight saving since 2019.
BRASILIA_OFFSET_HOURS = -3


def date_at_offset(ts: Column, offset_hours: int = 0) -> Column:
    """Calendar date of an instant at a fixed UTC offset (0 gives the UTC date)."""
    micros = F.unix_micros(ts) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    return date_at_offset(ts, 0)


def brasilia_date(ts: Column) -> Column:
    return date_at_offset(ts, BRASILIA_OFFSET_HOURS)


def folder_date(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """The date a year=/month=/day= landing folder stands for."""
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    return F.make_date(y.cast("int"), m.cast("int"), d.cast("int"))


def date_parts(date: Column) -> list[Column]:
    """year, month, day as zero-padded text."""
    return [
        F.date_format(date, "yyyy").alias("year"),
        F.date_format(date, "MM").alias("month"),
        F.date_format(date, "dd").alias("day"),
    ]
