"""Spreadsheet serial dates and calendar fields, without time zones.

A serial date counts days from 1899-12-30, the time of day being the
fraction. All values stay in ``date`` or ``timestamp_ntz`` so results never
depend on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.text import col_of

# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)


def serial_whole_days(c: Column | str) -> Column:
    """The serial rounded half up to whole days; accepts numbers or numeric text."""
    return F.round(col_of(c).try_cast("double"), 0).cast("int")


def serial_to_date(c: Column | str) -> Column:
    """Decode a serial to a ``date`` (1899-12-30 plus the rounded day count)."""
    return F.date_add(F.lit(SERIAL_EPOCH), serial_whole_days(c))


def serial_to_timestamp(c: Column | str) -> Column:
    """Decode a serial to midnight of its rounded day, as ``timestamp_ntz``."""
    return serial_to_date(c).cast("timestamp_ntz")


def blank_serial_to_timestamp(c: Column | str) -> Column:
    """Like ``serial_to_timestamp`` but NULL for NULL, empty or blank text."""
    raw = col_of(c).cast("string")
    return F.when(F.trim(raw) != F.lit(""), serial_to_timestamp(raw))


def whole_hours_between(start: Column, end: Column) -> Column:
    """Hours between two midnight-aligned timestamps, negative allowed."""
    return (F.datediff(end.cast("date"), start.cast("date")).cast("long") * F.lit(24)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one ``timestamp_ntz`` to another, with fractions and without time zones."""

    def seconds(ts: Column) -> Column:
        return F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.extract(F.lit("SECOND"), ts).cast("double")

    days = F.datediff(end.cast("date"), start.cast("date"))
    return days * F.lit(24.0) + (seconds(end) - seconds(start)) / F.lit(3600.0)


def month_start(ts: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def week_start(ts: Column) -> Column:
    """The Monday on or before the date, as a date."""
    return F.trunc(ts.cast("date"), "week")


def day_of_week_sunday0(ts: Column) -> Column:
    """Day of week numbered 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(ts.cast("date")) - F.lit(1)).cast("int")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one month start to another (negative allowed)."""
    return (
        (F.year(later) - F.year(earlier)) * F.lit(12) + (F.month(later) - F.month(earlier))
    ).cast("int")
