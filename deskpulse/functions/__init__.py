"""Column expressions: text normalisation, serial dates, calendar fields, email tests."""

from deskpulse.functions.dates import (
    SERIAL_EPOCH,
    blank_serial_to_timestamp,
    day_of_week_sunday0,
    hours_between,
    month_start,
    months_between_starts,
    serial_to_date,
    serial_to_timestamp,
    serial_whole_days,
    week_start,
    whole_hours_between,
)
from deskpulse.functions.emails import email_domain, on_domains
from deskpulse.functions.text import (
    blank_to_null,
    normalise,
    normalised_or_null,
    split_topics,
    trim_spaces,
)

__all__ = [
    "SERIAL_EPOCH",
    "blank_serial_to_timestamp",
    "day_of_week_sunday0",
    "hours_between",
    "month_start",
    "months_between_starts",
    "serial_to_date",
    "serial_to_timestamp",
    "serial_whole_days",
    "week_start",
    "whole_hours_between",
    "email_domain",
    "on_domains",
    "blank_to_null",
    "normalise",
    "normalised_or_null",
    "split_topics",
    "trim_spaces",
]
