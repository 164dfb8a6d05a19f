"""Ticket versions over time, the weekly load forecast, and exact medians."""

from __future__ import annotations

import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.exports import RAW_TICKET_COLUMNS, upsert_ticket_updates
from deskpulse.operators.history import ticket_version_history, tickets_as_of
from deskpulse.operators.medians import exact_medians
from deskpulse.operators.quality import rejected_serials
from deskpulse.operators.weekly_load import weekly_load_forecast
from deskpulse.plans import service
from deskpulse.sources import Sources
from deskpulse.sources.schemas import TICKET_UPDATES, TICKETS
from tests.compare import assert_same_rows, rows_of_spark


def _row(ticket, status, subject=None, at=None):
    """A made-up raw ticket row; ``at`` is the day of January 2026 it was exported on."""
    row = {"ticket_id": ticket, "created_at": 45000.0, "status": status, "subject": subject}
    out = tuple(row.get(c) for c in RAW_TICKET_COLUMNS)
    return out if at is None else (*out, datetime(2026, 1, at))


def test_only_changed_states_stay(spark):
    tickets = spark.createDataFrame([_row(1, "open"), _row(1, "open"), _row(2, "open"), _row(2, "open", "other"), _row(3, "open", "x")], TICKETS)
    rows = [
        _row(1, "open", at=3), _row(1, "closed", at=5), _row(1, "open", at=7), _row(1, "open", at=7),  # same, changed, back
        _row(2, "open", at=3), _row(2, "open", "other", at=3), _row(2, "open", at=5),  # same two rows, then one of them
        _row(4, None, at=4), _row(4, None, "", at=6),  # NULL is not empty text
    ]
    updates = spark.createDataFrame(rows, TICKET_UPDATES)
    history = ticket_version_history(tickets, updates)
    day = lambda n: n and datetime(2026, 1, n)
    expected = [
        (1, "open", None, None, 5), (1, "closed", None, 5, 7), (1, "open", None, 7, None), (2, "open", None, None, 5), (2, "open", "other", None, 5),
        (2, "open", None, 5, None), (3, "open", "x", None, None), (4, None, None, 4, 6), (4, None, "", 6, None),
    ]
    got = history.select("ticket_id", "status", "subject", "valid_from", "valid_to")
    assert_same_rows(rows_of_spark(got), [(i, s, t, day(a), day(b)) for i, s, t, a, b in expected])
    assert {(r.ticket_id, r.status) for r in tickets_as_of(history, datetime(2026, 1, 6)).collect()} == {(1, "closed"), (2, "open"), (3, "open"), (4, None)}


def test_history_laws_hold_on_the_exports(spark, sf001):
    s = Sources(spark, sf001)
    history = ticket_version_history(s.tickets, s.ticket_updates)
    current = history.where("valid_to IS NULL").select(*RAW_TICKET_COLUMNS)
    assert_same_rows(rows_of_spark(current), rows_of_spark(upsert_ticket_updates(s.tickets, s.ticket_updates).select(*RAW_TICKET_COLUMNS)))
    shuffled = s.ticket_updates.orderBy(F.rand(1))
    again = ticket_version_history(s.tickets, shuffled.union(s.ticket_updates))
    assert_same_rows(rows_of_spark(again), rows_of_spark(history))
    periods = {}
    for r in history.select("ticket_id", "valid_from", "valid_to").distinct().collect():
        periods.setdefault(r.ticket_id, []).append((r.valid_from or datetime.min, r.valid_to))
    for own in periods.values():
        own.sort()
        assert own[-1][1] is None and all(a[1] == b[0] for a, b in zip(own, own[1:]))


def test_weekly_forecast_is_near_on_the_exports(spark, sf001):
    rows = service.weekly_load_forecast(spark, sf001).collect()
    assert [r.week_start for r in rows] == [date(2025, 10, 6) + timedelta(weeks=i) for i in range(24)]
    test = rows[:12]
    assert all(r.actual_tickets is None for r in rows[12:]) and all(r.expected_tickets >= 0 for r in rows)
    mean = sum(r.actual_tickets for r in test) / 12
    assert sum(abs(r.expected_tickets - r.actual_tickets) for r in test) / 12 <= mean / 4


def test_weekly_forecast_learns_from_closes_and_not_from_later_tickets(spark):
    # Made-up load: ten tickets a week, and forty more in the weeks before a close.
    first = date(2025, 6, 2)
    closes = [(first + timedelta(days=d), "upcoming") for d in range(-700, 84, 90)] + [(first, "cancelled"), (None, "upcoming"), (first, None)]
    closes_df = spark.createDataFrame(closes, "scheduled_close_date date, close_status string")
    busy = lambda day: any(s == "upcoming" and c and 0 < (c - day).days <= 30 for c, s in closes)
    days = [first + timedelta(days=d) for d in range(-700, 0)]
    tickets = [(datetime(d.year, d.month, d.day),) for d in days for _ in range(9 if busy(d) else 2)]
    out = weekly_load_forecast(spark.createDataFrame(tickets, "created_at timestamp_ntz"), closes_df, first).collect()
    for r in out[12:]:
        quiet = r.closes_ahead == 0
        assert r.closes_due == sum(s == "upcoming" and c is not None and 0 <= (c - r.week_start).days < 7 for c, s in closes)
        assert r.expected_tickets == pytest.approx(14, abs=8) if quiet else r.expected_tickets > 14
    flood = tickets + [(datetime(2025, 5, 28),)] * 5000
    again = weekly_load_forecast(spark.createDataFrame(flood, "created_at timestamp_ntz"), closes_df, first).collect()
    assert [r.expected_tickets for r in again[:12]] == [r.expected_tickets for r in out[:12]]
    none = weekly_load_forecast(spark.createDataFrame([], "created_at timestamp_ntz"), closes_df.limit(0), first).collect()
    assert len(none) == 24 and {r.expected_tickets for r in none} == {0.0}


def test_medians_are_exact(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None]), draw.choice([1, 2]), draw.choice([None, draw.randrange(400) / 4, 7.25])) for _ in range(3000)]
    rows += [("one", 1, 5.0), ("two", 1, 1.0), ("two", 1, 1000.0), ("none", 1, None)]
    got = exact_medians(spark.createDataFrame(rows, "k string, j int, v double"), ("k", "j"), "v", 10.0, "m").collect()
    groups = {}
    for k, j, v in rows:
        if v is not None:
            groups.setdefault((k, j), []).append(v)
    assert {(r.k, r.j): r.m for r in got} == {k: statistics.median(v) for k, v in groups.items()}


def test_unreadable_serial_dates_are_counted(spark):
    fund_closes = spark.createDataFrame([("45000.5",), ("soon",), (None,), ("",), ("12/05/2025",)], "scheduled_close_date string")
    investors = spark.createDataFrame([(45000.0,), (None,)], "created_at double")
    got = rejected_serials({"fund_closes": fund_closes, "investors": investors}).collect()
    assert {tuple(r) for r in got} == {("fund_closes", "scheduled_close_date", 2), ("investors", "created_at", 0)}
