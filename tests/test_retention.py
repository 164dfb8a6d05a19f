"""Expired personal data, and how well past tickets tell who writes next."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

from pyspark.sql import functions as F

from deskpulse.operators.contact_risk import contact_risk
from deskpulse.operators.exports import upsert_ticket_updates
from deskpulse.operators.retention import PERSONAL_COLUMNS, expire_tickets
from deskpulse.plans import service
from deskpulse.plans.models import SupportModels
from deskpulse.sources import read_mart
from tests.compare import assert_same_rows, rows_of_spark


def test_people_expire_with_all_their_tickets(spark, sf001, work_dir):
    keep_from = date(2024, 2, 1)
    got = service.expire_personal_data(spark, sf001, output_dir=work_dir)
    m = SupportModels(spark, sf001)
    fct = m.fct_for(m.staged_tickets_of(upsert_ticket_updates(m.sources.tickets, m.sources.ticket_updates).drop("exported_at")))
    people = defaultdict(list)
    rows = fct.collect()
    for i, r in enumerate(rows):
        people[r.requester_email or i].append(r.is_resolved and r.created_at.date() < keep_from)
    expected = []
    for i, r in enumerate(rows):
        gone = all(people[r.requester_email or i])
        expected.append(tuple(None if gone and c in PERSONAL_COLUMNS else r[c] for c in fct.columns) + (gone,))
    assert 0 < sum(e[-1] for e in expected) < len(expected)
    assert_same_rows(rows_of_spark(got), expected)
    # Nothing more expires when it runs again, and a rebuild from the stored export gives the same mart.
    again = expire_tickets(got.drop("is_expired"), keep_from)
    assert_same_rows(rows_of_spark(again), expected)
    assert_same_rows(rows_of_spark(service.rebuild_after_expiry(spark, sf001, work_dir).select(*got.columns)), expected)
    export = read_mart(spark, f"{work_dir}/merged_tickets")
    assert export.where("is_expired AND coalesce(requester_email, requester_name, subject) IS NOT NULL").count() == 0
    assert export.where("is_expired").select("ticket_id").distinct().count() == got.where("is_expired").select("ticket_id").distinct().count()


def test_contact_risk_finds_who_writes_next(spark, sf001):
    rows = service.investor_contact_risk(spark, sf001).collect()
    test = [r for r in rows if r.period_start == date(2025, 12, 2)]
    coming = [r for r in rows if r.period_start == date(2026, 1, 1)]
    ids = sorted(r.investor_id for r in SupportModels(spark, sf001).staged_investors.collect())
    assert sorted(r.investor_id for r in test) == sorted(r.investor_id for r in coming) == ids
    assert all(r.raised is None for r in coming) and all(0 <= r.risk <= 1 for r in rows)
    share = sum(r.raised for r in test) / len(test)
    top = sorted(test, key=lambda r: (-r.risk, r.investor_id))[: len(test) // 10]
    assert share * len(test) >= 200 and sum(r.raised for r in top) / len(top) >= 3 * share
    assert abs(sum(r.risk for r in test) / len(test) - share) <= share / 4


def test_contact_risk_knows_nothing_of_the_period(spark, sf0001):
    m = SupportModels(spark, sf0001)
    start = date(2025, 9, 1)
    before = m.fct_tickets.where(F.col("created_at") < F.lit(start))
    risk = lambda fct: rows_of_spark(contact_risk(fct, m.staged_investors, start, tested=False))
    assert_same_rows(risk(before), risk(m.fct_tickets))
    assert {r.risk for r in contact_risk(before.limit(0), m.staged_investors, start, tested=True).collect()} == {0.0}
    # A made-up investor whose tickets fall on the first and last day of the period, and one just outside.
    days = spark.createDataFrame([("a", datetime(2025, 9, 1)), ("b", datetime(2025, 9, 30)), ("c", datetime(2025, 10, 1))], "investor_id string, created_at timestamp_ntz")
    raised = contact_risk(days, days.select("investor_id"), start, tested=True).collect()
    assert {r.investor_id: r.raised for r in raised} == {"a": True, "b": True, "c": False}


def test_only_old_resolved_rows_are_compared_with_expired_people(spark, sf0001):
    m = SupportModels(spark, sf0001)
    expired = expire_tickets(m.fct_tickets, date(2024, 2, 1))
    plan = expired._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan.splitlines()[0] + plan.splitlines()[1]
    assert expired.where("is_expired AND NOT is_resolved").count() == 0
