"""Hand-worked edge cases on tiny tables built here.

Settings: staff domain corp.example, personal domain mail.example, reporting
date 2025-10-01 (serial 45931). Serial 45941 is Saturday 2025-10-11, so a close
on it counts tickets created on serials 45911 to 45940. All names, emails
and ids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deskpulse.config import Settings
from deskpulse.plans import marts, nightly, reports
from deskpulse.sources.schemas import RAW_SCHEMAS

SETTINGS = Settings(internal_domains=("corp.example",), personal_domains=("mail.example",), as_of=dt.date(2025, 10, 1))

TICKETS = [
    (1, " ANN@client.example ", "Ann", "s", "Resolved", "high", 45911.0, "45913.0", "kyc", "beta"),
    (2, "ann@client.example", "Ann B", "s", "open", "urgent", 45941.0, None, None, None),
    (3, "ann@client.example", "Ann C", "s", "closed", "low", 45940.5, "", None, " "),
    (4, "ann@client.example", "Ann", "s", "pending", "low", 45910.0, "45909.0", None, None),
    (5, "rob@partner.example", "Rob", "s", "open", "urgent", 45935.0, None, None, None),
    (6, "dual@client.example", "Dee", "s", "open", "medium", 45930.0, None, None, " BETA "),
    (7, "staff@corp.example", "Sam", "s", "open", "low", 45930.0, None, None, None),
    (8, "qa@corp.example", "QA", "s", "open", "low", 45930.0, None, None, "alpha"),
    (9, "pat@mail.example", "Pat", "s", "open", "high", 45920.0, None, None, "Alpha"),
    (10, "x@sub.corp.example", "X", "s", "open", "low", 45920.0, None, None, "gamma"),
    (11, None, "Anon", "s", "open", "low", 45920.0, None, None, "alpha"),
]
PARTNERS = [("p1", "Alpha Wealth", "wealth_manager"), ("p2", "Beta Funds", "fund_manager")]
ENTITIES = [("e1", "Lee Family", "p1", "individual", "approved")]
INVESTORS = [
    ("i1", "u1", "ann@client.example", "Ann Lee", "e1", "GB", 45000.0, None),
    ("i2", "u2", "dual@client.example", "Dee Dual", "e9", "GB", 45000.0, None),
    ("i3", "u3", "staff@corp.example", "Sam Staff", "e1", "GB", 45000.0, None),
]
RMS = [("r1", "p2", "Rob", "rob@partner.example"), ("r2", "p1", "Dee", "dual@client.example")]
LABELS = [("alpha", "p1", "Alpha Wealth"), ("beta", "p2", "Beta Seed Name")]
CLOSES = [
    ("c1", "f1", "Fund One", "p1", 1, 45941.0, "upcoming", 1000.0),
    ("c2", "f2", "Fund Two", "p2", 1, 45941.0, "upcoming", 2000.0),
    ("c3", "f3", "Fund Three", "p1", 1, 46100.0, "upcoming", 3000.0),
    ("c4", "f4", "Fund Four", "p1", 1, 45941.0, "Cancelled", 4000.0),
    ("c5", "f5", "Fund Five", "p1", 1, 45941.0, None, 5000.0),
]


def _write(spark, folder: str, tickets=TICKETS) -> str:
    tables = {
        "tickets": tickets,
        "ticket_updates": [],
        "partners": PARTNERS,
        "entities": ENTITIES,
        "investors": INVESTORS,
        "relationship_managers": RMS,
        "partner_label_map": LABELS,
        "fund_closes": CLOSES,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return _write(spark, str(tmp_path_factory.mktemp("edge")))


def test_staging_rounds_serials_and_keeps_flags_independent(spark, fixture_dir):
    rows = {r.ticket_id: r for r in marts.stage_tickets(spark, fixture_dir, SETTINGS).collect()}
    assert rows[1].requester_email == "ann@client.example"
    assert rows[1].resolution_time_hours == 48 and rows[1].is_resolved
    assert rows[3].created_at == dt.datetime(2025, 10, 11)  # 45940.5 rounds half up
    assert rows[3].is_resolved and rows[3].resolved_at is None and rows[3].resolution_time_hours is None
    assert rows[3].partner_label_raw is None
    assert rows[4].resolution_time_hours == -24 and not rows[4].is_resolved
    assert rows[7].is_internal and rows[8].is_internal
    assert not rows[10].is_internal  # a subdomain is not a staff domain
    assert rows[11].is_internal is False and rows[11].requester_email is None
    assert rows[6].partner_label_raw == "beta"


def test_requester_dimension(spark, fixture_dir):
    dim = {r.requester_email: r for r in marts.dim_requesters(spark, fixture_dir, SETTINGS).collect()}
    assert len(dim) == 8
    assert dim["ann@client.example"].requester_name == "Ann C"
    assert dim["ann@client.example"].requester_type == "investor"
    assert dim["staff@corp.example"].requester_type == "investor"
    assert dim["qa@corp.example"].requester_type == "internal"
    assert dim["dual@client.example"].requester_type == "investor"
    assert dim["dual@client.example"].rm_id is None and dim["dual@client.example"].partner_id is None
    assert dim["rob@partner.example"].requester_type == "relationship_manager"
    assert dim["pat@mail.example"].requester_type == "unknown_personal"
    assert dim["x@sub.corp.example"].requester_type == "unknown_business"
    assert dim[None].requester_type == "unknown_business"


def test_ticket_fact(spark, fixture_dir):
    fct = {r.ticket_id: r for r in marts.fct_tickets(spark, fixture_dir, SETTINGS).collect()}
    assert sorted(fct) == [1, 2, 3, 4, 5, 6, 9, 10, 11]
    assert (fct[1].requester_type, fct[1].partner_id, fct[1].partner_resolution_source) == (
        "investor", "p1", "email_match"
    )
    r5 = fct[5]
    assert (r5.requester_type, r5.partner_id, r5.partner_resolution_source) == ("relationship_manager", "p2",
                                                                               "email_match")
    assert r5.ticket_day_of_week == 0 and r5.ticket_hour_of_day == 0
    assert r5.ticket_week == dt.datetime(2025, 9, 29) and r5.ticket_month == dt.datetime(2025, 10, 1)
    r6 = fct[6]
    assert (r6.requester_type, r6.rm_id, r6.partner_id, r6.partner_name, r6.partner_type,
            r6.partner_resolution_source) == ("investor", None, "p2", "Beta Seed Name", "fund_manager",
                                              "label_fallback")
    assert (fct[9].requester_type, fct[9].partner_id, fct[9].partner_resolution_source) == (
        "unknown_personal", "p1", "label_fallback"
    )
    assert (fct[10].requester_type, fct[10].partner_resolution_source) == ("unknown_business", "unresolved")
    assert (fct[11].requester_type, fct[11].partner_id, fct[11].partner_resolution_source) == (
        None, "p1", "label_fallback"
    )


EXPECTED_VOLUME = {
    "c1": (10, 3, 6, 1, 0, 2),
    "c2": (10, 2, 6, 1, 1, 1),
    "c3": (169, 0, 0, 0, 0, 0),
}


def _volume(df):
    return {
        r.close_id: (
            r.days_until_close,
            r.tickets_30d_before_close_same_partner,
            r.tickets_30d_before_close_all_partners,
            r.investor_tickets_30d,
            r.rm_tickets_30d,
            r.high_priority_tickets_30d,
        )
        for r in df.collect()
    }


def test_close_volume(spark, fixture_dir):
    assert _volume(marts.fct_ticket_volume_by_close(spark, fixture_dir, SETTINGS)) == EXPECTED_VOLUME


def test_close_volume_without_tickets_keeps_every_close(spark, tmp_path):
    folder = _write(spark, str(tmp_path), tickets=[])
    got = _volume(marts.fct_ticket_volume_by_close(spark, folder, SETTINGS))
    assert got == {k: (v[0], 0, 0, 0, 0, 0) for k, v in EXPECTED_VOLUME.items()}


def test_reports(spark, fixture_dir):
    top = [tuple(r) for r in reports.top_investors(spark, fixture_dir, SETTINGS).collect()]
    assert top == [("Ann Lee", "Alpha Wealth", 4), ("Dee Dual", "Beta Seed Name", 1)]
    assert [tuple(r) for r in reports.resolution_by_partner(spark, fixture_dir, SETTINGS).collect()] == [
        ("Alpha Wealth", 48.0)
    ]
    upcoming = reports.upcoming_closes(spark, fixture_dir, SETTINGS).collect()
    assert sorted(r.close_id for r in upcoming) == ["c1", "c2"]
    dates = [r.scheduled_close_date for r in upcoming]
    assert dates == sorted(dates)


def test_reports_are_in_order(spark):
    from deskpulse.operators import reports as operators

    # Made-up closes, given latest first.
    closes = [(f"c{n}", "upcoming", dt.date(2025, 10, 1) + dt.timedelta(days=n), n) for n in (40, 7, 0, 60, 61)]
    volume = spark.createDataFrame(closes, "close_id string, close_status string, scheduled_close_date date, days_until_close int")
    for column in ("fund_name", "partner_name", "tickets_30d_before_close_same_partner", "high_priority_tickets_30d"):
        volume = volume.withColumn(column, F.lit(None).cast("string"))
    assert [r.close_id for r in operators.upcoming_closes(volume).collect()] == ["c0", "c7", "c40", "c60"]
    tickets = [("investor", tag, p, True, hours) for tag, p, hours, n in (("a", "x", 5, 2), ("b", "y", 90, 5), ("c", "z", 20, 3)) for _ in range(n)]
    fct = spark.createDataFrame(tickets, "requester_type string, tags string, partner_name string, is_resolved boolean, resolution_time_hours long")
    assert [r.tags for r in operators.investor_topics(fct).collect()] == ["b", "c", "a"]
    assert [r.partner_name for r in operators.resolution_by_partner(fct).collect()] == ["y", "z", "x"]


def test_exactly_three_checks_fail(spark, fixture_dir):
    report = nightly.check_suite(spark, fixture_dir, SETTINGS)
    assert report.count() == 45
    failed = {(r.check_type, r.relation, r.column_name, r.violations)
              for r in report.where(~F.col("passed")).collect()}
    assert failed == {
        ("not_null", "staged_tickets", "requester_email", 1),
        ("not_null", "dim_requesters", "requester_email", 1),
        ("relationships", "staged_investors", "entity_id", 1),
    }


def test_a_source_behind_the_others_is_stale(spark):
    import datetime as dt

    from deskpulse.operators.reports import source_freshness

    day = lambda d: spark.createDataFrame([(dt.datetime(2025, 5, d),)], "at timestamp_ntz")
    sources = {"tickets": (day(1), "at"), "investors": (day(9), "at"), "ticket_updates": (day(1).limit(0), "at")}
    found = {r.source: (r.age_days, r.is_stale) for r in source_freshness(sources, None, 2).collect()}
    assert found == {"tickets": (8, True), "investors": (0, False), "ticket_updates": (None, True)}
