"""Delivered files, column profiles, the support rota and label proposals against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from deskpulse.operators import deliveries, rota
from deskpulse.plans import analysis
from deskpulse.plans.models import SupportModels
from deskpulse.sources import Sources, read_mart
from tests.compare import assert_same_rows, rows_of_spark


def test_audit_of_export_files(spark, sf001, work_dir):
    s = Sources(spark, sf001)
    listed = {tuple(r) for r in s.export_manifest.collect()}
    arrived = {(r.ticket_id, r.exported_at) for r in s.ticket_updates.select("ticket_id", "exported_at").collect()}
    newest = {}
    for ticket, at in arrived:
        newest[ticket] = max(at, newest.get(ticket, at))
    missing = {v for v in listed if v[1:] not in arrived}
    expected = [(None, 0, 0, 0, len(arrived - {v[1:] for v in listed}))]
    for batch in {v[0] for v in listed}:
        stale = {t for b, t, at in missing if b == batch and (t not in newest or newest[t] < at)}
        expected.append((batch, sum(v[0] == batch for v in listed), sum(v[0] == batch for v in missing), len(stale), 0))
    assert_same_rows(rows_of_spark(analysis.audit_export_batches(spark, sf001, output_dir=os.path.join(work_dir, "missing"))), expected)
    assert {tuple(r)[:3] for r in read_mart(spark, os.path.join(work_dir, "missing")).collect()} == missing and missing
    none = deliveries.audit_batches(s.export_manifest.limit(0), s.ticket_updates.limit(0), deliveries.missing_versions(s.export_manifest.limit(0), s.ticket_updates))
    assert rows_of_spark(none) == [(None, 0, 0, 0, 0)]


def test_profile_of_every_column(spark, sf0001):
    s = Sources(spark, sf0001)
    # Made-up values that are blank, numbers as text, and spelled in several ways.
    odd = spark.createDataFrame([("  ", 0.0), ("", -0.0), (" Ab", 1.5), ("ab ", None), ("ab", 1.5), (" -12.50 ", 2.0), ("1.", 3.0), ("\t7", 1.5), (None, None)], "a string, b double")
    tables = {"odd": odd, "none": odd.limit(0), "tickets": s.tickets, "investors": s.investors}
    expected = []
    for name, df in tables.items():
        rows = df.collect()
        for column, kind in df.dtypes:
            values = [r[column] for r in rows]
            filled = [v for v in values if v is not None]
            text = [v.strip(" ") for v in filled] if kind == "string" else []
            expected.append((
                name, column, len(values), len(values) - len(filled), text.count(""), sum(bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t)) for t in text),
                len(set(filled)), len({t.lower() for t in text}) if kind == "string" else len(set(filled)), max(Counter(filled).values(), default=0),
            ))
    assert_same_rows(rows_of_spark(deliveries.profile_columns(tables)), expected)
    assert analysis.profile_sources(spark, sf0001).count() == 38


def test_rota_against_a_walk_through_all_hours(spark):
    draw = random.Random(3)
    begin = datetime(2025, 3, 5, 9)
    # Made-up messages of forty tickets over three weeks, repeats included.
    rows = [(n, draw.randrange(40), draw.choice(["request", " Follow_up", "reply", "REPLY ", "note", "auto_reply"]), begin + timedelta(minutes=30 * draw.randrange(1000))) for n in range(500)]
    rows += rows[:50]
    expected_waits = {}
    by_ticket = defaultdict(set)
    for _, ticket, kind, at in rows:
        by_ticket[ticket].add((at, kind.strip().lower()))
    for ticket, messages in by_ticket.items():
        replies = sorted(at for at, kind in messages if kind == "reply")
        for at, kind in messages:
            answer = next((r for r in replies if r >= at), None)
            if kind in ("request", "follow_up") and answer:
                expected_waits[ticket, answer] = min(at, expected_waits.get((ticket, answer), at))
    spans = [(start, answer) for (_, answer), start in expected_waits.items()]
    first, last = min(s for s, _ in spans).date(), max(a for _, a in spans).date()
    expected = []
    for day in range(7):
        dates = [d for d in (first + timedelta(i) for i in range((last - first).days + 1)) if d.isoweekday() % 7 == day]
        for hour in range(24):
            own = [(a - s).total_seconds() / 3600 for s, a in spans if s.isoweekday() % 7 == day and s.hour == hour]
            full = [datetime(d.year, d.month, d.day, hour) for d in dates]
            waiting = sum(s <= h < a for s, a in spans for h in full)
            expected.append((day, hour, len(own), round(sum(own) / len(own), 6) if own else None, round(waiting / len(full), 6) if full else None))
    messages = spark.createDataFrame(rows, "message_id long, ticket_id long, kind string, sent_at timestamp_ntz")
    assert_same_rows(rows_of_spark(rota.rota_load(rota.waits(messages))), expected)
    assert rows_of_spark(rota.rota_load(rota.waits(messages.limit(0)))).count((0, 0, 0, None, None)) == 1


def test_proposed_partners_agree_with_the_lookup(spark, sf001):
    m = SupportModels(spark, sf001)
    partners = {r.partner_id for r in m.staged_partners.collect()}
    lookup = {r.partner_label_normalised: r.partner_id for r in m.label_map.collect()}
    got = {r.partner_label_raw: r for r in analysis.propose_label_map_rows(spark, sf001).collect()}
    rows = m.fct_tickets.where("partner_label_raw IS NOT NULL").select("partner_label_raw", "partner_resolution_source").collect()
    count = Counter(tuple(r) for r in rows)
    assert got.keys() == {r[0] for r in rows} and all(r.in_lookup == (k in lookup) and r.unresolved_rows == count[k, "unresolved"] for k, r in got.items())
    judged = [k for k in lookup if lookup[k] in partners and count[k, "email_match"] >= 50]
    assert len(judged) > 20 and sum(got[k].proposed_partner_id == lookup[k] for k in judged) >= 0.9 * len(judged)
    proposed = [k for k, r in got.items() if r.in_lookup and r.proposed_partner_id]
    assert sum(got[k].proposed_partner_id == lookup[k] for k in proposed) >= 0.95 * len(proposed)
    assert any(r.proposed_partner_id and not r.in_lookup for r in got.values())


def test_close_evidence_proposes_nothing(spark):
    # Made-up tickets: one label is used for two partners alike, one is used once.
    rows = [("mixed", p, "email_match") for p in "ab" * 30] + [("rare", "a", "email_match"), ("sure", "b", "email_match")] + [("sure", "b", "email_match")] * 9
    fct = spark.createDataFrame(rows, "partner_label_raw string, partner_id string, partner_resolution_source string")
    from deskpulse.operators.platform import propose_label_map_rows

    labels = spark.createDataFrame([], "partner_label_normalised string")
    got = propose_label_map_rows(fct, labels, spark.createDataFrame([("a",), ("b",)], "partner_id string")).collect()
    assert {r.partner_label_raw: r.proposed_partner_id for r in got} == {"mixed": None, "rare": None, "sure": "b"}
