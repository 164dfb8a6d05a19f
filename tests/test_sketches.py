"""Approximate queries against exact brute-force answers on the sf0.01 tables."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from deskpulse.plans import analysis
from deskpulse.plans.models import SupportModels


def test_percentiles_fall_within_one_percent_of_the_target_rank(spark, sf001):
    fct = SupportModels(spark, sf001).fct_tickets
    values = defaultdict(list)
    rows = fct.where(F.col("is_resolved") & F.col("resolution_time_hours").isNotNull()).select(
        "partner_id", "resolution_time_hours").collect()
    for r in rows:
        values[r.partner_id].append(r.resolution_time_hours)
    got = {r.partner_id: r for r in analysis.resolution_percentiles_approx(spark, sf001).collect()}
    assert set(got) == set(values)
    for pid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[pid].n == n
        for q, v in ((0.5, got[pid].p50), (0.9, got[pid].p90)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)  # ranks held by v
            assert lo < hi, f"{v} is not a value of partner {pid}"
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_distinct_requesters_within_five_percent(spark, sf001):
    fct = SupportModels(spark, sf001).fct_tickets
    exact = {r.ticket_month: r.n for r in fct.where(F.col("requester_email").isNotNull())
             .groupBy("ticket_month").agg(F.count_distinct("requester_email").alias("n")).collect()}
    got = {r.ticket_month: r.approx_requesters for r in analysis.distinct_requesters_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_heavy_requesters_include_and_exclude_rule(spark, sf001):
    fct = SupportModels(spark, sf001).fct_tickets.where(F.col("requester_email").isNotNull())
    total = fct.count()
    exact = {r.requester_email: r["count"] for r in fct.groupBy("requester_email").count().collect()}
    got = {r.requester_email: r.est_rows for r in analysis.heavy_requesters_approx(spark, sf001).collect()}
    for email, n in exact.items():
        if n >= 0.01 * total:
            assert email in got
        if n < 0.005 * total:
            assert email not in got
    for email, est in got.items():
        assert abs(est - exact[email]) <= 0.001 * total
