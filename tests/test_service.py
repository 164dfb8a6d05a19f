"""Forecast backtest against a literal replay, pseudonyms, and the stored tables of the daily run."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import forecast
from deskpulse.operators.service import follow_up_blocks
from deskpulse.plans import nightly, reports, service
from deskpulse.plans.models import SupportModels
from deskpulse.sources import read_mart
from tests.compare import assert_same_rows, rows_of_spark


def test_backtest_forecasts_each_close_as_the_forecast_would_have_then(spark):
    # Made-up closes and daily counts of two partners over 400 days.
    start = date(2024, 1, 1)
    daily = [(p, start + timedelta(i), 1 + (i * (3 + k)) % 5 + 6 * (i % 60 > 40)) for k, p in enumerate("ab") for i in range(400) if i % 7]
    counts = {(p, d): n for p, d, n in daily}

    def load(partner, end, length):
        return sum(counts.get((partner, end - timedelta(i)), 0) for i in range(1, length + 1))

    closes = [(f"{p}{i}", p, start + timedelta(i), "completed" if i % 4 else "upcoming") for p in "ab" for i in range(130, 396, 19)]
    rows = [(c, p, status, d, 0, load(p, d, 30)) for c, p, d, status in closes]
    schema = "close_id string, partner_id string, close_status string, scheduled_close_date date, days_until_close int, tickets_30d_before_close_same_partner long"
    daily_df = spark.createDataFrame(daily, "partner_id string, day date, ticket_rows long")
    got = {(r.partner_id, r.baseline_days): r for r in forecast.backtest(spark.createDataFrame(rows, schema), daily_df).collect()}

    first, last = min(d for _, d, _ in daily), max(d for _, d, _ in daily)
    tested = [r for r in rows if r[3] - timedelta(210) >= first and r[3] - timedelta(1) <= last]
    for partner in "ab":
        # The first tested close alone, with the closes known thirty days before it.
        close_id, _, _, day, _, actual = next(r for r in tested if r[1] == partner)
        known = day - timedelta(30)
        past = [r for r in rows if r[3] <= known]
        then = forecast.ticket_volume_forecast(
            spark.createDataFrame([*past, (close_id, partner, "upcoming", known, 0, 0)], schema), daily_df.where(F.col("day") < F.lit(known)), known
        )
        expected = then.where(F.col("close_id") == close_id).first()["forecast_tickets_30d"]
        one = [r for r in rows if r[0] == close_id]
        alone = forecast.backtest(spark.createDataFrame(past + one, schema), daily_df, baselines=(90, 180))
        error = alone.where((F.col("partner_id") == partner) & (F.col("baseline_days") == 90)).first()["forecast_error"]
        assert error == pytest.approx(abs(expected - actual))
    for partner in "ab":
        mine = [r for r in tested if r[1] == partner]
        for length in (30, 90, 180):
            r = got[partner, length]
            plain = [load(partner, c[3] - timedelta(30), length) * 30 / length for c in mine]
            assert r.closes_tested == len(mine)
            assert r.plain_error == pytest.approx(sum(abs(p - c[5]) for p, c in zip(plain, mine)) / len(mine))
        assert sum(got[partner, b].is_best for b in (30, 90, 180)) == 1


def test_forecast_is_not_worse_than_a_plain_average(spark, sf001):
    rows = service.close_forecast_backtest(spark, sf001).collect()
    by_length = defaultdict(lambda: [0, 0.0, 0.0])
    for r in rows:
        sums = by_length[r.baseline_days]
        for i, v in enumerate((1, r.plain_error, r.forecast_error)):
            sums[i] += v * r.closes_tested
    plain, model = (min(s[i] / s[0] for s in by_length.values()) for i in (1, 2))
    assert sum(r.closes_tested for r in rows if r.baseline_days == 30) >= 30
    assert model <= 1.1 * plain


def test_pseudonyms_are_stable_and_tell_nothing(spark, sf0001, work_dir):
    out = os.path.join(work_dir, "shared")
    shared = service.publish_pseudonymised_tickets(spark, sf0001, secret="made up for this test", output_dir=out)
    fct = SupportModels(spark, sf0001).fct_tickets
    for key, column in (("requester_key", "requester_email"), ("investor_key", "investor_id")):
        sizes = [sorted((r[0] is None, r[1]) for r in df.groupBy(c).count().collect()) for df, c in ((shared, key), (fct, column))]
        assert sizes[0] == sizes[1]
    again = service.publish_pseudonymised_tickets(spark, sf0001, secret="made up for this test")
    other = service.publish_pseudonymised_tickets(spark, sf0001, secret="another one")
    assert_same_rows(rows_of_spark(again), rows_of_spark(shared), "same secret")
    assert shared.join(other, "requester_key").isEmpty()
    assert not set(shared.columns) & {"requester_email", "subject", "investor_id", "investor_name", "rm_id", "rm_name", "entity_id", "partner_label_raw"}
    with pytest.raises(ValueError):
        service.publish_pseudonymised_tickets(spark, sf0001, secret="")


def test_daily_run_stores_its_tables_and_can_be_repeated(spark, sf0001, work_dir):
    first = {r.table_name: r.row_count for r in nightly.daily_support_run(spark, sf0001, work_dir).collect()}
    tables = {name: rows_of_spark(read_mart(spark, os.path.join(work_dir, name))) for name in first}
    assert {name: len(rows) for name, rows in tables.items()} == first and len(first) == 9
    assert {r.table_name: r.row_count for r in nightly.daily_support_run(spark, sf0001, work_dir).collect()} == first
    for name, rows in tables.items():
        assert_same_rows(rows_of_spark(read_mart(spark, os.path.join(work_dir, name))), rows, name)
    assert first["check_suite"] == 45
    assert read_mart(spark, os.path.join(work_dir, "top_investors")).columns == reports.top_investors(spark, sf0001).columns


def test_a_resolved_ticket_meets_follow_ups_in_two_blocks_at_most(spark):
    resolved = spark.range(40).select(F.col("id").alias("ticket_id"), F.expr("date_add(DATE '1969-12-20', int(id))").alias("resolved"))
    found = defaultdict(set)
    for r in follow_up_blocks(resolved, 14).collect():
        found[r.ticket_id].add((r.resolved, r.block))
    assert len(found) == 40
    for blocks in found.values():
        day = next(iter(blocks))[0]
        expected = {((day + timedelta(n)) - date(1970, 1, 1)).days // 14 for n in range(1, 15)}
        assert {b for _, b in blocks} == expected and len(expected) <= 2
