"""Written outputs: quarantine split, merged tickets, the CSV lookup reader."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from deskpulse.plans import analysis, marts
from deskpulse.sources import read_label_map_csv
from tests.compare import assert_same_rows, rows_of_spark


def test_quarantine_split_holds_every_staged_row_once(spark, sf001, work_dir):
    passed, quarantined = analysis.split_quarantine(spark, sf001, os.path.join(work_dir, "q"))
    staged = marts.stage_tickets(spark, sf001)
    both = passed.unionByName(quarantined.drop("reasons"))
    assert_same_rows(rows_of_spark(both.select(staged.columns)), rows_of_spark(staged), "split")
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert quarantined.count() == analysis.quarantine_bad_tickets(spark, sf001).count()


def test_merged_tickets_rerun_gives_the_same_table(spark, sf0001, work_dir):
    out = os.path.join(work_dir, "merged")
    first = rows_of_spark(analysis.publish_merged_tickets(spark, sf0001, out))
    again = rows_of_spark(analysis.publish_merged_tickets(spark, sf0001, out))
    assert_same_rows(again, first, "rerun")


def test_label_lookup_from_csv(spark, work_dir):
    path = os.path.join(work_dir, "labels.csv")
    # A made-up lookup with a quoted name holding a comma.
    with open(path, "w") as f:
        f.write('partner_label_normalised,partner_id,canonical_partner_name\n'
                'alpha,p1,Alpha Wealth\n"alpha & co",p1,"Alpha, Wealth"\n')
    rows = [tuple(r) for r in read_label_map_csv(spark, path).collect()]
    assert rows == [("alpha", "p1", "Alpha Wealth"), ("alpha & co", "p1", "Alpha, Wealth")]


def test_reports_read_published_marts(spark, sf001, duck001, work_dir):
    from dataclasses import replace

    from deskpulse.config import DEFAULT_SETTINGS
    from deskpulse.plans import nightly, reports, reports_sql
    from tests.compare import rows_of_duck

    out = os.path.join(work_dir, "marts")
    nightly.build_support_marts(spark, sf001, out).collect()
    stored = replace(DEFAULT_SETTINGS, marts_dir=out)
    for job, sql in [(reports.top_investors, reports_sql.TOP_INVESTORS_SQL),
                     (reports.upcoming_closes, reports_sql.UPCOMING_CLOSES_SQL),
                     (reports.requester_mix, reports_sql.REQUESTER_MIX_SQL)]:
        df = job(spark, sf001, stored)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert os.path.basename(out) in plan and "_id_email" not in plan
        assert_same_rows(rows_of_spark(df), rows_of_duck(duck001, sql), job.__name__)
