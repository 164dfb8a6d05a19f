"""Data checks: agreement with SQL, failures that must fire, and lookup validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import quality
from deskpulse.plans import nightly

def test_damaged_export_fails_the_expected_checks(spark, sf001):
    report = {(r.check_type, r.relation, r.column_name): r for r in nightly.check_suite(spark, sf001).collect()}
    assert len(report) == 45
    # The export repeats ticket ids, has NULL emails and unknown statuses,
    # and investors point at missing entities: each must be caught.
    for key in [
        ("unique", "staged_tickets", "ticket_id"),
        ("not_null", "staged_tickets", "requester_email"),
        ("accepted_values", "staged_tickets", "status"),
        ("relationships", "staged_investors", "entity_id"),
    ]:
        assert not report[key].passed and report[key].violations > 0
    assert report[("unique", "staged_partners", "partner_id")].passed


def test_checks_see_damage_added_to_clean_rows(spark):
    # Made-up rows: one repeated key, one NULL, one value outside the list, one orphan.
    child = spark.createDataFrame(
        [("a", "open", "p1"), ("a", "escalated", "p9"), (None, None, None)], "k string, status string, pid string"
    )
    parent = spark.createDataFrame([("p1",)], "pid string")
    checks = [
        quality.Check("unique", "child", "k"),
        quality.Check("not_null", "child", "k"),
        quality.Check("accepted_values", "child", "status", ("open", "closed")),
        quality.Check("relationships", "child", "pid", parent="parent", parent_column="pid"),
    ]
    got = {(r.check_type, r.violations) for r in quality.run_checks(checks, {"child": child, "parent": parent}).collect()}
    assert got == {("unique", 1), ("not_null", 1), ("accepted_values", 1), ("relationships", 1)}


def test_lookup_with_repeated_label_or_null_is_refused(spark):
    # A made-up lookup with a repeated label and a missing partner id.
    bad = spark.createDataFrame(
        [("alpha", "p1", "Alpha"), ("alpha", "p2", "Alpha 2"), ("beta", None, "Beta")],
        "partner_label_normalised string, partner_id string, canonical_partner_name string",
    )
    with pytest.raises(quality.InvalidLookupError, match="repeated"):
        quality.require_valid_lookup(bad)
    good = bad.where(F.col("partner_id") == "p1")
    quality.require_valid_lookup(good)
