"""Output columns and types of the staged views and marts, in their published order."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskpulse.operators.enrich import FCT_TICKET_COLUMNS
from deskpulse.operators.lookback import VOLUME_COLUMNS
from deskpulse.operators.resolve import DIM_REQUESTER_COLUMNS
from deskpulse.operators.staging import TICKET_COLUMNS
from deskpulse.plans import marts, reports
from deskpulse.plans.models import SupportModels


def _types(df):
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def test_column_order(spark, sf0001):
    assert tuple(marts.stage_tickets(spark, sf0001).columns) == TICKET_COLUMNS
    assert tuple(marts.dim_requesters(spark, sf0001).columns) == DIM_REQUESTER_COLUMNS
    assert tuple(marts.fct_tickets(spark, sf0001).columns) == FCT_TICKET_COLUMNS
    assert tuple(marts.fct_ticket_volume_by_close(spark, sf0001).columns) == VOLUME_COLUMNS


def test_column_types(spark, sf0001):
    staged = _types(marts.stage_tickets(spark, sf0001))
    assert (staged["ticket_id"], staged["created_at"], staged["resolution_time_hours"], staged["is_internal"]) == (
        "bigint", "timestamp_ntz", "bigint", "boolean")
    fct = _types(marts.fct_tickets(spark, sf0001))
    assert (fct["ticket_month"], fct["ticket_week"], fct["ticket_day_of_week"], fct["ticket_hour_of_day"]) == (
        "timestamp_ntz", "timestamp_ntz", "int", "int")
    vol = _types(marts.fct_ticket_volume_by_close(spark, sf0001))
    assert (vol["close_number"], vol["scheduled_close_date"], vol["total_committed_aum_gbp"],
            vol["days_until_close"], vol["high_priority_tickets_30d"]) == ("int", "date", "bigint", "int", "bigint")
    assert _types(reports.resolution_by_partner(spark, sf0001))["avg_resolution_hrs"] == "double"


def test_close_count_invariants_and_partitioning(spark, sf001):
    vol = SupportModels(spark, sf001).fct_ticket_volume_by_close
    bad = vol.where(
        (F.col("investor_tickets_30d") + F.col("rm_tickets_30d") > F.col("tickets_30d_before_close_same_partner"))
        | (F.col("tickets_30d_before_close_same_partner") > F.col("tickets_30d_before_close_all_partners"))
        | (F.col("high_priority_tickets_30d") > F.col("tickets_30d_before_close_same_partner"))
    )
    assert bad.count() == 0
    before = sorted(tuple(r) for r in vol.collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in SupportModels(spark, sf001).fct_ticket_volume_by_close.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == before


def test_fact_rows_equal_external_tickets_per_identity(spark, sf001):
    m = SupportModels(spark, sf001)
    external = m.staged_tickets.where(~F.col("is_internal"))
    per_email = m.identity.groupBy("_id_email").count()
    expected = external.join(per_email, external.requester_email == per_email._id_email, "left").agg(
        F.sum(F.coalesce(F.col("count"), F.lit(1)))
    ).first()[0]
    assert m.fct_tickets.count() == expected
