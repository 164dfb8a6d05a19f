"""Held-out accuracy of the topic suggestions, and sanity of the close-load forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from deskpulse.operators import activity, topics
from deskpulse.operators.changes import dimension_changes
from deskpulse.operators.reports import ticket_tags
from deskpulse.plans import analysis, incremental_sql
from deskpulse.plans.models import SupportModels
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def test_topic_suggestions_beat_majority_guess_on_held_out_tickets(spark, sf001):
    pred = analysis.ticket_topic_classifier(spark, sf001)
    fct = SupportModels(spark, sf001).fct_tickets
    tags = ticket_tags(fct)
    assert pred.count() == fct.select("ticket_id").distinct().count()
    assert pred.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("predicted_tag").isNull()).count() == 0
    train = tags.where(F.col("ticket_id") % 10 != 0)
    held = tags.where(F.col("ticket_id") % 10 == 0)
    trained_tags = {r.tag for r in train.select("tag").distinct().collect()}
    assert {r.predicted_tag for r in pred.select("predicted_tag").distinct().collect()} <= trained_tags
    common = train.groupBy("tag").count().orderBy(F.desc("count"), "tag").first()["tag"]
    n = held.select("ticket_id").distinct().count()
    hits = held.join(pred, "ticket_id").where(F.col("tag") == F.col("predicted_tag")).select("ticket_id").distinct()
    majority = held.where(F.col("tag") == common).select("ticket_id").distinct()
    assert hits.count() / n >= 1.5 * majority.count() / n


def test_training_examples_are_never_joined_by_broadcast(spark):
    tickets = spark.createDataFrame([(1, ["fee"]), (2, ["login"])], "ticket_id long, words array<string>")
    labels = spark.createDataFrame([(1, "fees"), (1, "tax")], "ticket_id long, tag string")
    examples = topics.training_examples(tickets, labels)
    assert sorted((r.ticket_id, r.tag, r.words) for r in examples.collect()) == [(1, "fees", ["fee"]), (1, "tax", ["fee"])]
    assert "Broadcast" not in examples._jdf.queryExecution().executedPlan().toString()


def test_forecast_covers_upcoming_closes(spark, sf001):
    m = SupportModels(spark, sf001)
    out = analysis.ticket_volume_forecast(spark, sf001)
    upcoming = m.fct_ticket_volume_by_close.where(
        (F.col("close_status") == "upcoming") & (F.col("days_until_close") >= 0)
    )
    assert sorted(r.close_id for r in out.collect()) == sorted(r.close_id for r in upcoming.collect())
    assert out.where(F.col("forecast_tickets_30d").isNull() | (F.col("forecast_tickets_30d") < 0)).count() == 0


def test_dimension_changes_match_sql(spark, sf001, duck001):
    got = rows_of_spark(analysis.dim_requesters_changes(spark, sf001))
    assert_same_rows(got, rows_of_duck(duck001, incremental_sql.DIM_REQUESTERS_CHANGES_SQL), "changes")


def test_dimension_changes_send_each_row_once(spark):
    schema = "email string, kind string, name string"
    before = spark.createDataFrame([(None, "a", None), ("same", "a", "x"), ("same", "b", None), ("gone", "a", "x"), ("less", "a", "x"), ("less", "b", "y")], schema)
    after = spark.createDataFrame([(None, "a", "n"), ("same", "b", None), ("same", "a", "x"), ("same", "a", "x"), ("new", "c", None), ("less", "a", "x")], schema)
    out = dimension_changes(before, after, "email", ("kind", "name"))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    expected = [(None, "changed", "a", "a", None, "n"), ("gone", "removed", "a", None, "x", None), ("new", "added", None, "c", None, None), ("less", "changed", "b", "a", "y", "x")]
    assert_same_rows([tuple(r) for r in out.collect()], expected)


def test_topics_are_suggested_without_pairing_tickets_and_tags(spark):
    # Made-up tickets: the subject tells the topic, and every ticket shares priority and class.
    rows = [(i, f"question about {'fees' if i % 2 else 'password'}", "low", "investor") for i in range(40)]
    fct = spark.createDataFrame(rows, "ticket_id long, subject string, priority string, requester_type string")
    tags = fct.where("ticket_id < 30").select("ticket_id", F.when(F.col("ticket_id") % 2 == 1, "billing").otherwise("login").alias("tag"))
    out = topics.suggest_topics(fct, tags)
    assert {(r.ticket_id % 2, r.predicted_tag) for r in out.collect()} == {(0, "login"), (1, "billing")}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Generate" not in plan
    untagged = topics.suggest_topics(fct, tags.limit(0)).collect()
    assert len(untagged) == 40 and all(r.predicted_tag is None and r.score is None for r in untagged)


def test_a_ticket_inside_several_close_windows(spark):
    # Made-up closes of one partner on days 40 and 50; ticket 3 was exported with two dates.
    def day(n):
        return date(2025, 1, 1) + timedelta(n)

    closes = spark.createDataFrame([("a", "p", "upcoming", day(40)), ("b", "p", "completed", day(50)), ("c", "p", "cancelled", day(45))],
                                   "close_id string, partner_id string, close_status string, scheduled_close_date date")
    fct = spark.createDataFrame([(1, "p", day(15)), (2, "p", day(30)), (3, "p", day(15)), (3, "p", day(45)), (4, "q", day(30)), (2, "p", day(30))],
                                "ticket_id long, partner_id string, created_at date")
    assert sorted(tuple(r) for r in activity.close_window_overlap(fct, closes).collect()) == [(2, "p", 2), (3, "p", 2)]
