"""Join helpers: salted join equals the plain join; hot keys and size checks."""

from __future__ import annotations

from deskpulse.operators.enrich import exclude_internal
from deskpulse.operators.joins import bounded_broadcast, broadcast_if_small, hot_keys, salted_left_join
from deskpulse.plans.models import SupportModels
from tests.compare import assert_same_rows, rows_of_spark


def test_salted_join_matches_plain_join(spark):
    # Made-up rows: one very hot key, a NULL key, a key with two matches and a key with none.
    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(1000, None), (1001, "dup"), (1002, "none")],
        "id long, key string",
    )
    right = spark.createDataFrame(
        [("hot", "h"), ("k0", "a"), ("k3", "b"), ("dup", "x"), ("dup", "y"), (None, "n")], "rkey string, v string"
    )
    plain = left.join(right, left.key == right.rkey, "left")
    salted = salted_left_join(left, right, "key", "rkey", ["hot", "dup"], 8, ["id"])
    assert_same_rows(rows_of_spark(salted.select(plain.columns)), rows_of_spark(plain), "salted join")


def test_shared_mailbox_is_detected_as_hot(spark, sf001):
    tickets = exclude_internal(SupportModels(spark, sf001).staged_tickets)
    assert "client.desk@harrowgate-wealth.example" in hot_keys(tickets, "requester_email", 0.01)


def test_broadcast_only_below_the_bound(spark):
    small, big = spark.range(5), spark.range(50)
    hinted = broadcast_if_small({"small": small, "big": big}, 10)
    joined_small = spark.range(1000).join(hinted["small"], "id")
    joined_big = spark.range(1000).join(hinted["big"], "id")
    with_threshold_off = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for k, v in with_threshold_off.items():
            spark.conf.set(k, v)
        assert "BroadcastHashJoin" in joined_small._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in joined_big._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in spark.range(1000).join(bounded_broadcast(big, 10), "id") \
            ._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
