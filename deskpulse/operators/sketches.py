"""Approximate aggregates with bounded memory per group.

Spark's sketch aggregates merge partial sketches map-side, so a partner or
month holding a large share of tickets costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolution_percentiles(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of resolution hours per partner.

    ``percentile_approx`` with accuracy A keeps the rank error within n / A,
    well inside one percent of the group at the default.
    """
    rows = fct.where(F.col("is_resolved") & F.col("resolution_time_hours").isNotNull())
    q = F.percentile_approx(F.col("resolution_time_hours").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("partner_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "partner_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def distinct_requesters_per_month(fct: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct requester emails per ticket month."""
    return (
        fct.where(F.col("requester_email").isNotNull())
        .groupBy("ticket_month")
        .agg(F.approx_count_distinct("requester_email", rsd=relative_sd).cast("double").alias("approx_requesters"))
    )


def heavy_requesters(fct: DataFrame, min_share: float = 0.01, most: int = 200, tracked: int = 20_000) -> DataFrame:
    """Requester emails raising about ``min_share`` or more of all external ticket rows.

    One pass: each task keeps a sketch of ``tracked`` emails, and ``most`` must
    be over ``1 / min_share``. The sketch is off by far less than a tenth of the
    threshold, which is lowered by that much so that no email is missed.
    """
    rows = fct.where(F.col("requester_email").isNotNull())
    top = rows.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(requester_email, {most}, {tracked})").alias("top"))
    found = top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("n") * F.lit(0.9 * min_share))
    return found.select(F.col("t.item").alias("requester_email"), F.col("t.count").alias("est_rows"))
