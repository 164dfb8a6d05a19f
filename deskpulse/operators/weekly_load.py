"""Expected external tickets of coming weeks, from trend, season and the fund closes ahead.

Tickets are counted per week before anything else, so the model is fitted on at
most ``HISTORY_WEEKS`` rows, whatever the number of tickets.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import week_start

HISTORY_WEEKS = 156
# How strongly each input is held back from following chance: trend, open closes, and two yearly waves.
HOLD_BACK = np.array([4.0, 1.0, 12.0, 12.0, 12.0, 12.0])


def week_counts(fct: DataFrame, staged_closes: DataFrame, first: date, last: date, window_days: int) -> DataFrame:
    """For each Monday from ``first`` to ``last``: tickets, closes due, closes ahead, and days of their windows.

    A close is ahead in every week that has one of the ``window_days`` days before
    its date. Cancelled closes and those without status or date don't count.
    """
    week = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS")))
    weeks = fct.sparkSession.range(1).select(week.alias("week_start"))
    tickets = fct.groupBy(week_start(F.col("created_at")).alias("week_start")).agg(F.count(F.lit(1)).alias("tickets"))
    due_date = F.to_date("scheduled_close_date")
    closes = staged_closes.where((F.col("close_status") != "cancelled") & due_date.isNotNull()).select(due_date.alias("due"))
    due = closes.groupBy(week_start(F.col("due")).alias("week_start")).agg(F.count(F.lit(1)).alias("closes_due"))
    begin, end = F.date_sub("due", window_days), F.date_sub("due", 1)
    spread = closes.withColumn("week_start", F.explode(F.sequence(week_start(begin), week_start(end), F.expr("INTERVAL 7 DAYS"))))
    days = F.datediff(F.least(end, F.date_add("week_start", 6)), F.greatest(begin, F.col("week_start"))) + 1
    ahead = spread.groupBy("week_start").agg(F.count(F.lit(1)).alias("closes_ahead"), F.sum(days).alias("close_days"))
    joined = weeks.join(tickets, "week_start", "left").join(due, "week_start", "left").join(ahead, "week_start", "left")
    return joined.select("week_start", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tickets", "closes_due", "closes_ahead", "close_days")))


def _inputs(rows: list, start: date) -> np.ndarray:
    out = []
    for r in rows:
        year = 2 * math.pi * r["week_start"].timetuple().tm_yday / 365.25
        weeks = (r["week_start"] - start).days / 7
        out.append([weeks, r["close_days"], math.sin(year), math.cos(year), math.sin(2 * year), math.cos(2 * year)])
    return np.array(out, float).reshape(len(rows), len(HOLD_BACK))


def expected_loads(known: list, wanted: list) -> list[float]:
    """Ridge regression of weekly tickets, fitted on the ``known`` weeks.

    Weeks before the first ticket are unknown rather than quiet. Without any
    known ticket nothing is expected.
    """
    first = next((i for i, r in enumerate(known) if r["tickets"]), len(known))
    # The first week with tickets may have begun before the export did.
    known = known[first + 1 :] or known[first:]
    if not known:
        return [0.0] * len(wanted)
    start = known[0]["week_start"]
    x, y = _inputs(known, start), np.array([r["tickets"] for r in known], float)
    centre, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1
    z = (x - centre) / scale
    weights = np.linalg.solve(z.T @ z + np.diag(HOLD_BACK), z.T @ (y - y.mean()))
    return np.maximum(0, (_inputs(wanted, start) - centre) / scale @ weights + y.mean()).tolist()


def weekly_load_forecast(
    fct: DataFrame, staged_closes: DataFrame, first_week: date, weeks: int = 12, window_days: int = 30
) -> DataFrame:
    """A row for each of ``weeks`` test weeks before the Monday ``first_week`` and as many from it on.

    Test weeks are forecast from tickets before the first of them, the others
    from tickets before ``first_week``.
    """
    if first_week.weekday():
        raise ValueError("first_week must be a Monday")
    tested = first_week - timedelta(weeks=weeks)
    begin, end = tested - timedelta(weeks=HISTORY_WEEKS), first_week + timedelta(weeks=weeks - 1)
    rows = week_counts(fct, staged_closes, begin, end, window_days).orderBy("week_start").collect()
    before = lambda day: [r for r in rows if r["week_start"] < day]
    test = [r for r in rows if tested <= r["week_start"] < first_week]
    coming = [r for r in rows if r["week_start"] >= first_week]
    expected = expected_loads(before(tested), test) + expected_loads(before(first_week), coming)
    out = [
        (r["week_start"], r["closes_due"], r["closes_ahead"], r["tickets"] if r["week_start"] < first_week else None, e)
        for r, e in zip(test + coming, expected)
    ]
    schema = "week_start date, closes_due long, closes_ahead long, actual_tickets long, expected_tickets double"
    return fct.sparkSession.createDataFrame(out, schema).orderBy("week_start")
