"""Forecast of pre-close ticket load, learned from past closes.

For past closes whose window and baseline are fully observed, the *uplift* is
their same-partner window counts over the partner's ordinary load just before
the windows (the preceding ``baseline_days`` scaled to the window length). Counts
are pooled over a partner's closes and drawn towards the uplift of all partners,
so that a few small closes can't swing it. An upcoming close is forecast as its
partner's current ordinary load (the ``baseline_days`` before the reporting date,
scaled) times that uplift; without any history the uplift is 1.

Every sum runs over per-(partner, day) counts expanded to a fixed number of
days per close, so the cost is linear in closes and never pairs closes with
ticket rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weight of the uplift of all partners in a partner's own, in expected tickets.
SHARED_WEIGHT = 100.0


def _uplift(observed: Column, expected: Column, all_observed: Column, all_expected: Column) -> Column:
    """Pooled uplift of a partner, drawn towards that of all partners; NULL sums are none."""
    w = F.lit(SHARED_WEIGHT)
    shared = (F.coalesce(all_observed, F.lit(0.0)) + w) / (F.coalesce(all_expected, F.lit(0.0)) + w)
    return (F.coalesce(observed, F.lit(0.0)) + w * shared) / (F.coalesce(expected, F.lit(0.0)) + w)


def _window_sums(anchors: DataFrame, daily: DataFrame, end: str, length: int, lag: int) -> DataFrame:
    """Per anchor id, the partner's ticket rows on days ``[end - lag - length, end - lag - 1]``."""
    d = F.col(end)
    days = anchors.where(d.isNotNull() & F.col("partner_id").isNotNull()).select(
        "_aid",
        "partner_id",
        F.explode(F.sequence(F.date_sub(d, lag + length), F.date_sub(d, lag + 1))).alias("_day"),
    )
    counts = daily.select(F.col("partner_id").alias("_p"), F.col("day").alias("_d"), "ticket_rows")
    joined = days.join(counts, (days.partner_id == counts._p) & (days._day == counts._d), "left")
    return joined.groupBy("_aid").agg(F.coalesce(F.sum("ticket_rows"), F.lit(0)).cast("long").alias("_sum"))


def ticket_volume_forecast(
    volume: DataFrame,
    daily: DataFrame,
    as_of: date,
    window_days: int = 30,
    baseline_days: int = 90,
) -> DataFrame:
    """One row per upcoming close (on or after ``as_of``) with its forecast window load.

    ``volume`` is ``fct_ticket_volume_by_close``; ``daily`` is ``partner_daily_counts``.
    """
    scale = window_days / baseline_days
    closes = volume.select(
        F.col("close_id").alias("_aid"),
        "partner_id",
        "close_status",
        "scheduled_close_date",
        "days_until_close",
        F.col("tickets_30d_before_close_same_partner").alias("observed"),
    )
    # Tickets before the export's first day are unknown, not absent.
    first_day = daily.agg(F.min("day")).scalar()
    past = closes.where(
        (F.col("close_status") == "completed")
        & (F.col("scheduled_close_date") <= F.lit(as_of))
        & (F.date_sub("scheduled_close_date", baseline_days + window_days) >= first_day)
    )
    past_base = _window_sums(past, daily, "scheduled_close_date", baseline_days, window_days)
    history = (
        past.join(past_base, "_aid")
        .where(F.col("_sum") > 0)
        .select("partner_id", "observed", (F.col("_sum") * F.lit(scale)).alias("expected"))
    )
    per_partner = history.groupBy(F.col("partner_id").alias("_hp")).agg(
        F.count(F.lit(1)).alias("history_closes"), F.sum("observed").alias("_obs"), F.sum("expected").alias("_exp")
    )
    all_observed = history.agg(F.sum("observed")).scalar()
    all_expected = history.agg(F.sum("expected")).scalar()

    upcoming = closes.where(
        (F.col("close_status") == "upcoming") & (F.col("scheduled_close_date") >= F.lit(as_of))
    ).withColumn("_as_of", F.lit(as_of))
    current = _window_sums(upcoming, daily, "_as_of", baseline_days, 0).withColumnRenamed("_aid", "_cid")
    out = upcoming.join(current, upcoming._aid == current._cid, "left").join(
        per_partner, upcoming.partner_id.eqNullSafe(per_partner._hp), "left"
    )
    baseline = (F.coalesce(F.col("_sum"), F.lit(0)) * F.lit(scale)).cast("double")
    uplift = _uplift(F.col("_obs"), F.col("_exp"), all_observed, all_expected).cast("double")
    return out.select(
        F.col("_aid").alias("close_id"),
        "partner_id",
        "scheduled_close_date",
        "days_until_close",
        F.coalesce(F.col("history_closes"), F.lit(0)).cast("long").alias("history_closes"),
        baseline.alias("baseline_30d"),
        uplift.alias("uplift"),
        (baseline * uplift).alias("forecast_tickets_30d"),
        F.col("observed").alias("observed_so_far"),
    )


def backtest(
    volume: DataFrame, daily: DataFrame, window_days: int = 30, baselines: tuple[int, ...] = (30, 90, 180)
) -> DataFrame:
    """Per partner and baseline length, mean absolute errors of the forecast and of a plain average on past closes.

    Each close is forecast with what was known ``window_days`` before it: earlier
    tickets, and closes up to that day. Tested closes have the longest baseline
    and their window fully observed. ``is_best`` marks the length with the least
    forecast error (the shorter on ties).

    Closes of one partner and day share all figures, so they are one row with a
    count, and histories are running sums over days.
    """
    longest = max(baselines) + window_days
    first_day, last_day = daily.agg(F.min("day")).scalar(), daily.agg(F.max("day")).scalar()
    date_column = F.col("scheduled_close_date")
    days = volume.where(F.col("partner_id").isNotNull() & date_column.isNotNull()).groupBy("partner_id", date_column.alias("close_day")).agg(
        F.count(F.lit(1)).alias("closes"),
        F.count_if(F.col("close_status") == "completed").alias("completed"),
        F.max("tickets_30d_before_close_same_partner").alias("actual"),
    )
    before = days.select("partner_id", "close_day", F.explode(F.sequence(F.lit(window_days + 1), F.lit(longest))).alias("ago")).withColumn(
        "day", F.date_sub("close_day", F.col("ago"))
    )
    loads = before.join(daily.select("partner_id", "day", "ticket_rows"), ["partner_id", "day"]).groupBy("partner_id", "close_day").agg(
        *[F.sum(F.when(F.col("ago") <= window_days + b, F.col("ticket_rows"))).alias(f"_load{b}") for b in baselines]
    )
    each = F.array(*[
        F.struct(F.lit(b).alias("baseline_days"), (F.coalesce(f"_load{b}", F.lit(0)) * F.lit(window_days / b)).alias("plain")) for b in baselines
    ])
    cases = days.join(loads, ["partner_id", "close_day"], "left").select("partner_id", "close_day", "closes", "completed", "actual", F.inline(each))

    observed_since = F.date_sub("close_day", F.col("baseline_days") + F.lit(window_days)) >= first_day
    learned = F.when(observed_since & (F.col("plain") > 0), F.col("completed")).otherwise(0)
    cases = cases.withColumn("_obs", learned * F.col("actual")).withColumn("_exp", learned * F.col("plain"))
    cases = cases.withColumn("_n", F.unix_date("close_day"))
    known = Window.orderBy("_n").rangeBetween(Window.unboundedPreceding, -window_days)
    # All partners together: one row per day and baseline length, however many closes there are.
    together = cases.groupBy("baseline_days", "_n").agg(F.sum("_obs").alias("_o"), F.sum("_exp").alias("_e"))
    by_length = known.partitionBy("baseline_days")
    together = together.select("baseline_days", "_n", F.sum("_o").over(by_length).alias("_all_obs"), F.sum("_e").over(by_length).alias("_all_exp"))
    by_partner = known.partitionBy("partner_id", "baseline_days")
    cases = cases.withColumn("_past_obs", F.sum("_obs").over(by_partner)).withColumn("_past_exp", F.sum("_exp").over(by_partner))

    tested = cases.where((F.date_sub("close_day", longest) >= first_day) & (F.date_sub("close_day", 1) <= last_day)).join(
        together, ["baseline_days", "_n"]
    )
    uplift = _uplift(F.col("_past_obs"), F.col("_past_exp"), F.col("_all_obs"), F.col("_all_exp"))
    n = F.sum("closes")

    def mean(value: Column) -> Column:
        return F.sum(value * F.col("closes")) / n

    errors = tested.groupBy("partner_id", "baseline_days").agg(
        n.alias("closes_tested"),
        mean(F.col("actual")).alias("mean_actual"),
        mean(F.abs(F.col("plain") - F.col("actual"))).alias("plain_error"),
        mean(F.abs(F.col("plain") * uplift - F.col("actual"))).alias("forecast_error"),
    )
    place = F.row_number().over(Window.partitionBy("partner_id").orderBy("forecast_error", "baseline_days"))
    return errors.withColumn("is_best", place == 1)
