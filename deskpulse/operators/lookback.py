"""Look-back counts: tickets in the N days before each fund close.

Comparing every close with every ticket is a cross join whose cost grows with
the product of the two tables. Both window edges are midnights, so the same
counts come from day buckets instead:

1. aggregate tickets by (partner, day) and by day in one grouping-sets pass (map-side
   combined, so a busy partner collapses to one row per day before any
   shuffle);
2. expand each close to the N days before it;
3. equi-join on (partner, day) and on day, then sum per close.

The cost is O(tickets + N x closes) and no step holds more than one day of
one partner in a group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import HIGH_PRIORITIES

COUNT_COLUMNS = (
    "tickets_30d_before_close_same_partner",
    "tickets_30d_before_close_all_partners",
    "investor_tickets_30d",
    "rm_tickets_30d",
    "high_priority_tickets_30d",
)

VOLUME_COLUMNS = (
    "close_id",
    "fund_id",
    "fund_name",
    "partner_id",
    "partner_name",
    "close_number",
    "scheduled_close_date",
    "close_status",
    "total_committed_aum_gbp",
    "days_until_close",
) + COUNT_COLUMNS


def partner_daily_counts(fct: DataFrame) -> DataFrame:
    """Rows per (partner_id, day of created_at), split by requester class and high priority.

    NULL partner_id is a group of its own; days without tickets have no row.
    """
    rtype = F.col("requester_type")
    return fct.groupBy("partner_id", F.col("created_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("ticket_rows"),
        F.count_if(rtype == "investor").alias("investor_rows"),
        F.count_if(rtype == "relationship_manager").alias("rm_rows"),
        F.count_if(F.col("priority").isin(*HIGH_PRIORITIES)).alias("high_priority_rows"),
    )


def counted_closes(staged_closes: DataFrame) -> DataFrame:
    """Closes that are counted: status neither NULL nor cancelled."""
    return staged_closes.where(F.col("close_status") != F.lit("cancelled"))


def close_window_days(closes: DataFrame, window_days: int) -> DataFrame:
    """One row per close and day in ``[close date - window_days, close date - 1]``.

    Closes with a NULL date expand to nothing.
    """
    if window_days < 1:
        raise ValueError("window_days must be at least 1")
    d = F.col("scheduled_close_date")
    return closes.where(d.isNotNull()).select(
        "close_id",
        "partner_id",
        F.explode(F.sequence(F.date_sub(d, window_days), F.date_sub(d, 1))).alias("day"),
    )


def daily_counts_with_totals(fct: DataFrame) -> DataFrame:
    """Per-partner day counts and all-partner day totals from one aggregate.

    Grouping sets (day, partner) and (day) yield both levels in one shuffle. Rows
    carry a ``scope`` ('partner' or 'all') and a join key ``k``: the partner id
    for partner rows (NULL never joins) and '' for day totals.
    """
    rtype = F.col("requester_type")
    days = fct.withColumn("day", F.col("created_at").cast("date"))
    agg = days.groupingSets([["day", "partner_id"], ["day"]], "day", "partner_id").agg(
        F.grouping("partner_id").alias("_total"),
        F.count(F.lit(1)).alias("ticket_rows"),
        F.count_if(rtype == "investor").alias("investor_rows"),
        F.count_if(rtype == "relationship_manager").alias("rm_rows"),
        F.count_if(F.col("priority").isin(*HIGH_PRIORITIES)).alias("high_priority_rows"),
    )
    is_partner = F.col("_total") == F.lit(0)
    return agg.select(
        F.when(is_partner, F.lit("partner")).otherwise(F.lit("all")).alias("_scope"),
        F.when(is_partner, F.col("partner_id")).otherwise(F.lit("")).alias("_k"),
        F.col("day").alias("_day"),
        "ticket_rows",
        "investor_rows",
        "rm_rows",
        "high_priority_rows",
    )


def lookback_counts(closes: DataFrame, fct: DataFrame, window_days: int) -> DataFrame:
    """Per close_id, the five window counts (only closes with at least one window day)."""
    return lookback_counts_from_daily(closes, daily_counts_with_totals(fct), window_days)


def lookback_counts_from_daily(closes: DataFrame, daily: DataFrame, window_days: int) -> DataFrame:
    """``lookback_counts`` over precomputed ``daily_counts_with_totals`` rows."""
    days = close_window_days(closes, window_days)
    scoped = days.select(
        "close_id",
        "day",
        F.explode(
            F.array(
                F.struct(F.lit("partner").alias("scope"), F.col("partner_id").alias("k")),
                F.struct(F.lit("all").alias("scope"), F.lit("").alias("k")),
            )
        ).alias("_s"),
    ).select("close_id", "day", F.col("_s.scope").alias("scope"), F.col("_s.k").alias("k"))
    joined = scoped.join(
        daily,
        (scoped.scope == daily._scope) & (scoped.k == daily._k) & (scoped.day == daily._day),
        "left",
    )
    in_partner = F.col("scope") == F.lit("partner")

    def partner_sum(c: str, name: str):
        return F.sum(F.when(in_partner, F.col(c))).alias(name)

    return joined.groupBy("close_id").agg(
        partner_sum("ticket_rows", "tickets_30d_before_close_same_partner"),
        F.sum(F.when(~in_partner, F.col("ticket_rows"))).alias("tickets_30d_before_close_all_partners"),
        partner_sum("investor_rows", "investor_tickets_30d"),
        partner_sum("rm_rows", "rm_tickets_30d"),
        partner_sum("high_priority_rows", "high_priority_tickets_30d"),
    )


def ticket_volume_by_close(
    staged_closes: DataFrame,
    fct: DataFrame,
    staged_partners: DataFrame,
    as_of: date,
    window_days: int = 30,
    daily: DataFrame | None = None,
) -> DataFrame:
    """One row per counted close with its look-back counts and days until the close.

    A ticket counts for every close whose window holds it. Empty windows, a
    NULL close date or no tickets at all give 0, never NULL or a missing close.
    ``daily`` may pass stored ``daily_counts_with_totals`` rows instead of ``fct``.
    """
    closes = counted_closes(staged_closes)
    daily = daily_counts_with_totals(fct) if daily is None else daily
    counts = lookback_counts_from_daily(closes, daily, window_days).withColumnRenamed("close_id", "_c_close_id")
    partners = staged_partners.select(F.col("partner_id").alias("_p_partner_id"), "partner_name")
    out = closes.join(partners, closes.partner_id == partners._p_partner_id, "left").join(
        counts, closes.close_id == counts._c_close_id, "left"
    )
    return out.select(
        "close_id",
        "fund_id",
        "fund_name",
        "partner_id",
        "partner_name",
        "close_number",
        "scheduled_close_date",
        "close_status",
        "total_committed_aum_gbp",
        F.datediff(F.col("scheduled_close_date"), F.lit(as_of)).cast("int").alias("days_until_close"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS],
    )
