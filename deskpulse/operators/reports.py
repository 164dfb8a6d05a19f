"""Analyst reports over the marts: who raises tickets, about what, and how fast they close.

Each report is a filter, a grouped aggregate and, where the question asks
for a ranking, a sort. Aggregates run map-side first, so a requester or
partner with a very large share of tickets is combined inside each task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import split_topics
from deskpulse.operators.joins import bounded_broadcast


def _count(name: str = "ticket_count"):
    return F.count(F.lit(1)).alias(name)


def top_investors(fct: DataFrame) -> DataFrame:
    """Investor tickets per (investor name, partner name), most first; NULLs are groups."""
    return (
        fct.where(F.col("requester_type") == "investor")
        .groupBy("investor_name", "partner_name")
        .agg(_count())
        .orderBy(F.desc("ticket_count"))
    )


def investor_topics(fct: DataFrame) -> DataFrame:
    """Investor tickets per whole tag string (order, case and blanks matter), most first."""
    return (
        fct.where(F.col("requester_type") == "investor")
        .groupBy("tags")
        .agg(_count())
        .orderBy(F.desc("ticket_count"))
    )


def resolution_by_partner(fct: DataFrame) -> DataFrame:
    """Mean resolution hours of resolved tickets per partner name, one decimal, slowest first."""
    return (
        fct.where(F.col("is_resolved"))
        .groupBy("partner_name")
        .agg(F.round(F.avg("resolution_time_hours"), 1).alias("avg_resolution_hrs"))
        .orderBy(F.desc_nulls_last("avg_resolution_hrs"))
    )


def upcoming_closes(volume: DataFrame, horizon_days: int = 60) -> DataFrame:
    """Upcoming closes 0 to ``horizon_days`` days away (inclusive), soonest first."""
    return (
        volume.where(
            (F.col("close_status") == "upcoming") & F.col("days_until_close").between(0, horizon_days)
        )
        .select(
            "close_id",
            "fund_name",
            "partner_name",
            "scheduled_close_date",
            "days_until_close",
            "tickets_30d_before_close_same_partner",
            "high_priority_tickets_30d",
        )
        .orderBy(F.asc_nulls_last("scheduled_close_date"))
    )


def ticket_tags(fct: DataFrame) -> DataFrame:
    """One row per distinct (ticket_id, tag) over all rows of each ticket.

    Tags are split at commas, stripped of white space and lower-cased;
    empty pieces are dropped, so NULL or empty tags give no rows.
    """
    return (
        fct.select("ticket_id", F.explode(split_topics("tags")).alias("tag"))
        .distinct()
    )


def investor_support_summary(fct: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """Per investor: distinct tickets, commonest tag, mean hours and last ticket time.

    The commonest tag is the one on most of the investor's distinct tickets,
    ties going to the lowest tag; found with a grouped ``min`` over
    (-tickets, tag), so no investor's tags are gathered into one list.
    """
    inv = fct.where(F.col("requester_type") == "investor")
    summary = inv.groupBy("investor_id").agg(
        F.max("investor_name").alias("investor_name"),
        F.count_distinct("ticket_id").alias("ticket_count"),
        F.avg("resolution_time_hours").alias("avg_resolution_hours"),
        F.max("created_at").alias("last_ticket_at"),
    )
    tags = ticket_tags(fct) if tags is None else tags
    pairs = inv.select("investor_id", F.col("ticket_id").alias("_tid")).distinct()
    tag_counts = (
        pairs.join(tags, pairs._tid == tags.ticket_id)
        .groupBy(F.col("investor_id").alias("_iid"), "tag")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = tag_counts.groupBy("_iid").agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("tag"))).alias("_b"))
    return summary.join(best, summary.investor_id == best._iid, "left").select(
        "investor_id",
        "investor_name",
        "ticket_count",
        F.col("_b.tag").alias("most_common_tag"),
        "avg_resolution_hours",
        "last_ticket_at",
    )


def requester_mix(dim: DataFrame) -> DataFrame:
    """Distinct requester emails per class (NULL counting as one) and their share of all emails."""
    e = F.col("requester_email")
    per_type = dim.groupBy("requester_type").agg(
        (F.count_distinct(e) + F.max(F.when(e.isNull(), 1).otherwise(0))).cast("long").alias("email_count")
    )
    total = per_type.agg(F.sum("email_count")).scalar()
    return per_type.select(
        "requester_type", "email_count", (F.col("email_count") / total).cast("double").alias("share")
    )


def label_coverage(staged_tickets: DataFrame, label_map: DataFrame, broadcast_row_limit: int = 100_000) -> DataFrame:
    """Every normalised label on tickets, how often it occurs, and where the lookup maps it."""
    seen = staged_tickets.groupBy("partner_label_raw").agg(F.count(F.lit(1)).alias("ticket_rows"))
    lookup = bounded_broadcast(
        label_map.select(F.col("partner_label_normalised").alias("_lm_label"), F.col("partner_id")),
        broadcast_row_limit,
    )
    joined = seen.join(lookup, seen.partner_label_raw == lookup._lm_label, "left")
    return joined.select(
        "partner_label_raw",
        "ticket_rows",
        F.col("_lm_label").isNotNull().alias("in_lookup"),
        "partner_id",
    )


def source_freshness(
    sources: dict[str, tuple[DataFrame, str]], as_of: date | None, max_age_days: int
) -> DataFrame:
    """Latest record time per source against ``as_of``; stale past ``max_age_days`` or when empty.

    ``sources`` maps a source name to (relation, timestamp column). Without an
    ``as_of`` the newest record of all sources sets it, so a source that fell
    behind the others shows as stale.
    """
    frames = []
    for name, (df, col) in sources.items():
        frames.append(df.agg(F.max(F.col(col)).alias("latest_at")).select(F.lit(name).alias("source"), "latest_at"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if as_of is None:
        # One row per source, so the window is tiny.
        today = F.max(F.col("latest_at").cast("date")).over(Window.partitionBy())
    else:
        today = F.lit(as_of)
    age = F.datediff(today, F.col("latest_at").cast("date")).cast("int")
    return out.select(
        "source",
        F.col("latest_at").cast("timestamp_ntz").alias("latest_at"),
        age.alias("age_days"),
        (F.col("latest_at").isNull() | (age > F.lit(max_age_days))).alias("is_stale"),
    )


def tag_counts_by_requester_type(fct: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """Distinct tickets per (requester type, tag); a ticket with two types counts under each."""
    tags = ticket_tags(fct) if tags is None else tags
    types = fct.select(F.col("ticket_id").alias("_tid"), "requester_type").distinct()
    return (
        types.join(tags, types._tid == tags.ticket_id)
        .groupBy("requester_type", "tag")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )
